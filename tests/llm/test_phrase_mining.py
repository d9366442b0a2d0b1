"""Phrases against a brute-force count of all word sequences, on made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.phrase_mining import bit_table, mine_phrases


def texts():
    r = random.Random(7)
    words = ["Ab", "é", "cd", "the", "of", "x" * 90, "of f", "ß1", "-", "Zz"]
    weights = [5, 4, 3, 30, 20, 2, 3, 2, 2, 1]
    rows = []
    for i in range(400):
        text = "".join(r.choices(words, weights)[0] + r.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(30))
        rows.append((text + r.choice(["New York City hall ", "the new york city, ", "pa pa pa pa pa pa", ""]), r.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", "fr"), ("lone words", "de"), rows[0], rows[0]]


def brute_force(rows, least, top):
    low = {i: i + 32 for i in range(65, 91)}
    counts, n = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(low)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = [p for p, a in found.items() if a >= least and len(p) > 1]
        held = {(p[i:j], found[p]) for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p in frequent:
            a = found[p]
            score, _, l, r = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            if (p, a) not in held:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top, turn, bits", [(2000, 4, 20), (12, 16, 20), (5, 2, 8)])
def test_phrases(spark, top, turn, bits):
    rows = texts()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int").repartition(3)
    got = mine_phrases(docs, least=10, top=top, first_turn=turn, bits=bits, batch_bytes=5000).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10, top)


def test_no_documents(spark):
    docs = spark.createDataFrame(texts(), "text string, lang string")
    assert mine_phrases(docs.where(F.lit(False))).count() == 0
    assert mine_phrases(docs, least=10 ** 6).count() == 0


def test_few_phrases_take_a_small_table(spark):
    rows = [("en", f"made up {i}") for i in range(300)]
    small, whole = (bit_table(spark.createDataFrame(rows, "lang string, phrase string"), bits) for bits in (26, 10))
    assert small.table.nbytes < 20_000 and len(whole.table) == 16
    one = bit_table(spark.createDataFrame(rows[:1], "lang string, phrase string"), 26)
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2)
    assert small.has(hashes).mean() < 0.01 and one.has(hashes).mean() < 0.01


def test_tables_are_gone_after_use(spark, monkeypatch):
    sent = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: sent.append(broadcast(value)) or sent[-1])
    mine_phrases(spark.createDataFrame([("made up words " * 9, "en")], "text string, lang string"), least=3)
    assert sent and not any(os.path.exists(b._path) for b in sent)
