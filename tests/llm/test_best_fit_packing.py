"""Packed pieces put together again, and sequences counted, on made-up texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.best_fit_packing import best_fit, pack_best_fit

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fit_takes_the_fullest_bin():
    bins, places = best_fit(np.array([3, 10, 6, 7, 4, 1, 9]), 10)
    groups = {}
    for size, b, place in zip([3, 10, 6, 7, 4, 1, 9], bins.tolist(), places.tolist()):
        groups.setdefault(b, []).append((place, size))
    assert sorted(tuple(s for _, s in sorted(g)) for g in groups.values()) == [(6, 4), (7, 3), (9, 1), (10,)]
    assert all(place == sum(s for p, s in g if p < place) for g in groups.values() for place, _ in g)
    assert len(best_fit(np.zeros(0, np.int64), 10)[0]) == 0


@pytest.mark.parametrize("window, items", [(6 << 20, 200_000), (300, 200_000), (150, 7)])
def test_packing(spark, window, items):
    r = random.Random(4)
    rows = [(i, " ".join(r.choices(["ab", "of", "the", "é"], k=r.choice([1, 5, 20, 40, 63, 64, 200])))) for i in range(150)]
    rows += [(150, None), (151, ""), (151, ""), (None, "lost")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, bin int, tokens string").repartition(3)
    got = pack_best_fit(docs, BYTE_BPE, longest=64, window_tokens=window, task_items=items).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows if i is not None}
    back, sequences = {}, {}
    for p in got:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length and (p.length == 64 or p.piece == 0)
        if p.doc_id != 151:
            assert p.start == len(back.get(p.doc_id, [])) and p.piece * 64 <= p.start + 63
        back[p.doc_id] = back.get(p.doc_id, []) + ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == want | {151: [0, 0]}
    for places in sequences.values():
        assert all(at == sum(n for a, n in places if a < at) for at, _ in places) and sum(n for _, n in places) <= 64
    least = -(-sum(map(len, back.values())) // 64)
    assert len(sequences) <= least * (1.02 if items > 7 else 1.15) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert pack_best_fit(docs.where(F.lit(False)), BYTE_BPE).count() == 0
