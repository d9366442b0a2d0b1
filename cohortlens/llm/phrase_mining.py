"""Words that belong together: phrases far more common than their parts suggest.

A phrase is scored at each cut into two parts by how often it occurs against how
often it would if the parts were independent; its weakest cut counts.  A phrase
that begins or ends with a word of frequency f can't score above words / f.  So
phrases are grown from the rarest words on, where this bound is highest, and a
language is settled once no word left could still reach its last reported score.

Phrases grow word by word: one is counted only if the shorter phrases in it are
frequent.  These are looked up in tables of bits of a fixed size, which may take a
rare phrase for a frequent one; that costs time, while all counts stay exact.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortlens.llm.documents import pieces, utf8
from cohortlens.session import materialize

_LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), dtype=np.uint8)
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def split_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in a row, and the number of the piece that each stands in; no piece goes on into the next text."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = ~_GAP[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)])), pa.py_buffer(data[inside])])
    return words.dictionary_encode(), np.cumsum(_BREAK[data], dtype=np.int32)[starts]


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word behind it."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _SPREAD + word
    return mixed ^ (mixed >> np.uint64(32))


@dataclass
class BitTable:
    """A set of hashes.  Only their first ``bits`` bits count, and of these the last ones in a table that is smaller."""

    table: np.ndarray
    bits: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - self.bits)) & np.uint64(64 * len(self.table) - 1)
        return (self.table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def bit_table(phrases: DataFrame, bits: int) -> BitTable:
    """The table that holds every ``phrase`` of its ``lang``; no more than 2 ** bits bits reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [_phrase_hash(p.encode(), lang) >> (64 - bits)
                     for lang, p in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")))]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], names=["slot"])

    cells = (phrases.select("lang", "phrase").mapInArrow(run, "slot long").groupBy(F.expr("slot div 64").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("set")).toArrow())
    table = np.zeros(max(1 << bits - 6, 1), dtype=np.uint64)
    table[np.asarray(cells.column("cell"))] = np.asarray(cells.column("set")).view(np.uint64)
    # Few phrases need little room: halves are laid over each other while no more than one bit in 256 is set.
    taken = int(np.bitwise_count(table).sum())
    while len(table) > 1 and 256 * taken <= 32 * len(table):
        table = table[:len(table) // 2] | table[len(table) // 2:]
    return BitTable(table, bits)


def _phrase_hash(phrase: bytes, lang: str) -> int:
    words = _word_hashes(phrase.split(b" "), lang)
    found = words[:1]
    for word in words[1:]:
        found = _longer(found, word)
    return int(found[0])


def _numbered(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """The texts as numbers of words, so that later turns needn't read them again.

    Each row holds some texts of one language: its ``words``, how often each
    occurs, and ``codes``: all words in a row by their place in ``words``, counted
    from 1, with a 0 between pieces.  The bytes of the 32-bit codes are stored by
    significance, which leaves long runs of zeros to compress.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, batch_bytes):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words, piece = split_words(utf8(batch.filter(pc.equal(batch.column("lang"), lang))))
                ids = np.asarray(words.indices)
                counts = np.bincount(ids, minlength=len(words.dictionary))
                order = np.argsort(-counts, kind="stable")
                codes = np.empty(len(order), dtype="<u4")
                codes[order] = np.arange(1, len(order) + 1)
                codes = np.insert(codes[ids], np.flatnonzero(np.diff(piece)) + 1, 0)
                known = words.dictionary.take(pa.array(order)).cast(pa.large_string()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang], pa.string()), pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), known),
                     pa.array([counts[order]], pa.list_(pa.int64())),
                     pa.array([codes.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary())],
                    names=["lang", "words", "counts", "codes"])

    return materialize(docs.mapInArrow(run, "lang string, words array<string>, counts array<long>, codes binary"), "numbered-words")


def _phrases_in(lang: str, known: pa.Array, codes: np.ndarray, size: int, shorter: BitTable, ends: BitTable,
                done: BitTable | None) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words that begin or end with a word in ``ends``, none in ``done``, and how often each occurs.

    Where the phrase less its last or first word still has such an end, it must be in ``shorter``.
    """
    inside = codes != 0
    piece, ids = np.cumsum(~inside, dtype=np.int32)[inside], codes[inside].astype(np.int32) - 1
    count = len(ids) - size + 1
    if count < 1:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    hashes = _word_hashes(known.cast(pa.binary()).to_pylist(), lang)
    chosen = ends.has(hashes)[ids]
    first, last = chosen[:count], chosen[size - 1:]
    fits = (piece[:count] == piece[size - 1:]) & (first | last)
    if done:
        old = done.has(hashes)[ids]
        fits &= ~(old[:count] | old[size - 1:])
    if size == 2:
        frequent = shorter.has(hashes)[ids]
        fits &= frequent[:-1] & frequent[1:]
    else:
        row = hashes[ids]
        part = row[:count + 1]
        for k in range(1, size - 1):
            part = _longer(part, row[k:k + count + 1])
        frequent = shorter.has(part)
        fits &= (frequent[:-1] | ~first) & (frequent[1:] | ~last)
    at = np.flatnonzero(fits)
    key = ids[at].astype(np.int64)
    for k in range(1, size):
        if k > 1:  # number the phrases so far, so that they leave room for the next word
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(known) + ids[at + k]
    _, where, counts = np.unique(key, return_index=True, return_counts=True)
    parts = [known.take(pa.array(ids[at[where] + k])) for k in range(size)]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ")), counts


def _count_phrases(numbered: DataFrame, size: int, least: int, shorter: BitTable, ends: BitTable,
                   done: BitTable | None) -> DataFrame:
    """``_phrases_in`` all texts, added up, where they occur ``least`` times or more."""
    spark = numbered.sparkSession
    shared = spark.sparkContext.broadcast((shorter, ends, done))  # of a bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lang = batch.column("lang")[i].as_py()
                codes = np.frombuffer(batch.column("codes")[i].as_buffer(), np.uint8).reshape(4, -1)
                phrases, counts = _phrases_in(lang, batch.column("words")[i].values,
                                              np.ascontiguousarray(codes.T).view("<u4").ravel(), size, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())], names=["lang", "phrase", "a"])
                pa.default_memory_pool().release_unused()

    counts = (numbered.select("lang", "words", "codes").mapInArrow(run, "lang string, phrase string, a long")
              .groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    rows = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, "2")  # each row holds megabytes of text
    try:
        found = materialize(counts, "phrases")
    finally:
        spark.conf.set(_BATCH_ROWS, rows)
    shared.destroy()  # the driver and each executor keep a copy on disk
    return found


def _scored(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases whose ends are both rare enough to be fully known, with the cut that scores lowest.

    ``sizes`` has for each language ``n``, its words, and ``most``, the frequency up to which words are known.
    """
    phrases = counts.withColumn("cuts", F.length("phrase") - F.length(F.translate("phrase", " ", ""))).where("cuts > 0")
    cuts = F.explode(F.expr("transform(sequence(1, cuts), k -> struct(k, substring_index(phrase, ' ', k) as left, "
                            "substring_index(phrase, ' ', k - cuts - 1) as right))")).alias("cut")
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
                   for side, name in (("left", "l"), ("right", "r")))
    whole = "decimal(19,0)"
    score = F.expr(f"(cast(1000 * a as {whole}) * cast(n as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    known = ((F.col("k") > 1) | (F.col("l") <= F.col("most"))) & ((F.col("k") < F.col("cuts")) | (F.col("r") <= F.col("most")))
    weakest = (phrases.select("lang", "phrase", "a", "cuts", cuts).select("lang", "phrase", "a", "cuts", "cut.*")
               .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(sizes, "lang").where(known)
               .groupBy("lang", "phrase", "a", "n", "cuts")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("found"))
               .where("found = cuts"))
    # A phrase that only ever stands inside one longer phrase is part of that one.
    inside = phrases.where("cuts > 1").select("lang", "a", F.expr(
        "explode(array(substring_index(phrase, ' ', cuts), substring_index(phrase, ' ', -cuts)))").alias("phrase"))
    return weakest.join(inside, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100,
                 top: int = 2000, first_turn: int = 16, bits: int = 26, batch_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that occur ``least`` times or more.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its parts at the weakest cut), ``n`` (all words of the
    language) and ``score``, the floor of 1000 a n / (l r).  Ties go by ``a`` and
    then by the bytes of the phrase.  A phrase that never stands outside one longer
    phrase is left out.

    A to Z are lower-cased; words end at blanks and tabs, phrases also at line
    breaks and ``. , ; : ! ?``.  A null text is empty, a null language ``und``.
    Every row counts, repeated ones too.  No phrases, or an empty table, give an
    empty result.

    The first turn looks at words that occur up to ``first_turn`` times ``least``
    times; ``bits`` is the size of the tables of frequent phrases.  Both change the
    time it takes, never the result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = _numbered(docs, batch_bytes)
    frequent = materialize(texts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
                           .groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("a"))
                           .where(F.col("a") >= least), "words")
    sizes = texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c)).alias("n"))
    sizes = materialize(sizes.withColumn("most", F.lit(first_turn * least).cast("long")), "languages")
    by_size, done, table = {1: frequent}, None, bit_table(frequent, bits)
    while True:
        ends, shorter = bit_table(frequent.join(sizes, "lang").where("a <= most"), bits), table
        for size in range(2, longest + 1):
            found = _count_phrases(texts, size, least, shorter, ends, done)
            by_size[size] = by_size[size].unionByName(found) if size in by_size else found
            shorter = bit_table(by_size[size], bits)
        counts = functools.reduce(DataFrame.unionByName, by_size.values())
        best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = materialize(_scored(counts, sizes).withColumn("rank", F.row_number().over(best_first).cast("long"))
                             .where(F.col("rank") <= top), "ranked-phrases")
        # A word above 1000 n / score can't begin or end a phrase that reaches the score.
        reach = F.when(F.col("score") > 0, F.floor(1000 * F.col("n") / F.col("score")) + 1)
        last = ranked.where(F.col("rank") == top).select("lang", reach.alias("reach"))
        needed = sizes.join(last, "lang", "left").withColumn("reach", F.coalesce("reach", F.col("n")))
        open_langs = materialize(frequent.join(needed, "lang").where("a > most and a <= reach").select("lang").distinct(), "open-languages")
        if open_langs.isEmpty():
            return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        texts, done = texts.join(open_langs, "lang", "left_semi"), ends
        sizes = materialize(needed.select("lang", "n", F.greatest("most", "reach").alias("most")), "languages")
