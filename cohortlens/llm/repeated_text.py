"""Passages that repeat text from earlier in the corpus, found with suffix arrays.

A byte is repeated if some ``length``-byte string that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.

1. Anchors.  In each window of ``length`` bytes, the gram with the smallest hash
   is the anchor; equal windows have equal anchors.  Neighbouring windows with
   one anchor form a slice, so a corpus has one short row for every few dozen
   bytes, and slices whose anchor occurs once are settled.
2. A slice equal to an earlier one is repeated whole; the first of each kind
   goes on if its anchor has other kinds too, or occurs in it again.
3. Shards.  The text of these slices is gathered by anchor.  In each shard a
   suffix array, sorted as deep as a window, tells which windows are equal, and
   windows of an anchor that fills several shards are looked up in the sorted
   windows of the earlier shards by binary search.
4. The repeated windows go back to their documents, where they merge into spans.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.llm.suffix_arrays import LONGEST, find_strings, string_ranks

GRAM = 24
MOST_WINDOWS = 4096

_SLICE = "key long, content long, doc_id long, at long, windows long, settled boolean, again boolean"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def anchor_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: start, number of windows, anchor hash, and whether it occurs again.

    Only where a run holds its anchor more than once can two of its windows be equal.
    """
    count = len(text) - length + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    gram = min(GRAM, length)
    window = length - gram + 1
    padded = np.frombuffer(text + bytes(32), dtype=np.uint8)
    words = np.ndarray((len(padded) - 8,), dtype="<u8", buffer=padded, strides=(1,))
    found, grams = [], []
    for first in range(0, count, 1 << 16):  # parts that stay in the processor's cache
        n = min(1 << 16, count - first) + window - 1
        hashes = np.zeros(n, dtype=np.uint64)
        for i in range(0, gram, 8):
            word = words[first + i:first + i + n]
            if gram - i < 8:
                word = word & np.uint64((1 << 8 * (gram - i)) - 1)
            hashes = (hashes + word) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        grams.append(hashes[:1 << 16] if first + (1 << 16) < count else hashes)
        width = 1
        while 2 * width <= window:
            hashes = np.minimum(hashes[:-width], hashes[width:])
            width *= 2
        if width < window:
            hashes = np.minimum(hashes[:len(hashes) - (window - width)], hashes[window - width:])
        found.append(hashes)
    least = np.concatenate(found)
    changed = _changes(least)
    starts, run = np.flatnonzero(changed), np.cumsum(changed) - 1
    every = np.concatenate(grams)
    place = np.arange(len(every))
    last, first = np.minimum(place, count - 1), np.maximum(place - window + 1, 0)  # windows that hold a gram
    ends_there, starts_there = every == least[first], every == least[last]
    seen = np.bincount(run[last[starts_there]], minlength=len(starts)) + np.bincount(
        run[first[ends_there & ~(starts_there & (run[first] == run[last]))]], minlength=len(starts))
    lengths = np.diff(np.append(starts, count))
    parts = -(-lengths // MOST_WINDOWS)  # monotonous text has runs of any length
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + within * MOST_WINDOWS
    return starts, np.diff(np.append(starts, count)), least[starts], np.repeat(seen > 1, parts)


def _slices(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in pieces(batches):
            columns = []
            for doc_id, text in sorted(zip(batch.column("doc_id").to_pylist(), utf8(batch))):
                starts, windows, anchors, again = anchor_runs(text, length)
                stops = (starts + windows + length - 1).tolist()
                content = np.fromiter((digest(text[a:b]) for a, b in zip(starts.tolist(), stops)), np.uint64, len(stops))
                columns.append((anchors, content, np.full(len(starts), doc_id), starts, windows, again))
            anchors, content, ids, at, windows, again = (np.concatenate(c) for c in zip(*columns))
            # Of equal slices in this batch only the first can be new.  The others are dealt out by
            # place, so that a passage with very many copies isn't one task's work.
            _, first, kind = np.unique(anchors ^ (content * np.uint64(0x9E3779B97F4A7C15)), return_index=True,
                                       return_inverse=True)
            settled = (ids != ids[first][kind]) | (at != at[first][kind])
            place = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ at.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                np.where(settled, place, anchors).view(np.int64), content.view(np.int64), ids, at, windows, settled,
                again)], names=[c.split()[0] for c in _SLICE.split(", ")])
    return run


def _judge(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The slices of whole keys that are repeated, and those to compare by window."""
    once = _changes(*(rows[n] for n in ("key", "content", "doc_id", "at")))  # a repeated row counts once
    rows = {n: v[once] for n, v in rows.items()}
    key, kind = _changes(rows["key"]), _changes(rows["key"], rows["content"])
    group = np.cumsum(key) - 1
    kinds = np.bincount(group[kind & ~rows["settled"]], minlength=group[-1] + 1)
    repeated = rows["settled"] | ~kind
    out = repeated | rows["again"] | (kinds[group] > 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[n][out]) for n in ("key", "doc_id", "at", "windows")] + [pa.array(repeated[out])],
        names=["key", "doc_id", "at", "windows", "settled"])


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge slices that arrive by key, content, document and place."""
    names = [c.split()[0] for c in _SLICE.split(", ")]
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}
        if held:
            now = {n: np.concatenate([held[n], now[n]]) for n in names}
        last = int(np.searchsorted(now["key"], now["key"][-1]))
        if last:
            yield _judge({n: v[:last] for n, v in now.items()})
        held = {n: v[last:] for n, v in now.items()}
    if held:
        yield _judge(held)


class _Shards:
    """Finds repeated windows among slices added by anchor, document and place."""

    def __init__(self, length: int):
        self.length = length
        self.anchor = None  # of the last slice of the shard before, if it goes on
        self.earlier: list[tuple[np.ndarray, np.ndarray]] = []  # its text and sorted windows in those shards

    def judge(self, rows: list[tuple[int, int, int, bytes]], next_anchor: int | None) -> pa.RecordBatch:
        """Repeated windows of one shard; ``next_anchor`` begins the next one."""
        anchors, ids, places = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(3))
        sizes = np.array([len(r[3]) for r in rows])
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8)
        kind = string_ranks(text, self.length)
        row, within = _count_up(sizes - self.length + 1)
        starts = ends[row] - sizes[row] + within
        _, first = np.unique(kind[starts], return_index=True)  # in the order of the suffix array
        repeated = np.ones(len(starts), dtype=bool)
        repeated[first] = False
        going_on = first[anchors[row[first]] == self.anchor] if self.earlier else first[:0]
        for old, windows in self.earlier:
            repeated[going_on] |= find_strings(old, windows, text, starts[going_on], self.length)
        if anchors[-1] != self.anchor or anchors[-1] != next_anchor:
            self.earlier = []
        self.anchor = anchors[-1]
        if self.anchor == next_anchor:
            self.earlier.append((text, starts[first[anchors[row[first]] == self.anchor]]))
        at = (places[row] + within)[repeated]
        row = row[repeated]
        run = np.flatnonzero(_changes(row, at - np.arange(len(at))))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[run]]), pa.array(at[run]), pa.array(np.diff(np.append(run, len(at))))],
            names=["doc_id", "at", "windows"])


def _count_up(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, i repeated ``counts[i]`` times, and 0, 1, ... beside it."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _repeated(length: int, shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, rows, size, last = _Shards(length), [], 0, None
        for batch in pieces(batches, 1 << 20):
            known = batch.filter(pc.is_null(batch.column("text")))
            yield known.select(["doc_id", "at", "windows"])
            batch = batch.filter(pc.is_valid(batch.column("text")))
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "at", "text"))):
                if row == last:  # from a document row that occurs twice
                    continue
                last = row
                if rows and size + len(row[3]) > shard_bytes:
                    yield shards.judge(rows, row[0])
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield shards.judge(rows, None)
    return run


def repeated_windows(rows: DataFrame, length: int = 100, shard_bytes: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``at`` and ``windows``: so many repeated windows start one after the other from ``at``.

    ``rows`` has ``doc_id`` and ``text``.
    """
    if shard_bytes > LONGEST:
        raise ValueError(f"a shard holds at most {LONGEST} bytes")
    found = (rows.mapInArrow(_slices(length), _SLICE).repartition("key")
             .sortWithinPartitions("key", "content", "doc_id", "at")
             .mapInArrow(_kinds, "key long, doc_id long, at long, windows long, settled boolean"))
    # A document has about one slice for every few dozen bytes of its text.
    by_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "windows", "settled")).alias("parts"))
    data = F.col("text").cast("binary")
    cut = rows.join(by_document, "doc_id").select("doc_id", F.explode(F.transform("parts", lambda p: F.struct(
        p.key.alias("key"), p.at.alias("at"), p.windows.alias("windows"),
        F.when(~p.settled, F.substring(data, (p.at + 1).cast("int"), (p.windows + length - 1).cast("int")))
        .alias("text")))).alias("part")).select("doc_id", "part.*")
    return (cut.repartition("key").sortWithinPartitions("key", "doc_id", "at", "text")
            .mapInArrow(_repeated(length, shard_bytes), "doc_id long, at long, windows long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   whole_characters: bool = False, also: Sequence[str] = (), shard_bytes: int = 1 << 20) -> DataFrame:
    """Cut out of every document what repeats earlier text of at least ``length`` bytes.

    Returns one row per document: ``doc_id``, ``n_bytes`` of the text, ``spans``
    (start and length in bytes of each removed passage, in order) and ``kept``,
    the remaining bytes joined together.  A cut may fall inside a character, whose
    other bytes also go if ``whole_characters`` is set.  ``also`` names columns to
    carry along; rows that share an id get the values of one of them.

    All texts are compared as they came in, not as they are after cuts.  A null
    or short text is kept whole.  A row that occurs twice is not its own earlier
    copy; rows with one id and different texts are cut wherever one of them
    repeats something.  Rows without an id are left out.
    """
    rows = document_rows(docs, id_col, text_col)
    marks = repeated_windows(rows, length, shard_bytes).groupBy("doc_id").agg(
        F.collect_list("at").alias("at"), F.collect_list("windows").alias("windows"))
    marked = rows.join(marks, "doc_id", "left")
    if also:  # the texts already lie by id, so only these columns move
        marked = marked.join(docs.groupBy(F.col(id_col).cast("long").alias("doc_id")).agg(
            F.first(F.struct(*also)).alias("others")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans, kept, sizes = [], [], []
            for text, at, windows in zip(utf8(batch), *(batch.column(c).to_pylist() for c in ("at", "windows"))):
                found, left, done = [], [], 0
                for start, stop in sorted((a, a + w + length - 1) for a, w in zip(at or (), windows or ())):
                    stop = min(stop, len(text))
                    if found and start <= found[-1][1]:
                        found[-1][1] = max(found[-1][1], stop)
                    elif start < stop:
                        found.append([start, stop])
                for start, stop in found:
                    left.append(text[done:start])
                    done = stop
                spans.append([{"start": a, "length": b - a} for a, b in found])
                left.append(text[done:])
                if whole_characters:
                    left = [part.decode(errors="ignore").encode() for part in left]
                kept.append(b"".join(left))
                sizes.append(len(text))
            span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()),
                 *([batch.column("others")] if also else [])],
                names=["doc_id", "n_bytes", "spans", "kept", *(["others"] if also else [])])

    schema = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"
    if not also:
        return marked.mapInArrow(run, schema)
    others = marked.schema["others"].dataType.simpleString()
    return marked.mapInArrow(run, f"{schema}, others {others}").select("doc_id", "n_bytes", "spans", "kept", "others.*")
