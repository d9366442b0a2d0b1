"""Whole documents in as few training sequences as possible.

Each task fits the pieces it has at hand, the largest first, into the fullest
sequence with room for them.  Sequences that are nearly full are done.  The
others become items themselves: they are dealt to fewer tasks and fitted into
each other, again and again, as branches of a tree.  Only their lengths and
numbers travel; the token ids are written once.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.llm.word_tokens import with_end, word_encoder
from cohortlens.session import materialize

_PIECES = "doc_id long, piece int, start long, length long, tokens binary, bin long, offset long, used long"
_OPEN = "used long, bins array<long>, shifts array<long>"


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the bin it goes to, numbered from 0, and the place where it starts there.

    The largest items go first, each into the bin with the least room that suffices.
    """
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(room)]
    rooms, count = 0, 0  # bit r of ``rooms`` is set while some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            chosen, left, count = count, room, count + 1
        bins[item], places[item] = chosen, room - left
        left -= size
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, places


def _cut(batch: pa.RecordBatch, ids: np.ndarray, lengths: np.ndarray, longest: int) -> pa.RecordBatch:
    """The batch's documents in pieces; only a document's first piece may be shorter than ``longest``."""
    counts = -(-lengths // longest)
    doc = np.repeat(np.arange(len(lengths)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.maximum(lengths[doc] - (counts[doc] - piece) * longest, 0)
    length = np.minimum(lengths[doc] - (counts[doc] - piece - 1) * longest, longest) - np.where(piece, 0, start)
    offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(batch.column("doc_id"))[doc]), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
         pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
        names=["doc_id", "piece", "start", "length", "tokens"])


def _merge_open(open_bins: DataFrame, longest: int, tasks: int, turn: int) -> DataFrame:
    """Fit sequences with room into each other, in ``tasks`` groups that differ with ``turn``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        used, bins, shifts = (table.column(c).to_pylist() for c in ("used", "bins", "shifts"))
        chosen, places = best_fit(np.array(used), longest)
        merged: list[tuple[int, list, list]] = [(0, [], []) for _ in range(chosen.max() + 1)]
        for size, members, moved, into, place in zip(used, bins, shifts, chosen.tolist(), places.tolist()):
            total, all_bins, all_shifts = merged[into]
            merged[into] = (total + size, all_bins + members, all_shifts + [s + place for s in moved])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*merged), (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
            names=["used", "bins", "shifts"])

    return open_bins.repartition(tasks, F.xxhash64(F.col("bins")[0], F.lit(turn))).mapInArrow(run, _OPEN)


def pack_best_fit(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  longest: int = 2048, end_id: int = 0, nearly_full: float = 0.995, window_tokens: int = 6 << 20,
                  task_items: int = 200_000) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and place it in a sequence of at most ``longest`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of its document before it), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), ``sequence_id`` and ``offset`` (its place in the sequence).
    Only documents longer than ``longest`` are cut; their first piece may be
    shorter than the others, so that the rest of a document still fits somewhere.

    A task holds ``window_tokens`` tokens or ``task_items`` sequences at a time,
    whatever the size of the corpus.  Merging ends when one task has seen all
    sequences with room, or when a turn no longer saves one in a hundred of them:
    then what is left hardly fits together.

    A null or empty text is the end id alone.  Rows without an id are left out;
    repeated rows are packed as often as they occur; an empty table gives an
    empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, []

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            sizes = np.concatenate([np.asarray(b.column("length")) for b in held])
            bins, places = best_fit(sizes, longest)
            used = np.bincount(bins, weights=sizes).astype(np.int64)[bins]
            done = 0
            for batch in held:
                part = slice(done, done := done + batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(first + bins[part]), pa.array(places[part]), pa.array(used[part])],
                    names=[*batch.schema.names, "bin", "offset", "used"])
            first, held = first + int(bins.max()) + 1, []

        size = 0
        for batch in pieces(batches):
            ids, lengths = with_end(*word_encoder(tokenizer_path).encode(utf8(batch)), end_id)
            held.append(_cut(batch, ids, lengths, longest))
            size += len(ids)
            if size >= window_tokens:
                yield from close()
                size = 0
        if held:
            yield from close()

    placed = materialize(document_rows(docs, id_col, text_col).mapInArrow(run, _PIECES), "pieces")
    has_room = F.col("used") < int(nearly_full * longest)
    merged = placed.where(has_room & (F.col("offset") == 0)).select(
        "used", F.array("bin").alias("bins"), F.array(F.lit(0).cast("long")).alias("shifts"))
    moves, before, turn = [], merged.count(), 0
    while before:
        tasks = -(-before // task_items)
        merged = materialize(_merge_open(merged, longest, tasks, turn), "open-sequences")
        after = merged.count()
        last = tasks == 1 or after > 0.99 * before
        moves.append(merged if last else merged.where(~has_room))
        merged = merged.where(has_room)
        before, turn = 0 if last else merged.count(), turn + 1
    if not moves:
        return placed.select("doc_id", "piece", "start", "length", "tokens", F.col("bin").alias("sequence_id"), "offset")
    moved = moves[0]
    for more in moves[1:]:
        moved = moved.unionByName(more)
    moved = moved.select(F.col("bins")[0].alias("into"), F.explode(F.arrays_zip("bins", "shifts")).alias("m")).select(
        F.col("m.bins").alias("bin"), "into", F.col("m.shifts").alias("shift"))
    return placed.join(moved, "bin", "left").select(
        "doc_id", "piece", "start", "length", "tokens", F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
