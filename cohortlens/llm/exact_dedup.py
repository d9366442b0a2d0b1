"""Exact duplicate documents through an extendible-hash index on shared files.

Two texts are equal if they are identical after deleting ASCII white space.

1. Each task collapses the equal texts it meets in a batch, so that a text with
   millions of copies becomes one entry per batch.  The entries, with their hash
   key and member ids, are written once to the shared folder.
2. A directory over the leading key bits is grown by doubling: a bucket that
   holds too many bytes splits in two until every bucket fits or the histogram's
   bits are used up.
3. Owner tasks read whole buckets in key order.  Texts with the same key are
   chained and compared byte by byte, so a hash collision never joins two texts.
4. The verdict of each entry goes back to its members.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.session import discard, materialize

WHITE_SPACE = b" \t\n\v\f\r"

_ENTRY = "key long, text binary, members array<long>, best int, points long, keep long"
_VERDICT = "slot long, keep_id long, group_size long, wins boolean, text_sha256 string"


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct normalised text of a batch."""
    for batch in pieces(batches, 16 << 20):
        ids = batch.column("doc_id").to_pylist()
        points = pc.utf8_length(batch.column("text")).to_pylist()
        groups: dict[bytes, list[int]] = {}
        for row, text in enumerate(utf8(batch)):
            groups.setdefault(text.translate(None, WHITE_SPACE), []).append(row)
        best = [max(range(len(rows)), key=lambda i: (points[rows[i]], -ids[rows[i]])) for rows in groups.values()]
        first = [rows[i] for rows, i in zip(groups.values(), best)]
        yield pa.RecordBatch.from_arrays([
            pa.array([xxhash.xxh64_intdigest(t) for t in groups], pa.uint64()).view(pa.int64()),
            pa.array(list(groups), pa.binary()),
            pa.array([[ids[r] for r in rows] for rows in groups.values()], pa.list_(pa.int64())),
            pa.array(best, pa.int32()),
            pa.array([points[r] for r in first], pa.int64()),
            pa.array([ids[r] for r in first], pa.int64()),
        ], names=["key", "text", "members", "best", "points", "keep"])


def grow_directory(weights: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """Bucket number for each value of the leading ``bits`` key bits.

    ``weights`` has the bytes of each such value.  Starting from one bucket, an
    overfull bucket splits on its next bit; the directory doubles whenever a
    bucket as deep as the directory itself splits.
    """
    load = np.zeros(1 << bits, dtype=np.int64)
    load[list(weights)] = list(weights.values())
    depth, directory = 0, np.zeros(1, dtype=np.int64)
    depths, loads = [0], [int(load.sum())]
    overfull = [0]
    while overfull:
        bucket = overfull.pop()
        if loads[bucket] <= capacity or depths[bucket] == bits:
            continue
        if depths[bucket] == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        slots = np.flatnonzero(directory == bucket)
        upper = slots[len(slots) // 2:]
        depths[bucket] += 1
        width = 1 << (bits - depth)
        moved = int(load[upper[0] * width:(upper[-1] + 1) * width].sum())
        directory[upper] = len(depths)
        depths.append(depths[bucket])
        loads.append(moved)
        loads[bucket] -= moved
        overfull += [bucket, len(depths) - 1]
    return np.repeat(directory, 1 << (bits - depth))


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the entries of each key; rows arrive in key order."""
    out: list[tuple] = []
    key, chain = None, []

    def close() -> None:
        for text, size, best, slots in chain:
            digest = hashlib.sha256(text).hexdigest()
            out.extend((s, -best[1], size, s == -best[2], digest) for s in slots)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()))],
            names=["slot", "keep_id", "group_size", "wins", "text_sha256"])
        out.clear()
        return rows

    for batch in pieces(batches, 16 << 20):
        columns = [batch.column(c).to_pylist() for c in ("key", "text", "slot", "size", "points", "keep")]
        for k, text, slot, size, points, keep in zip(*columns):
            if k != key:
                close()
                key, chain = k, []
            best = (points, -keep, -slot)
            for link in chain:
                if link[0] == text:
                    link[1] += size
                    link[2] = max(link[2], best)
                    link[3].append(slot)
                    break
            else:
                chain.append([text, size, best, [slot]])
        yield flush()
    close()
    yield flush()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = 32 << 20, most_buckets: int = 1 << 14) -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (the id that stays:
    most code points in the original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null, empty and blank texts are equal to each other.  Of rows that repeat
    an id and text, exactly one is kept.  Rows without an id are left out, and
    an empty table gives an empty result.  ``most_buckets`` bounds the directory,
    whatever the size of the corpus; buckets grow beyond ``bucket_bytes`` then.
    """
    entries = materialize(
        document_rows(docs, id_col, text_col).mapInArrow(_entries, _ENTRY)
        .withColumn("slot", F.monotonically_increasing_id()), "exact-index")
    total = entries.agg(F.sum(F.length("text"))).first()[0] or 0
    capacity = max(bucket_bytes, total // most_buckets)
    bits = (max(1, total // capacity)).bit_length() + 3
    cell = F.shiftrightunsigned("key", 64 - bits)
    weights = {r.cell: r.bytes for r in
               entries.groupBy(cell.alias("cell")).agg(F.sum(F.length("text")).alias("bytes")).collect()}
    directory = grow_directory(weights, bits, capacity)
    # At most 16 rows for each of most_buckets buckets.
    buckets = F.broadcast(docs.sparkSession.createDataFrame(
        list(enumerate(directory.tolist())), "cell long, bucket long"))
    verdicts = (entries.select("key", "text", "slot", F.size("members").cast("long").alias("size"), "points", "keep",
                               cell.alias("cell"))
                .join(buckets, "cell").repartition("bucket").sortWithinPartitions("key")
                .select("key", "text", "slot", "size", "points", "keep").mapInArrow(_owners, _VERDICT))
    found = materialize(
        entries.select("slot", "members", "best").join(verdicts, "slot")
        .select(F.posexplode("members").alias("place", "doc_id"), "keep_id", "group_size", "wins", "best", "text_sha256")
        .select("doc_id", "keep_id", "group_size", (F.col("wins") & (F.col("place") == F.col("best"))).alias("kept"),
                "text_sha256"), "exact-duplicates")
    discard(entries)
    return found
