"""A corpus as token ids on disk, compressed in blocks, in document order.

The files are Parquet tables with one row per block.  ``payload`` is the block
as ``range_coder`` writes it: a header with the number of tokens, the number of
ids and a CRC-32, then independent streams of 16-bit words.  ``doc_ids`` and
``doc_tokens`` tell whose tokens follow each other in it, ``part`` and ``block``
the place of the block in the corpus, and ``start`` the tokens before it in its
part.  A block holds whole documents.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.documents import document_rows, pieces, utf8
from cohortlens.llm.range_coder import decode_block, encode_block
from cohortlens.llm.word_tokens import with_end, word_encoder

BLOCK_TOKENS = 1 << 21

_BLOCK = "block long, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary"


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenise every document, end it with ``end_id`` and write the corpus to the new folder ``path``.

    Documents are stored by ascending id.  A null or empty text is the end id
    alone; rows that repeat an id stand next to each other; rows without an id
    are left out.  Spark's writer commits whole files only, so a lost executor
    leaves no partial ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        block, start, held = 0, 0, []

        def close() -> pa.RecordBatch:
            nonlocal block, start, held
            docs, lengths, tokens = (np.concatenate(c) for c in zip(*held))
            row = [block, start, len(tokens), docs.tolist(), lengths.tolist(), encode_block(tokens)]
            block, start, held = block + 1, start + len(tokens), []
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                                                        pa.list_(pa.int64()), pa.binary()))],
                names=["block", "start", "n_tokens", "doc_ids", "doc_tokens", "payload"])

        for batch in pieces(batches, 2 << 20):
            tokens, lengths = with_end(*encoder.encode(utf8(batch)), end_id)
            held.append((np.asarray(batch.column("doc_id")), lengths, tokens))
            if sum(len(h[2]) for h in held) >= block_tokens:
                yield close()
        if held:
            yield close()

    (document_rows(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, _BLOCK).withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit ids.  A block whose checksum
    doesn't match raises an error.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each part that was written.
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1, "payload"):
            start, ids, lengths, payload = (batch.column(c)[0].as_py() for c in
                                            ("start", "doc_ids", "doc_tokens", "payload"))
            tokens = decode_block(payload)
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])],
                names=["doc_id", "start", "n_tokens", "tokens"])

    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("start") + F.col("part_start")).alias("start"), "doc_ids", "doc_tokens", "payload")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary"))
