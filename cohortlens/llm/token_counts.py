"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids, each document's followed by a separator.
Files are read in blocks; numpy finds a block's separators at once.  Documents
run on from block to block and from file to file, so a prefix scan over one
short row for each block tells where the document open at its start began.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def count_document_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2,
                          block_tokens: int = 1 << 20) -> DataFrame:
    """``document`` (numbered from 1 in file order), ``start`` and ``n_tokens`` of every document.

    ``path`` holds the files, in the order of their names, with little-endian
    unsigned ids of ``token_bytes`` bytes.  ``start`` is the number of ids before
    the document in all files, ``n_tokens`` includes its separator.  Empty
    documents have one token; ids after the last separator belong to no document;
    no or only empty files give an empty result.  A file is read by one task, so
    files should stay below a few hundred megabytes.
    """
    width = block_tokens * token_bytes
    number = F.explode(F.expr(f"sequence(0L, (length(content) - 1) div {width})")).alias("block")
    blocks = (spark.read.format("binaryFile").load(path).where("length > 0").select("path", number, "content")
              .select("path", "block", F.expr(f"substring(content, cast(block * {width} + 1 as int), {width})").alias("data")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(d, f"<u{token_bytes}") for d in batch.column("data").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("block"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([np.flatnonzero(i == separator) for i in ids], pa.list_(pa.int64()))],
                names=["path", "block", "size", "ends"])

    found = materialize(blocks.mapInArrow(run, "path string, block long, size long, ends array<long>"), "separators")

    def before(total, order: Window):
        return F.coalesce(total.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # Counts within each file, then over the files: one row for each of them.
    in_file, files = Window.partitionBy("path").orderBy("block"), Window.orderBy("path")
    scan = (found.select("path", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
            .withColumn("first_id", before(F.sum("size"), in_file)).withColumn("first_doc", before(F.sum("n"), in_file))
            .withColumn("open", before(F.max(F.col("first_id") + F.col("last") + 1), in_file)))
    total = (scan.groupBy("path").agg(F.sum("size").alias("size"), F.sum("n").alias("n"),
                                      F.max(F.col("first_id") + F.col("last") + 1).alias("last"))
             .withColumn("file_id", before(F.sum("size"), files)).withColumn("file_doc", before(F.sum("n"), files))
             .withColumn("file_open", before(F.max(F.col("file_id") + F.col("last")), files))
             .select("path", "file_id", "file_doc", "file_open"))
    starts = scan.join(total, "path").select(
        "path", "block", (F.col("file_id") + F.col("first_id")).alias("first_id"),
        (F.col("file_doc") + F.col("first_doc")).alias("first_doc"),
        F.when(F.col("open") > 0, F.col("file_id") + F.col("open")).otherwise(F.col("file_open")).alias("open"))
    end = F.col("first_id") + F.col("end") + 1
    return (found.select("path", "block", "ends").join(starts, ["path", "block"])
            .select("first_id", "first_doc", "open", "ends", F.posexplode("ends").alias("place", "end"))
            .withColumn("start", F.when(F.col("place") == 0, F.col("open")).otherwise(
                F.col("first_id") + F.expr("get(ends, place - 1)") + 1))
            .select((F.col("first_doc") + F.col("place") + 1).alias("document"), "start",
                    (end - F.col("start")).alias("n_tokens")))
