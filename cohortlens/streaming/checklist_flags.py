"""Per-call checklist flags kept up to date from a stream of behaviour events.

The stream applies the same filters as the batch flags (event name, arrival
date, window by local date or instant) and keeps, per call, the maximum of
each 0/1 flag in Spark's state store.  No watermark drops state: the window is
fixed, so the state is bounded by the calls of that window, and an event that
arrives late still updates its call.

Each micro-batch emits only the calls it changed (``update`` mode) and merges
them into the flag table.  The table lies in buckets by call id, and a batch
rewrites only the buckets that hold its calls.  A version of the table is a small
index that names the folder of each bucket, so readers see a batch whole or not
at all.  Flags only ever go from 0 to 1, so a batch replayed after a failure
changes nothing, and a version that was not finished is passed over.  A run
deletes the files it wrote itself once two newer versions do without them, so
readers of the version before are not disturbed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.plans.checklist import FLAG_NAMES, events_in_window, flag_columns
from cohortlens.sinks.versioned import existing_versions, file_system
from cohortlens.sources.tables import TABLE_SCHEMAS

FLAG_TABLE_COLUMNS = ["reservation_id", "model_match", *FLAG_NAMES]
_FLAG_SCHEMA = ", ".join(["reservation_id string"] + [f"{c} int" for c in FLAG_TABLE_COLUMNS[1:]])
_INDEX_SCHEMA = "bucket int, buckets int, folder string"


def flag_updates(events: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Streaming (or batch) aggregate of flags per call for the window."""
    kept = events_in_window(events, start, end)
    return (kept.groupBy(F.col("call_id").alias("reservation_id"))
            .agg(F.lit(1).alias("model_match"), *flag_columns()))


def _remove(spark: SparkSession, path: str) -> None:
    files, old = file_system(spark, path)
    files.delete(old, True)


def _merge_batch(table_path: str, new_buckets: int):
    root = table_path.rstrip("/")
    written: set[str] = set()  # by this run, and part of its last version
    unused: list[str] = []  # by this run, and part of the version before only

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = _current_index(spark, root)
        buckets = next((r.buckets for r in index.values()), new_buckets)
        bucket = F.pmod(F.xxhash64("reservation_id"), F.lit(buckets)).cast("int").alias("bucket")
        changed = batch.select(bucket, *FLAG_TABLE_COLUMNS).persist()
        touched = [r.bucket for r in changed.select("bucket").distinct().collect()]  # at most the number of buckets
        if not touched:
            changed.unpersist()
            return
        folder = f"calls/{uuid.uuid4().hex}"
        known = _read_buckets(spark, root, [index[b].folder for b in touched if b in index])
        calls = known.select(bucket, "*").unionByName(changed)
        (calls.repartition("bucket").groupBy("bucket", "reservation_id").agg(*[F.max(c).alias(c) for c in FLAG_TABLE_COLUMNS[1:]])
         .write.partitionBy("bucket").parquet(f"{root}/{folder}"))
        changed.unpersist()
        folders = {b: r.folder for b, r in index.items()} | {b: f"{folder}/bucket={b}" for b in touched}
        path = f"{root}/version={max(existing_versions(spark, root), default=0) + 1}"
        spark.createDataFrame([(b, buckets, f) for b, f in folders.items()], _INDEX_SCHEMA).coalesce(1).write.parquet(path)
        for old in unused:
            _remove(spark, old)
        written.update([path, *(f"{root}/{folder}/bucket={b}" for b in touched)])
        unused[:] = written - {path, *(f"{root}/{f}" for f in folders.values())}
        written.difference_update(unused)
    return write


def start_flag_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                      start: _dt.date, end: _dt.date, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      recursive: bool = False, interval: str = "1 minute", buckets: int = 64) -> StreamingQuery:
    """Start the stream over Parquet event files in ``source_dir``.

    ``file_glob`` limits which files are read; ``recursive`` also reads files
    in sub-folders (such as folders written by Spark); ``available_now``
    processes what is there (in as many batches as the file limit gives) and
    stops; otherwise a batch starts every ``interval``.  A new table gets
    ``buckets`` buckets, of which one should fit a task; an old one keeps its own number.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None):
        # Per-call state grows with the calls of the window; RocksDB keeps it off the heap.
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(TABLE_SCHEMAS["behavior_events"])
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)
    writer = (flag_updates(events, start, end).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_merge_batch(table_path, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _current_index(spark: SparkSession, table_path: str) -> dict[int, Row]:
    """Folder of each bucket in the last finished version; nothing before the first."""
    for version in reversed(existing_versions(spark, table_path)):
        path = f"{table_path.rstrip('/')}/version={version}"
        files, marker = file_system(spark, f"{path}/_SUCCESS")
        if files.exists(marker):
            return {r.bucket: r for r in spark.read.schema(_INDEX_SCHEMA).parquet(path).collect()}  # one row per bucket
    return {}


def _read_buckets(spark: SparkSession, table_path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _FLAG_SCHEMA)
    return spark.read.schema(_FLAG_SCHEMA).parquet(*(f"{table_path.rstrip('/')}/{f}" for f in folders))


def read_flag_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current flags, one row per call, from the last finished version; no rows before the first."""
    return _read_buckets(spark, table_path, [r.folder for r in _current_index(spark, table_path).values()])
