"""Streaming report: checklist flags maintained from the event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.reports import weekly as cfg
from cohortlens.session import work_folder
from cohortlens.streaming.checklist_flags import read_flag_table, start_flag_stream


def checklist_flags_streamed(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the flag stream over the stored events until caught up and return the flag table."""
    root = work_folder(spark, "flag-stream")
    # The pattern matches a single file as well as a folder of part files.
    query = start_flag_stream(spark, f"{base}/behavior_events*.parquet", f"{root}/table", f"{root}/checkpoint",
                              cfg.WINDOW_START, cfg.WINDOW_END, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_flag_table(spark, f"{root}/table")
