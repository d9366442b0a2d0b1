"""Constant cohort labels written with every selected row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_labels(df: DataFrame, cohort: str | None = "", coaching_override: str | None = "",
               recording_link: str | None = "") -> DataFrame:
    """Add ``cohort``, ``coaching_override`` and ``recording_link`` (empty text by default)."""
    return df.withColumns({
        "cohort": F.lit("" if cohort is None else str(cohort)),
        "coaching_override": F.lit(coaching_override or ""),
        "recording_link": F.lit(recording_link or ""),
    })
