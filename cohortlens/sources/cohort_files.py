"""Cohort files of mixed formats, read by extension.

``.csv`` is comma-separated text with a header, ``.tsv`` and ``.txt`` are
tab-separated with a header, ``.parquet`` is columnar.  Text files are read
with every column as text (no schema inference), so ids keep their leading
zeros; any other extension is refused.
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT_SEPARATORS = {".csv": ",", ".tsv": "\t", ".txt": "\t"}


def read_cohort_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one cohort file by its extension."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext in _TEXT_SEPARATORS:
        return spark.read.csv(path, header=True, sep=_TEXT_SEPARATORS[ext], inferSchema=False)
    if ext == ".parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported cohort file type {ext or '(none)'!r}: {path}")


def ids_as_text(df: DataFrame, id_col: str = "expert_id", source: str = "cohort") -> DataFrame:
    """Distinct non-null ids of one cohort, as text; a missing id column is an error."""
    if id_col not in df.columns:
        raise KeyError(f"cohort {source!r} has no {id_col!r} column")
    ids = F.col(id_col).cast("string")
    return df.select(ids.alias(id_col)).where(F.col(id_col).isNotNull()).distinct()


def read_cohort_ids(spark: SparkSession, sources: Mapping[str, object], id_col: str = "expert_id") -> DataFrame:
    """``(source, <id_col>)`` rows for named cohort files or frames.

    ``sources`` maps a name to a path or a ``DataFrame``; frames pass through.
    """
    parts = []
    for name, src in sources.items():
        df = src if isinstance(src, DataFrame) else read_cohort_file(spark, str(src))
        parts.append(ids_as_text(df, id_col, name).select(F.lit(name).alias("source"), id_col))
    if not parts:
        raise ValueError("no cohort sources given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_name(path: str) -> str:
    """File name without folder and extension."""
    return os.path.splitext(os.path.basename(path.rstrip("/")))[0]
