"""Overlap tables written as comma-separated text under one prefix."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flatten_lists(df: DataFrame, sep: str = ", ") -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), sep).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_overlap_tables(results: Mapping[str, DataFrame], prefix: str) -> dict[str, str]:
    """Write each table as ``<prefix>_<name>`` CSV with a header; list columns joined by ', '.

    Returns the folder written for each table.
    """
    paths = {}
    for name, df in results.items():
        path = f"{prefix}_{name}"
        _flatten_lists(df).write.mode("errorifexists").option("header", True).csv(path)
        paths[name] = path
    return paths
