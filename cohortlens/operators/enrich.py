"""Late lookups attached to the final cohort."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.compare import rename_columns

ENRICH_SUFFIX = "__enr"


def join_enrichment(df: DataFrame, lookup: DataFrame, on: Sequence[str] = ("expert_id",),
                    how: str = "left", map_columns: Mapping[str, str] | None = None,
                    replace_col: str = "recording_link") -> DataFrame:
    """Join a lookup to the cohort after shaping.

    Lookup columns are first renamed by ``map_columns``.  A lookup column whose
    name clashes with a cohort column gets the suffix ``__enr``, except that a
    looked-up ``recording_link`` replaces the cohort's constant (an agent with
    no lookup row then gets null).
    """
    on = list(on)
    lookup = rename_columns(lookup, map_columns)
    clashes = [c for c in lookup.columns if c in df.columns and c not in on]
    lookup = lookup.withColumnsRenamed({c: c + ENRICH_SUFFIX for c in clashes})
    joined = df.join(lookup, on=on, how=how)
    replaced = replace_col + ENRICH_SUFFIX
    if replaced in joined.columns:
        cols = [F.col(replaced).alias(replace_col) if c == replace_col else F.col(c)
                for c in joined.columns if c != replaced]
        joined = joined.select(*cols)
    return joined
