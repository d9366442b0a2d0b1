"""Aggregates shared by the metric plans."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio


def ratio_of_sums(df: DataFrame, keys: Sequence[str], num: Column | str, den: Column | str,
                  digits: int = 3, num_type: str = "double", den_type: str = "double") -> DataFrame:
    """Per ``keys``: ``num`` and ``den`` summed (null if all null) and their rounded ratio.

    ``calc`` is 0 when the denominator sum is 0 or null or the numerator sum is null.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (df.groupBy(*keys)
            .agg(F.sum(n).cast(num_type).alias("num"), F.sum(d).cast(den_type).alias("den"))
            .withColumn("calc", ratio("num", "den", digits)))


def earliest(order: Column, value: Column) -> Column:
    """Aggregate: ``value`` on the row with the smallest ``order``.

    Among rows tied on ``order`` the smallest non-null value wins, so the
    result does not depend on row order; null only if every tied row is null.
    """
    return F.min(F.struct(order.alias("o"), value.isNull().alias("n"), value.alias("v")))["v"]


def any_flag(c: Column) -> Column:
    """Aggregate: 1 if some row has a positive flag, 0 if none, null if all null."""
    return F.signum(F.sum(c)).cast("int")
