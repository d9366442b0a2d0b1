"""Tail selection by approximate percentile, for very large metric frames.

Each group is summarised by a quantile sketch (``percentile_approx`` at K
evenly spaced fractions): a partial aggregate merged across tasks, of fixed
size per group.  A row's percentile is then estimated from how many sketch
quantiles lie below and at its value, with no shuffle of the rows at all:

    estimate = (#quantiles < v + #quantiles <= v) / (2K) + 1 / (2n)

which mirrors the exact average-tie formula.  Discretisation adds at most
1/K to the error and the sketch at most about 1/accuracy, so K and the
accuracy are derived from the requested ``max_error``.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.selection import Selection


def approx_percentile(df: DataFrame, value_col: str = "calc", group_cols: Sequence[str] = (),
                      out_col: str = "percentile", max_error: float = 0.01) -> DataFrame:
    """Add an estimate of the average-tie percentile within ``max_error`` (absolute)."""
    group_cols = list(group_cols)
    k = max(10, math.ceil(5.0 / max_error))
    accuracy = max(10000, math.ceil(100.0 / max_error))
    v = F.col(value_col).cast("double")
    if isinstance(df.schema[value_col].dataType, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(F.col(value_col)), v)
    base = df.withColumn("__v", v)
    fractions = [i / k for i in range(1, k)]
    sketch = base.where(F.col("__v").isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx("__v", fractions, accuracy).alias("__q"), F.count(F.lit(1)).alias("__n"))
    if group_cols:
        b, s = base.alias("b"), sketch.alias("s")
        cond = F.lit(True)
        for g in group_cols:
            cond = cond & b[g].eqNullSafe(s[g])
        joined = b.join(s, cond, "left").select(*[b[c] for c in base.columns], s["__q"], s["__n"])
    else:
        joined = base.crossJoin(sketch)
    lt = F.size(F.filter(F.col("__q"), lambda q: q < F.col("__v")))
    le = F.size(F.filter(F.col("__q"), lambda q: q <= F.col("__v")))
    est = (lt + le).cast("double") / F.lit(2.0 * k) + F.lit(0.5) / F.col("__n").cast("double")
    out = joined.withColumn(out_col, F.when(F.col("__v").isNotNull(), F.least(est, F.lit(1.0))))
    return out.drop("__v", "__q", "__n")


def select_tail_approx(df: DataFrame, selection: Selection, calc_col: str = "calc", den_col: str = "den",
                       group_cols: Sequence[str] = (), max_error: float = 0.01) -> DataFrame:
    """Like ``select_tail`` with the percentile target, ranked by ``approx_percentile``.

    Rows whose exact percentile is beyond the limit by more than ``max_error``
    are always kept, and rows short of it by more than ``max_error`` never are.
    """
    sel = selection.normalized()
    if sel.target != "percentile":
        raise ValueError("approximate selection needs the percentile target")
    if sel.denominator_limit is not None:
        df = df.where(F.col(den_col) >= F.lit(sel.denominator_limit))
    ranked = approx_percentile(df, calc_col, group_cols, "percentile", max_error)
    return ranked.where(sel.keep(F.col("percentile")))
