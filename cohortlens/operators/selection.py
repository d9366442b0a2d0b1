"""Exact percentile ranking and tail selection.

The percentile of a row is its ascending rank with ties averaged, over the
number of ranked (non-null) values in its group:

    percentile = (rows with smaller value + (rows with equal value + 1) / 2) / rows ranked

so 10, 20, 20, 30 give 0.25, 0.625, 0.625, 1.  Neither ``percent_rank`` nor
``cume_dist`` computes this, and a window ordered over a whole group would
send the group to one task.  Instead the ranking works on distinct values:

1. count rows per (group, value) with a map-side-combined aggregate, so a value
   held by millions of rows becomes one row;
2. split each group's distinct values into ordered buckets at approximate
   quantile boundaries (a small, mergeable sketch per group);
3. take running sums within each (group, bucket) window, which holds only its
   share of the distinct values, and add the exact count of rows in all
   earlier buckets of the group;
4. join the per-value percentile back to the rows.

The boundaries only decide how work is split; every count is exact, so the
result equals a full sort whatever the data, partitioning or bucket count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import materialize

DIRECTIONS = ("higher_is_good", "lower_is_good")
SIDES = ("best", "worst", "both")
TARGETS = ("percentile", "calc")

_V, _CNT, _B, _BOUNDS, _N, _OFF, _CUM = "__v", "__cnt", "__bucket", "__bounds", "__n", "__off", "__cum"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def average_percentile(df: DataFrame, value_col: str = "calc", group_cols: Sequence[str] = (),
                       out_col: str = "percentile", buckets: int = 64, checkpoint: bool = True) -> DataFrame:
    """Add the exact average-tie percentile of ``value_col`` within ``group_cols``.

    Null and NaN values get a null percentile and are not counted.  All rows
    come out, in no particular order.  The input is read three times (counts,
    boundaries, final join), so with ``checkpoint`` it is first materialised
    once in the shared checkpoint folder instead of being recomputed.
    """
    group_cols = list(group_cols)
    missing = [c for c in [value_col, *group_cols] if c not in df.columns]
    if missing:
        raise KeyError(f"missing column(s): {', '.join(missing)}")
    if checkpoint:
        df = materialize(df)
    vtype = df.schema[value_col].dataType
    v = F.col(value_col).cast("double")
    if isinstance(vtype, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(F.col(value_col)), v)
    base = df.withColumn(_V, v)

    counts = (base.where(F.col(_V).isNotNull())
              .groupBy(*group_cols, _V).agg(F.count(F.lit(1)).alias(_CNT)))
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = counts.groupBy(*group_cols).agg(
        F.percentile_approx(_V, fractions, 10000).alias(_BOUNDS) if fractions
        else F.array().cast("array<double>").alias(_BOUNDS),
        F.sum(_CNT).alias(_N))
    if group_cols:
        s = sketch.alias("s")
        c = counts.alias("c")
        bucketed = c.join(s, _null_safe_on(c, s, group_cols), "inner").select(
            *[c[g] for g in group_cols], c[_V], c[_CNT], s[_BOUNDS], s[_N])
    else:
        bucketed = counts.crossJoin(sketch)
    bucketed = bucketed.withColumn(
        _B, F.size(F.filter(F.col(_BOUNDS), lambda b: b < F.col(_V)))).drop(_BOUNDS)

    # Exact number of ranked rows in the earlier buckets of each group.  This
    # window holds one row per bucket of a group, so it stays small even when
    # there are no group columns.
    per_bucket = bucketed.groupBy(*group_cols, _B).agg(F.sum(_CNT).alias("__bt"))
    gw = Window.partitionBy(*group_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn(_OFF, F.coalesce(F.sum("__bt").over(gw), F.lit(0))).drop("__bt")

    bw = Window.partitionBy(*group_cols, _B).orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
    within = bucketed.withColumn(_CUM, F.sum(_CNT).over(bw))
    w, o = within.alias("w"), offsets.alias("o")
    ranked = w.join(o, _null_safe_on(w, o, [*group_cols, _B]), "inner").select(
        *[w[g] for g in group_cols], w[_V],
        (((o[_OFF] + w[_CUM] - w[_CNT]).cast("double") + (w[_CNT] + 1).cast("double") / 2.0)
         / w[_N].cast("double")).alias(out_col))

    b, r = base.alias("b"), ranked.alias("r")
    cond = _null_safe_on(b, r, group_cols) & (b[_V] == r[_V])
    out_cols = [b[c] for c in df.columns if c != out_col]
    return b.join(r, cond, "left").select(*out_cols, r[out_col])


@dataclass(frozen=True)
class Selection:
    """How to pick a tail: by ``percentile`` or raw ``calc``, against ``limit``."""

    target: str = "percentile"
    limit: float = 0.95
    direction: str = "higher_is_good"
    side: str = "worst"
    denominator_limit: float | None = 1

    def normalized(self) -> "Selection":
        direction, side, target = str(self.direction).lower(), str(self.side).lower(), str(self.target).lower()
        if direction not in DIRECTIONS:
            raise ValueError("direction must be 'higher_is_good' or 'lower_is_good'")
        if side not in SIDES:
            raise ValueError("side must be 'best', 'worst' or 'both'")
        if target not in TARGETS:
            raise ValueError("target must be 'percentile' or 'calc'")
        if side == "both" and target != "percentile":
            raise ValueError("side 'both' needs the percentile target")
        return Selection(target, self.limit, direction, side, self.denominator_limit)

    def keep(self, value: Column) -> Column:
        """Predicate on the compared value (percentile or calc), bound included."""
        s = self.normalized()
        limit = float(s.limit)
        if s.side == "both":
            return (value <= F.lit(1.0 - limit)) | (value >= F.lit(limit))
        upper = (s.side == "best") == (s.direction == "higher_is_good")
        return value >= F.lit(limit) if upper else value <= F.lit(limit)

    def extremeness(self, calc_col: str = "calc", percentile_col: str = "percentile") -> Column:
        """A sort value for a selected cohort, smallest for its most extreme row."""
        value = F.col(percentile_col if self.normalized().target == "percentile" else calc_col).cast("double")
        return -value if self.descending() else value

    def descending(self) -> bool:
        """Whether the most extreme row has the largest value."""
        s = self.normalized()
        if s.side == "both":
            return True
        return (s.side == "best") == (s.direction == "higher_is_good")


def case_of(key: Column, values: Mapping[str, Column], default: Column) -> Column:
    """The value listed for ``key``, or ``default``."""
    out = None
    for name, value in values.items():
        out = F.when(key == F.lit(name), value) if out is None else out.when(key == F.lit(name), value)
    return default if out is None else out.otherwise(default)


def extremeness(selections: Mapping[str, Selection], group_col: str, calc_col: str = "calc",
                percentile_col: str = "percentile") -> Column:
    """A sort value for cohorts of several groups: smallest for the most extreme row of each."""
    values = {name: s.extremeness(calc_col, percentile_col) for name, s in selections.items()}
    return case_of(F.col(group_col), values, F.lit(None).cast("double")).asc_nulls_last()


def select_tail_by_group(df: DataFrame, selections: Mapping[str, Selection], group_col: str, calc_col: str = "calc",
                         den_col: str = "den", percentile_col: str = "percentile", checkpoint: bool = True) -> DataFrame:
    """The tail of each group by the group's own selection, ranked within the group, in one plan.

    The selections are settings, one for each value of ``group_col``; rows of
    other groups are dropped.  ``percentile`` is null where a raw value selects.
    """
    group, sels = F.col(group_col), {n: s.normalized() for n, s in selections.items()}
    floors = {n: F.lit(True) if s.denominator_limit is None else F.col(den_col) >= F.lit(s.denominator_limit)
              for n, s in sels.items()}
    candidates = df.where(F.coalesce(case_of(group, floors, F.lit(False)), F.lit(False)))
    by_rank = [n for n, s in sels.items() if s.target == "percentile"]
    by_value = [n for n in sels if n not in by_rank]
    parts = []
    if by_rank:
        parts.append(average_percentile(candidates.where(group.isin(*by_rank)), calc_col, [group_col], percentile_col,
                                        checkpoint=checkpoint))
    if by_value:
        parts.append(candidates.where(group.isin(*by_value)).withColumn(percentile_col, F.lit(None).cast("double")))
    ranked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    keep = {n: s.keep(F.col(percentile_col if s.target == "percentile" else calc_col)) for n, s in sels.items()}
    return ranked.where(F.coalesce(case_of(group, keep, F.lit(False)), F.lit(False)))


def select_tail(df: DataFrame, selection: Selection, calc_col: str = "calc", den_col: str = "den",
                group_cols: Sequence[str] = (), percentile_col: str = "percentile",
                checkpoint: bool = True) -> DataFrame:
    """Keep one tail (or both) of a metric frame, ranking within ``group_cols``.

    Rows below the selection's denominator limit (or with a null denominator)
    are dropped before ranking.  The percentile target adds ``percentile``; the
    raw-value target adds nothing.  Options are checked even when the frame
    turns out empty, and an empty result keeps every column.  Pass
    ``checkpoint=False`` when ``df`` is already materialised.
    """
    sel = selection.normalized()
    if calc_col not in df.columns or den_col not in df.columns:
        raise KeyError(f"frame must contain columns {calc_col!r} and {den_col!r}")
    if sel.denominator_limit is not None:
        df = df.where(F.col(den_col) >= F.lit(sel.denominator_limit))
    if sel.target == "percentile":
        ranked = average_percentile(df, calc_col, group_cols, percentile_col, checkpoint=checkpoint)
        return ranked.where(sel.keep(F.col(percentile_col)))
    return df.where(sel.keep(F.col(calc_col)))


def ordered_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without a single-task sort.

    Rows are range-partitioned on the order and sorted within partitions; each
    row's place is its index in its partition plus the row count of all
    earlier partitions (a table with one row per partition).  ``order`` must be
    a total order for the numbering to be deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The boundaries between partitions come from a sample, which each computation
    # draws anew; so places and sizes must be read from one written copy.
    ranged = materialize(materialize(df).repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()))
    local = ranged.withColumn("__idx", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: a table bounded by the partition count, so this
    # unpartitioned window and the broadcast below stay small at any scale.
    ow = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("__start", F.coalesce(F.sum("__size").over(ow), F.lit(0))).drop("__size")
    numbered = local.join(F.broadcast(starts), "__pid").withColumn(
        position_col, F.col("__start") + F.col("__idx") + F.lit(1))
    cols = [position_col] + [c for c in df.columns if c != position_col]
    return numbered.select(*cols)


def sort_extreme_first(df: DataFrame, selection: Selection, id_col: str = "expert_id",
                       site_col: str | None = "site", tie_cols: Sequence[str] = (),
                       calc_col: str = "calc", percentile_col: str = "percentile",
                       position_col: str | None = "position") -> DataFrame:
    """Order a selected cohort with the most extreme row first.

    The sort value is the percentile (percentile target) or ``calc``;
    ascending for the lower tail, descending for the upper tail and for both
    tails.  Ties go by id as text, then site with nulls first, then
    ``tie_cols``.  With ``position_col`` a 1-based position is added and rows
    come back in that order.
    """
    sel = selection.normalized()
    value = percentile_col if sel.target == "percentile" else calc_col
    v = F.col(value)
    order = [v.desc_nulls_last() if sel.descending() else v.asc_nulls_last(),
             F.col(id_col).cast("string").asc_nulls_last()]
    if site_col and site_col in df.columns:
        order.append(F.col(site_col).asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in tie_cols]
    if position_col is None:
        return df.orderBy(*order)
    return ordered_positions(df, order, position_col).orderBy(position_col)
