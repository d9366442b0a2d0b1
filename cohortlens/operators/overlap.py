"""How cohorts overlap: presence matrix, membership summary, pairwise counts.

Each cohort contributes its distinct non-null ids as text.  All three results
come from one tagged union of (cohort position, cohort name, id); none of them
joins ids to each other, so no work grows with the square of an id's
memberships beyond the fixed number of cohorts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.cohort_files import ids_as_text


def tag_cohorts(cohorts: Sequence[tuple[str, DataFrame]], id_col: str = "expert_id") -> DataFrame:
    """Union of ``(pos, name, <id_col>)`` with distinct non-null text ids per cohort.

    A cohort without the id column is an error.
    """
    if not cohorts:
        raise ValueError("at least one cohort is needed")
    parts = []
    for pos, (name, df) in enumerate(cohorts):
        parts.append(ids_as_text(df, id_col, name)
                     .select(F.lit(pos).alias("pos"), F.lit(name).alias("name"), id_col))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.distinct()


def presence_matrix(tagged: DataFrame, names: Sequence[str], id_col: str = "expert_id") -> DataFrame:
    """One row per id, one never-null boolean column per cohort."""
    return tagged.groupBy(id_col).agg(*[
        F.max(F.col("name") == F.lit(n)).alias(n) for n in names])


def membership_summary(tagged: DataFrame, id_col: str = "expert_id", ordered: bool = True) -> DataFrame:
    """Per id: ``total_files`` and ``files_list`` (cohort names in input order).

    With ``ordered`` rows are sorted by count descending, then id as text.
    """
    out = tagged.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"])
        .alias("files_list"))
    if ordered:
        out = out.orderBy(F.col("total_files").desc(), F.col(id_col).asc())
    return out


def pairwise_long(tagged: DataFrame, names: Sequence[str], id_col: str = "expert_id") -> DataFrame:
    """``cohort_a, cohort_b, shared`` for every ordered pair (zeros included).

    Counts the pairs in each id's list of cohorts, so the work follows the
    memberships; the grid of all pairs only fills in the zeros.
    """
    held = tagged.groupBy(id_col).agg(F.collect_set("name").alias("held"))
    shared = (held.select("held", F.explode("held").alias("cohort_a"))
              .select("cohort_a", F.explode("held").alias("cohort_b"))
              .groupBy("cohort_a", "cohort_b").agg(F.count(F.lit(1)).alias("found")))
    grid = tagged.sparkSession.createDataFrame([(a, b) for a in names for b in names], "cohort_a string, cohort_b string")
    return grid.join(shared, ["cohort_a", "cohort_b"], "left").select(
        "cohort_a", "cohort_b", F.coalesce("found", F.lit(0)).cast("long").alias("shared"))


def pairwise_matrix(tagged: DataFrame, names: Sequence[str], id_col: str = "expert_id") -> DataFrame:
    """Square matrix: one row per cohort, in the given order, and one count column per cohort."""
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("cohort"))
    return (pairwise_long(tagged, names, id_col).groupBy(F.col("cohort_a").alias("cohort")).agg(*[
        F.max(F.when(F.col("cohort_b") == n, F.col("shared"))).alias(n) for n in names]).orderBy(place))


def compare_cohorts(cohorts: Sequence[tuple[str, DataFrame]], id_col: str = "expert_id",
                    checkpoint: bool = False) -> dict[str, DataFrame]:
    """The three overlap tables: ``summary``, ``pairwise`` (matrix) and ``presence``.

    With ``checkpoint`` the tagged ids are materialised once, so writing all
    three tables computes the cohorts only once.
    """
    names = [n for n, _ in cohorts]
    if len(set(names)) != len(names):
        raise ValueError("cohort names must be distinct")
    tagged = tag_cohorts(cohorts, id_col)
    if checkpoint:
        tagged = materialize(tagged)
    return {
        "summary": membership_summary(tagged, id_col),
        "pairwise": pairwise_matrix(tagged, names, id_col),
        "presence": presence_matrix(tagged, names, id_col),
    }


def period_churn(ids: DataFrame, period_col: str, step_days: int = 7, id_col: str = "expert_id") -> DataFrame:
    """Per period: cohort size and the agents repeated from, new since, and dropped
    since the period ``step_days`` earlier.

    ``ids`` holds one row per (period, id).  Each period is matched to the one
    before it by an equi-join on (id, period), so no id is paired with more
    than one row.  Only periods with a cohort get a row; after a period with
    none, everyone counts as new.
    """
    cur = ids.select(F.col(period_col).alias("__p"), F.col(id_col).alias("__id"), F.lit(True).alias("__in_cur")).distinct()
    prev = ids.select(F.date_add(F.col(period_col), step_days).alias("__p"), F.col(id_col).alias("__id"),
                      F.lit(True).alias("__in_prev")).distinct()
    periods = cur.select("__p").distinct()
    both = cur.join(prev, ["__p", "__id"], "full_outer").join(periods, "__p", "left_semi")
    in_cur = F.coalesce(F.col("__in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("__in_prev"), F.lit(False))
    out = both.groupBy(F.col("__p").alias(period_col)).agg(
        F.count_if(in_cur).alias("cohort_size"),
        F.count_if(in_cur & in_prev).alias("repeat_agents"),
        F.count_if(in_cur & ~in_prev).alias("new_agents"),
        F.count_if(~in_cur & in_prev).alias("dropped_agents"))
    return out
