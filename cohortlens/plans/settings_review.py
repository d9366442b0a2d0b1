"""Before changing a weekly job: what its limit stands for, and what dirty source rows do to its cohorts."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.filters import apply_column_rules, apply_validity, exclude_sites
from cohortlens.operators.selection import average_percentile
from cohortlens.plans.jobs import RatioJob, weekly_metric_frames


def limit_table(ranked: DataFrame, percents: Sequence[int], group_cols: Sequence[str], id_col: str = "expert_id") -> DataFrame:
    """Per group and percentile limit: the agents that either tail would pick, and the raw value the limit stands for.

    ``ranked`` has ``calc`` and its ``percentile`` within ``group_cols``.  Keeping
    ``calc >= value_up`` picks the same rows as keeping ``percentile >= limit``,
    and ``value_down`` likewise downwards; a tail without rows has 0 agents and a null value.
    """
    place, limits = F.col("percentile"), [(p, p / 100) for p in percents]
    # First one row per agent, so that agents are counted without keeping sets of them.
    agents = ranked.where(place.isNotNull()).groupBy(*group_cols, id_col).agg(
        F.max(place).alias("highest"), F.min(place).alias("lowest"),
        *(F.min(F.when(place >= limit, F.col("calc"))).alias(f"up_{p}") for p, limit in limits),
        *(F.max(F.when(place <= limit, F.col("calc"))).alias(f"down_{p}") for p, limit in limits))
    known = F.col(id_col).isNotNull()
    rows = F.array(*(F.struct(
        F.lit(p).alias("limit_pct"),
        F.count_if(known & (F.col("highest") >= limit)).alias("agents_up"), F.min(f"up_{p}").alias("value_up"),
        F.count_if(known & (F.col("lowest") <= limit)).alias("agents_down"), F.max(f"down_{p}").alias("value_down"))
        for p, limit in limits))
    return agents.groupBy(*group_cols).agg(rows.alias("limits")).select(*group_cols, F.inline("limits"))


def weekly_limit_table(facts: DataFrame, calendar: DataFrame | None, percents: Sequence[int], first_friday: _dt.date,
                       last_friday: _dt.date, least: float = 10, site_exclude: Sequence[str] = ()) -> DataFrame:
    """``limit_table`` for every week, client and metric (in lower case), in one pass over the facts."""
    frames = weekly_metric_frames(facts, calendar, None, None, first_friday, last_friday)
    eligible = exclude_sites(apply_validity(frames, least), site_exclude).withColumn("metric", F.lower("metric"))
    groups = ["week_end", "icp_client", "metric"]
    return limit_table(average_percentile(eligible, "calc", groups), percents, groups)


def clean_facts(facts: DataFrame) -> DataFrame:
    """Each fact once, with its metric in lower case and without outer spaces."""
    return facts.distinct().withColumn("metric", F.lower(F.trim("metric")))


def changed_by_cleaning(facts: DataFrame, calendar: DataFrame | None, job: RatioJob, first_friday: _dt.date,
                        last_friday: _dt.date) -> DataFrame:
    """Agents who are in a weekly cohort only as run, or only when computed from clean source rows.

    Clean means ``clean_facts`` without calendar repeats.  ``percentile_as_run`` and
    ``percentile_clean`` are those of the agent's row nearest to selection, null if none
    was ranked.  The job must select one tail by percentile.
    """
    tail = job.selection.normalized()
    if tail.target != "percentile" or tail.side == "both":
        raise ValueError("the job must select one tail by percentile")
    versions = {"as run": (facts, calendar), "clean": (clean_facts(facts), None)}
    frames = [weekly_metric_frames(*source, job.metric, job.client, first_friday, last_friday).withColumn("version", F.lit(name))
              for name, source in versions.items()]
    frame = frames[0].unionByName(frames[1])
    for least in (job.denominator_limit, tail.denominator_limit):
        frame = frame if least is None else apply_validity(frame, least)
    eligible = apply_column_rules(exclude_sites(frame, job.site_exclude), job.rules)
    ranked = average_percentile(eligible, "calc", ["week_end", "version"])
    nearest = F.max if tail.descending() else F.min
    agents = ranked.groupBy("week_end", "expert_id").agg(*(
        nearest(F.when(F.col("version") == name, F.col("percentile"))).alias("percentile_" + name.replace(" ", "_"))
        for name in versions))
    as_run, clean = (F.coalesce(tail.keep(F.col(c)), F.lit(False)) for c in ("percentile_as_run", "percentile_clean"))
    return agents.where(as_run != clean).select(
        "week_end", "expert_id", F.when(as_run, "as run").otherwise("clean").alias("found_in"), "percentile_as_run", "percentile_clean")
