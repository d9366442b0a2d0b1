"""Ratio metrics from daily metric facts.

A metric frame has one row per (expert_id, metric, icp_client, site) with
``num`` and ``den`` summed over a date window and ``calc`` their ratio rounded
to three places.  Metric names match in any case (but not with stray spaces)
and group as written; clients match exactly.  The pay calendar, if given,
repeats a fact once per calendar row of its day (a repeated day doubles it;
a day not in the calendar counts once).
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.aggregate import ratio_of_sums
from cohortlens.operators.compare import restrict_to_ids
from cohortlens.sinks.versioned import file_system

METRIC_KEYS = ["expert_id", "metric", "icp_client", "site"]


def facts_in_window(facts: DataFrame, metric: str | None, client: str | None,
                    start: _dt.date, end: _dt.date) -> DataFrame:
    """Facts of one metric (in any case), one client and a date range.

    ``None`` for metric or client keeps all of them.
    """
    cond = F.col("date").between(F.lit(start), F.lit(end))
    if metric is not None:
        cond = cond & (F.lower(F.col("metric")) == F.lit(metric.lower()))
    if client is not None:
        cond = cond & (F.col("icp_client") == F.lit(client))
    return facts.where(cond)


def join_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact once per calendar row of its day, once with a null day if none."""
    cal = calendar.select("event_date")
    return facts.join(cal, F.to_date(cal["event_date"]) == facts["date"], "left")


def day_multiplicity(calendar: DataFrame) -> DataFrame:
    """``(date, __times)``: how many calendar rows each day has."""
    return (calendar.select(F.to_date("event_date").alias("date"))
            .where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).alias("__times")))


def weighted_facts(facts: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Facts with ``__w``: the number of times each counts after the calendar join.

    Equivalent to joining every calendar row, but the facts are never
    duplicated: the calendar is first reduced to one row per day (a table
    bounded by the number of days), so this join is small on one side.
    """
    if calendar is None:
        return facts.withColumn("__w", F.lit(1))
    times = day_multiplicity(calendar)
    return facts.join(times, "date", "left").withColumn("__w", F.coalesce(F.col("__times"), F.lit(1)))


def daily_sums(facts: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """``numerator`` and ``denominator`` added up per agent, metric, client, site and day, calendar repeats included."""
    return weighted_facts(facts, calendar).groupBy("date", *METRIC_KEYS).agg(*(
        F.sum(F.col(c).cast("double") * F.col("__w")).alias(c) for c in ("numerator", "denominator")))


def stored_daily_sums(facts: DataFrame, calendar: DataFrame | None, folder: str, start: _dt.date, end: _dt.date,
                      recheck_days: int = 0) -> DataFrame:
    """``daily_sums`` of ``start..end``, kept in ``folder`` so that a later run reads only the days it adds.

    The result takes the place of facts and calendar together: pass it as the
    facts, with no calendar, to any ratio metric, batch or weekly run.  Each day
    is a folder that appears whole.  Days without one are added up from the facts first,
    and so are the last ``recheck_days`` again, for facts that arrive late.
    """
    spark = facts.sparkSession
    files, root = file_system(spark, folder)
    stored = {s.getPath().getName() for s in files.listStatus(root)} if files.exists(root) else set()
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    missing = [d for i, d in enumerate(days) if f"date={d}" not in stored or i >= len(days) - recheck_days]
    sums = daily_sums(facts.where(F.col("date").between(F.lit(start), F.lit(end))), calendar)
    if missing:
        # Files of a day are split or joined by their size.
        (sums.where(F.col("date").isin(*missing)).hint("rebalance", "date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(folder))
    return spark.read.schema(sums.schema).parquet(folder).select(*sums.columns).where(F.col("date").between(F.lit(start), F.lit(end)))


def ratio_metric(facts: DataFrame, calendar: DataFrame | None, metric: str | None, client: str | None,
                 start: _dt.date, end: _dt.date, ids: DataFrame | None = None,
                 extra_keys: Sequence[str] = ()) -> DataFrame:
    """The ratio metric per agent, metric, client and site over ``start..end``.

    With ``ids`` only those agents' facts are aggregated (restricted before the
    aggregate, so the rows equal the unrestricted metric's rows for them).
    """
    f = facts_in_window(facts, metric, client, start, end)
    if ids is not None:
        f = restrict_to_ids(f, ids, "expert_id")
    w = weighted_facts(f, calendar)
    keys = [*extra_keys, *METRIC_KEYS]
    return ratio_of_sums(w, keys, F.col("numerator") * F.col("__w"), F.col("denominator") * F.col("__w"))


def ratio_metric_all(facts: DataFrame, calendar: DataFrame | None, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every metric and client in one pass, keyed also by ``metric_key`` (trimmed, lower-cased name)."""
    f = facts_in_window(facts, None, None, start, end).withColumn(
        "metric_key", F.lower(F.trim(F.col("metric"))))
    w = weighted_facts(f, calendar)
    return ratio_of_sums(w, ["metric_key", *METRIC_KEYS],
                         F.col("numerator") * F.col("__w"), F.col("denominator") * F.col("__w"))
