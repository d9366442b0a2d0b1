"""Source rows that would inflate a metric or drop out of it without an error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.ratio_metric import day_multiplicity
from cohortlens.sources.tables import Tables


def _counted(groups: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row per check from groups of ``n`` source rows; a check gives the rows it finds in a group."""
    sums = groups.agg(F.sum("n").alias("all"), *[F.sum(c).alias(name) for name, c in checks.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast("long").alias("rows_found"))
                     for name in checks])
    return sums.select("all", F.inline(rows)).select(
        F.lit(table).alias("source_table"), "check", F.coalesce("all", F.lit(0)).cast("long").alias("rows_checked"), "rows_found")


def _rows_where(condition: Column) -> Column:
    return F.when(condition, F.col("n")).otherwise(0)


def _per(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _repeated(rows: DataFrame, table: str) -> DataFrame:
    return _counted(_per(rows, *rows.columns), table, {"repeated": F.col("n") - 1})


def source_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per source table and check: rows checked and rows found.

    Finds repeated rows, facts on days that the calendar holds twice, padded
    metric names, empty denominators, and segments or transfers with no or
    several matches in the tables they are joined to.  Rows are counted per join
    key before each join, so a key with many rows is one row in it.
    """
    t = Tables(spark, base)
    facts, segments, transfers = t.metric_facts, t.call_segments, t.transfers
    padded, empty = F.col("metric").rlike("^ | $"), F.coalesce(F.col("denominator") == 0, F.lit(True))
    days = _per(facts, "date", padded.alias("padded"), empty.alias("empty")).join(day_multiplicity(t.pay_calendar), "date", "left")

    legs = _per(segments, F.upper("interaction_routing_key").alias("key"), F.col("event_date_cst").alias("day"))
    periods = t.routing_dim.select(F.upper("routingrulekey").alias("key"), "startdate", "enddate")
    routed = legs.join(periods, "key").where(F.col("day").between(F.col("startdate"), F.col("enddate")))
    routes = legs.join(routed.groupBy("key", "day").agg(F.count(F.lit(1)).alias("found")), ["key", "day"], "left")

    tags = _per(t.call_tags, "reservation_id").withColumnRenamed("n", "found")
    none, several = _rows_where(F.col("found").isNull()), _rows_where(F.col("found") > 1)
    return reduce(DataFrame.unionByName, [
        _repeated(facts, "metric_facts"),
        _counted(days, "metric_facts", {"doubled day": _rows_where(F.col("__times") > 1), "padded metric": _rows_where(F.col("padded")),
                                        "empty denominator": _rows_where(F.col("empty"))}),
        _repeated(segments, "call_segments"),
        _counted(routes, "call_segments", {"no route": none, "several routes": several}),
        _counted(_per(segments, "reservation_id").join(tags, "reservation_id", "left"), "call_segments", {"several tags": several}),
        _repeated(transfers, "transfers"),
        _counted(_per(transfers, "reservation_id").join(tags, "reservation_id", "left"), "transfers",
                 {"no tag": none, "several tags": several})])
