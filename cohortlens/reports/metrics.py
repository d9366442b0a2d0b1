"""Reports on the daily metric facts: metric frames, filters and selections."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio, sign_int
from cohortlens.operators import filters as flt
from cohortlens.operators.aggregate import ratio_of_sums
from cohortlens.operators.compare import distinct_ids
from cohortlens.operators.labels import add_labels
from cohortlens.operators.selection import Selection, average_percentile, select_tail, sort_extreme_first
from cohortlens.operators.approx import select_tail_approx
from cohortlens.plans.agents import agent_scorecard
from cohortlens.plans.ratio_metric import facts_in_window, join_calendar, ratio_metric, ratio_metric_all
from cohortlens.reports import weekly as cfg
from cohortlens.sources.tables import TABLE_SCHEMAS, Tables, scan_table
from cohortlens.sources.sql_source import metric_from_sql


def _ratio(spark: SparkSession, base: str, metric: str, client: str | None = cfg.PRIMARY_CLIENT,
           ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ratio_metric(t.metric_facts, t.pay_calendar, metric, client, cfg.WINDOW_START, cfg.WINDOW_END, ids)


def scan_metric_facts(spark: SparkSession, base: str) -> DataFrame:
    """The daily facts as stored, checked against their declared schema."""
    return scan_table(spark, f"{base.rstrip('/')}/metric_facts.parquet", TABLE_SCHEMAS["metric_facts"], "metric_facts")


def metric_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Talk time per agent, metric, client and site over the weekly window."""
    return _ratio(spark, base, "talk time")


def metric_ratio_all_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every metric of every client over the weekly window, in one pass."""
    t = Tables(spark, base)
    return ratio_metric_all(t.metric_facts, t.pay_calendar, cfg.WINDOW_START, cfg.WINDOW_END)


def weekly_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """All of an agent's metrics for the week side by side, with those in which they are among the client's worst."""
    t = Tables(spark, base)
    return agent_scorecard(t.metric_facts, t.pay_calendar, cfg.SCORECARD, cfg.WINDOW_START, cfg.WINDOW_END, cfg.MIN_SCORED,
                           cfg.TRAINING_SITES)


def tenured_agents(spark: SparkSession, base: str, hired_before: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Distinct agents of the roster hired before a date."""
    roster = Tables(spark, base).roster
    return distinct_ids(roster.where(F.col("hire_dt") < F.lit(hired_before)))


def metric_ratio_for_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Callback rate for tenured agents only, restricted before aggregation."""
    return _ratio(spark, base, "callback rate", ids=tenured_agents(spark, base))


def callback_ratio_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Callback rate per agent and client over all dates, without the calendar."""
    facts = Tables(spark, base).metric_facts
    f = facts.where(F.lower(F.col("metric")) == F.lit("callback rate"))
    return ratio_of_sums(f, ["expert_id", "icp_client"], "numerator", "denominator")


def callback_facts_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Raw daily callback facts of the primary client in the window."""
    return facts_in_window(Tables(spark, base).metric_facts, "callback rate", cfg.PRIMARY_CLIENT,
                           cfg.WINDOW_START, cfg.WINDOW_END)


def callback_facts_with_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Those facts joined to the pay calendar by day (a repeated day repeats the fact)."""
    return join_calendar(callback_facts_in_window(spark, base), Tables(spark, base).pay_calendar)


def talk_time_valid(spark: SparkSession, base: str) -> DataFrame:
    """Talk time rows with at least 5 in the denominator."""
    return flt.apply_validity(_ratio(spark, base, "talk time"), 5)


def hold_time_outside_sites(spark: SparkSession, base: str) -> DataFrame:
    """Hold time rows outside training and Cebu sites."""
    return flt.exclude_sites(_ratio(spark, base, "hold time"), ["trn", "ceb."])


def talk_time_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """Talk time rows of non-remote sites with at least 10 in the denominator."""
    return flt.apply_column_rules(_ratio(spark, base, "talk time"), [
        {"column": "site", "op": "!=", "value": "Remote"},
        {"column": "den", "op": ">=", "value": 10}])


def callback_eligible(spark: SparkSession, base: str) -> DataFrame:
    """Callback rate rows passing the site exclusion and the non-remote rule."""
    return flt.apply_eligibility(_ratio(spark, base, "callback rate"), site_exclude=["trn"],
                                 rules=[{"column": "site", "op": "!=", "value": "Remote"}])


def talk_time_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Talk time for every client, with each row's exact percentile within its client."""
    return average_percentile(_ratio(spark, base, "talk time", client=None), "calc", ["icp_client"])


HOLD_TIME_WORST = Selection("percentile", 0.9, "higher_is_good", "worst")


def hold_time_worst_tail(spark: SparkSession, base: str) -> DataFrame:
    """Hold time rows in the lower ninety percent by percentile."""
    return select_tail(_ratio(spark, base, "hold time"), HOLD_TIME_WORST)


def callback_over_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Callback rate rows at or above 0.25 (lower is good, worst side)."""
    return select_tail(_ratio(spark, base, "callback rate"), Selection("calc", 0.25, "lower_is_good", "worst"))


def talk_time_both_tails(spark: SparkSession, base: str) -> DataFrame:
    """Talk time rows in either outer tenth by percentile."""
    return select_tail(_ratio(spark, base, "talk time"), Selection("percentile", 0.9, "higher_is_good", "both"))


def hold_time_worst_ordered(spark: SparkSession, base: str) -> DataFrame:
    """The hold-time tail, most extreme row first, with its position."""
    tail = hold_time_worst_tail(spark, base)
    out = sort_extreme_first(tail, HOLD_TIME_WORST, tie_cols=("metric", "icp_client"))
    return out.select("position", "expert_id", "metric", "icp_client", "site", "num", "den", "calc", "percentile")


def hold_time_labelled(spark: SparkSession, base: str) -> DataFrame:
    """The hold-time tail stamped with its coaching theme."""
    return add_labels(hold_time_worst_tail(spark, base), "", "Hold Time Focus", "")


def talk_time_worst_approx(spark: SparkSession, base: str) -> DataFrame:
    """Worst talk-time tail by approximate percentile (rank error at most 0.01)."""
    df = flt.apply_validity(_ratio(spark, base, "talk time"), 1)
    return select_tail_approx(df, Selection("percentile", 0.8, "lower_is_good", "worst"), max_error=0.01)


def daily_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Each fact's own ratio to 3 and 0 places, and the sign of numerator minus denominator."""
    f = Tables(spark, base).metric_facts
    return f.select("expert_id", "date",
                    ratio("numerator", "denominator", 3, zero_when_undefined=False).alias("ratio3"),
                    ratio("numerator", "denominator", 0, zero_when_undefined=False).alias("ratio0"),
                    sign_int(F.col("numerator") - F.col("denominator")).alias("sign_gap"))


# Spark SQL text of the ratio metric, with named parameters.
RATIO_METRIC_SQL_TEMPLATE = """
WITH cal AS (
  SELECT to_date(event_date) AS date, count(*) AS times
  FROM pay_calendar GROUP BY to_date(event_date)
)
SELECT f.expert_id, f.metric, f.icp_client, f.site,
       sum(f.numerator * coalesce(cal.times, 1)) AS num,
       sum(f.denominator * coalesce(cal.times, 1)) AS den,
       coalesce(round(try_divide(sum(f.numerator * coalesce(cal.times, 1)),
                                 sum(f.denominator * coalesce(cal.times, 1))), 3), 0D) AS calc
FROM metric_facts f
LEFT JOIN cal ON cal.date = f.date
WHERE lower(f.metric) = :metric
  AND f.icp_client = :icp_client
  AND f.date BETWEEN :start_date AND :end_date
GROUP BY f.expert_id, f.metric, f.icp_client, f.site
"""


def metric_from_template(spark: SparkSession, base: str) -> DataFrame:
    """The ratio metric from SQL text, with an extra parameter overriding a job input.

    The two source tables are registered as temporary views named after them.
    """
    t = Tables(spark, base)
    t.metric_facts.createOrReplaceTempView("metric_facts")
    t.pay_calendar.createOrReplaceTempView("pay_calendar")
    inputs = {"metric": "hold time", "icp_client": "Altiva",
              "start_date": cfg.WINDOW_START, "end_date": cfg.WINDOW_END}
    return metric_from_sql(spark, RATIO_METRIC_SQL_TEMPLATE, inputs, {"metric": "callback rate"},
                           required=["metric", "icp_client", "start_date", "end_date"])
