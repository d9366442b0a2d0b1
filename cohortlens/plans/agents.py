"""What a coach needs to know about one agent: every metric at a glance, and the behaviour to practise."""

from __future__ import annotations

import datetime as _dt
from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio
from cohortlens.functions.text import digits_to_int
from cohortlens.operators.aggregate import ratio_of_sums
from cohortlens.operators.filters import apply_validity, exclude_sites
from cohortlens.operators.selection import Selection, average_percentile, case_of
from cohortlens.plans.checklist import SCORED
from cohortlens.plans.ratio_metric import facts_in_window, weighted_facts
from cohortlens.session import materialize


def agent_scorecard(facts: DataFrame, calendar: DataFrame | None, weak: Mapping[str, Selection], start: _dt.date,
                    end: _dt.date, least: float = 10, site_exclude: Sequence[str] = ()) -> DataFrame:
    """One row per client and agent with each metric's ratio and its percentile among the client's agents.

    ``weak`` names the metrics, in the order of their columns, and for each the
    tail that needs attention; ``weak_in`` lists the metrics in which the agent is
    in it.  All spellings of a metric and all sites of an agent count together.  A
    metric with a denominator below ``least`` is null.
    """
    named = facts_in_window(facts, None, None, start, end).withColumn("metric_key", F.lower(F.trim("metric")))
    counted = exclude_sites(named.where(F.col("metric_key").isin(*weak)), site_exclude)
    sums = ratio_of_sums(weighted_facts(counted, calendar), ["icp_client", "expert_id", "metric_key"],
                         F.col("numerator") * F.col("__w"), F.col("denominator") * F.col("__w"))
    ranked = average_percentile(apply_validity(sums, least), "calc", ["icp_client", "metric_key"])
    key = F.col("metric_key")
    needs_work = case_of(key, {name: tail.keep(F.col("percentile")) for name, tail in weak.items()}, F.lit(False))
    columns = [F.max(F.when(key == name, F.col(value))).alias(name.replace(" ", "_") + suffix)
               for name in weak for value, suffix in (("calc", ""), ("percentile", "_percentile"))]
    return ranked.groupBy("icp_client", "expert_id").agg(
        *columns, F.array_sort(F.collect_list(F.when(needs_work, key))).alias("weak_in"))


def coaching_focus(calls: DataFrame, behaviours: Sequence[str] = SCORED) -> DataFrame:
    """For each agent the behaviour in which they trail their team most, with a recording that lacks it.

    ``calls`` are ``merged_calls``; those with checklist events count.  A team is
    all calls of a client and unit letter, and an agent has a row in each of their teams; null letters
    and a null agent are values of their own.  Rates are compared as exact
    fractions, and ties take the first behaviour by name.  The recording is of the
    agent's latest such call that has one.
    """
    team, agent = ["business_unit_", "client_"], digits_to_int("employee").alias("employee_int")

    def latest_without(name: str):
        lacks = (F.col(name) == 0) & F.col("url").isNotNull()
        return F.min(F.when(lacks, F.struct((-F.unix_date("call_date")).alias("day"), "url")))["url"]

    agents = materialize(calls.where("model_match = 1").groupBy(*team, agent).agg(
        F.count(F.lit(1)).alias("calls"),
        F.array(*(F.struct(F.lit(n).alias("name"), F.sum(n).alias("shown"), latest_without(n).alias("url"))
                  for n in behaviours)).alias("agent")), "agent-behaviours")
    teams = agents.groupBy(*(F.col(c).alias(f"__{c}") for c in team)).agg(
        F.sum("calls").alias("team_calls"),
        F.array(*(F.sum(F.col("agent")[i]["shown"]) for i in range(len(behaviours)))).alias("team"))
    both = agents.join(teams, F.col(team[0]).eqNullSafe(F.col(f"__{team[0]}")) & F.col(team[1]).eqNullSafe(F.col(f"__{team[1]}")))

    def times(a, b):  # products of two counts may pass 64 bits
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")

    # Over the same two denominators, the larger the gap, the smaller this difference.
    gaps = F.zip_with("agent", "team", lambda own, all_: F.struct(
        (times(own.shown, F.col("team_calls")) - times(all_, F.col("calls"))).alias("ahead"),
        own["name"].alias("name"), own.shown.alias("shown"), all_.alias("team_shown"), own.url.alias("url")))
    return both.withColumn("most", F.array_min(gaps)).select(
        *team, F.col("employee_int").cast("string").alias("expert_id"), "calls", F.col("most")["name"].alias("behaviour"),
        ratio(F.col("most.shown"), "calls").alias("agent_rate"), ratio(F.col("most.team_shown"), "team_calls").alias("team_rate"),
        F.col("most.url").alias("recording_link"))
