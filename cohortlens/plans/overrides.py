"""Device-lock override rate per agent.

Override lines are dated by their creation time shifted back a fixed five
hours (no daylight rule).  Each line finds its agent from the staging row of
the same line, or else from the roster by login (trimmed, lower-cased) within
the employment period on the staging date, or the shifted date when staging
has none.  Lines created by ``Web`` are left out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio
from cohortlens.functions.nulls import label_or
from cohortlens.functions.text import normalize_key
from cohortlens.functions.time import shift_hours

DAY_SHIFT_HOURS = -5
EXCLUDED_CREATOR = "Web"
UNKNOWN_CLIENT = "Client Unknown"
UNKNOWN_UNIT = "Business Unit Unknown"


def line_day(created: str = "created_date"):
    """The date a line counts on: creation time minus five hours."""
    return F.to_date(shift_hours(F.col(created), DAY_SHIFT_HOURS))


def lines_in_window(lines: DataFrame, start: _dt.date, end: _dt.date, drop_web: bool = True) -> DataFrame:
    """Lines whose shifted date lies in ``start..end``, with that date as ``line_day``."""
    out = lines.withColumn("line_day", line_day())
    cond = F.col("line_day").between(F.lit(start), F.lit(end))
    if drop_web:
        cond = cond & (F.trim(F.col("created_by")) != F.lit(EXCLUDED_CREATOR))
    return out.where(cond)


def with_bounds(lines: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Lines within a one-row table of date bounds, carrying the bounds as columns."""
    bounds = lines.sparkSession.range(1).select(
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
    # A one-row table: broadcasting it is always safe.
    paired = lines.crossJoin(F.broadcast(bounds))
    return paired.where(line_day().between(F.col("start_date"), F.col("end_date")))


def attach_agents(lines: DataFrame, staging: DataFrame, roster: DataFrame) -> DataFrame:
    """Lines with every staging match and every roster match.

    Adds ``staging_expert_id``, ``staging_client``, ``staging_unit``,
    ``segdate``, ``roster_expert_id`` and ``expert_id`` (staging first).  The
    roster matches on the normalised login with ``hire_dt <= day <= term_dt``;
    an open (null) end date matches nothing.
    """
    st = staging.select(
        F.col("interaction_line_id").alias("__st_line"),
        F.col("expert_id").alias("staging_expert_id"),
        F.col("client").alias("staging_client"),
        F.col("business_unit").alias("staging_unit"),
        F.col("segdate"))
    with_staging = lines.join(st, lines["interaction_line_id"] == st["__st_line"], "left").drop("__st_line")
    with_staging = with_staging.withColumns({
        "__login": normalize_key(F.col("created_by")),
        "__match_day": F.coalesce(F.col("segdate"), F.col("line_day")),
    })
    ro = roster.select(
        normalize_key(F.col("win_auth")).alias("__ro_login"),
        F.col("expert_id").alias("roster_expert_id"), "hire_dt", "term_dt")
    cond = (with_staging["__login"] == ro["__ro_login"]) & \
           (ro["hire_dt"] <= with_staging["__match_day"]) & (with_staging["__match_day"] <= ro["term_dt"])
    joined = with_staging.join(ro, cond, "left")
    return (joined.drop("__login", "__match_day", "__ro_login", "hire_dt", "term_dt")
            .withColumn("expert_id", F.coalesce(F.col("staging_expert_id"), F.col("roster_expert_id"))))


def override_rate_metric(lines: DataFrame, staging: DataFrame, roster: DataFrame, client: str, unit: str,
                         start: _dt.date, end: _dt.date) -> DataFrame:
    """Overrides per flagged interaction per (client, business_unit, expert_id).

    Repeated lines collapse per interaction with a maximum first; ``num`` sums
    the overrides and ``den`` the flags, ``calc`` is their rounded ratio.
    """
    agents = attach_agents(lines_in_window(lines, start, end), staging, roster)
    labelled = agents.withColumns({
        "client": label_or(F.col("staging_client"), UNKNOWN_CLIENT),
        "business_unit": label_or(F.col("staging_unit"), UNKNOWN_UNIT),
    }).where((F.col("client") == F.lit(client)) & (F.col("business_unit") == F.lit(unit)))
    per_interaction = (labelled.groupBy("client", "business_unit", "expert_id", "interaction_id")
                       .agg(F.max("override").alias("override"), F.max("fmip_flag").alias("flag")))
    return (per_interaction.groupBy("client", "business_unit", "expert_id")
            .agg(F.sum("override").cast("long").alias("num"), F.sum("flag").cast("long").alias("den"))
            .withColumn("calc", ratio("num", "den", 3)))


def overrides_per_login(lines: DataFrame) -> DataFrame:
    """Per normalised login: distinct interactions, overrides and flagged interactions.

    Lines repeated within an interaction count once (maximum first).
    """
    first = (lines.withColumn("login", normalize_key(F.col("created_by")))
             .groupBy("login", "interaction_id")
             .agg(F.max("override").alias("override"), F.max("fmip_flag").alias("flag")))
    return first.groupBy("login").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.sum("override").cast("long").alias("overrides"),
        F.sum("flag").cast("long").alias("flagged"))
