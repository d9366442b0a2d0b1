"""Example recordings per agent, looked up for the final cohort."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import elapsed_seconds, wall_clock_micros
from cohortlens.operators.compare import restrict_to_ids


def longest_per_agent(df: DataFrame, agent_col: str | list[str], length_col: str, date_col: str, start_col: str,
                      link_col: str) -> DataFrame:
    """One row per agent: the link of the longest row, then latest date, then latest start,
    then smallest link.

    Done as a minimum over a sort key rather than a window: the aggregate is
    combined map-side, so an agent with a huge share of the rows still ends
    as one small partial result per task.
    """
    key = F.struct(
        (-F.col(length_col)).alias("l"),
        (-F.unix_date(F.col(date_col))).alias("d"),
        (-wall_clock_micros(F.col(start_col))).alias("s"),
        F.col(link_col).alias("link"))
    agent = [agent_col] if isinstance(agent_col, str) else agent_col
    return (df.groupBy(*agent).agg(F.min(key).alias("__best"))
            .select(*agent, F.col("__best.link").alias(link_col)))


def _calls_with_tags(segments: DataFrame, tags: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every segment in the window with every tag row of its reservation, and how long it took."""
    s = segments.where(F.col("event_date_cst").between(F.lit(start), F.lit(end))).select(
        "reservation_id", "event_date_cst", "segstart", elapsed_seconds("segstart", "segstop").alias("talk_seconds"))
    return s.join(tags.where(F.col("recording_link").isNotNull()), "reservation_id")


def longest_call_links(segments: DataFrame, tags: DataFrame, client: str, unit: str,
                       start: _dt.date, end: _dt.date, min_seconds: int = 90,
                       ids: DataFrame | None = None) -> DataFrame:
    """Per agent, the recording of the longest call segment of at least ``min_seconds``.

    Segments pair with every tag row of their reservation; the tag gives the
    agent, client, unit and link.
    """
    t = tags.where((F.col("client") == F.lit(client)) & (F.col("business_unit") == F.lit(unit)))
    if ids is not None:
        t = restrict_to_ids(t, ids, "expert_id")
    pairs = _calls_with_tags(segments, t, start, end).where(F.col("talk_seconds") >= F.lit(min_seconds))
    return longest_per_agent(pairs, "expert_id", "talk_seconds", "event_date_cst", "segstart", "recording_link")


@dataclass(frozen=True)
class RecordingScope:
    """Whose calls may serve as an example, and how long they must be."""

    client: str
    unit: str
    min_seconds: int = 90


def longest_call_links_by_job(segments: DataFrame, tags: DataFrame, scopes: Mapping[str, RecordingScope],
                              start: _dt.date, end: _dt.date, ids: DataFrame) -> DataFrame:
    """``longest_call_links`` for several jobs at once, each within its own scope.

    ``ids`` has a ``job`` and an ``expert_id``.  The scopes are settings, one row for each job.
    """
    rows = [(job, s.client, s.unit, s.min_seconds) for job, s in scopes.items()]
    scope = tags.sparkSession.createDataFrame(rows, "job string, client string, business_unit string, min_seconds long")
    wanted = tags.join(F.broadcast(scope), ["client", "business_unit"]).join(ids.distinct(), ["job", "expert_id"], "left_semi")
    pairs = _calls_with_tags(segments, wanted.drop("segstop"), start, end).where(F.col("talk_seconds") >= F.col("min_seconds"))
    return longest_per_agent(pairs, ["job", "expert_id"], "talk_seconds", "event_date_cst", "segstart", "recording_link")
