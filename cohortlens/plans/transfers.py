"""Post-transfer time: how long an agent stays on after transferring a call.

Transfers are paired with every call tag of the same reservation; the stay is
the whole seconds from the outdial start to the tag's stop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio
from cohortlens.functions.time import elapsed_seconds
from cohortlens.operators.compare import restrict_to_ids
from cohortlens.plans.lookups import longest_per_agent

CLIENT_TRANSFER = {"outdial_type": "client", "disposition": "transfer"}


def transfer_tag_pairs(transfers: DataFrame, tags: DataFrame) -> DataFrame:
    """Every transfer with every tag row of its reservation, with ``duration_seconds``."""
    t = transfers.alias("t")
    g = tags.alias("g")
    pairs = t.join(g, F.col("t.reservation_id") == F.col("g.reservation_id"), "inner")
    return pairs.select(
        F.col("t.reservation_id").alias("reservation_id"),
        F.col("t.interaction_id").alias("interaction_id"),
        F.col("t.event_date_cst").alias("event_date_cst"),
        F.col("t.outdial_segstart").alias("outdial_segstart"),
        F.col("t.outdial_type").alias("outdial_type"),
        F.col("t.disposition").alias("disposition"),
        F.col("t.dialed_number").alias("dialed_number"),
        F.col("g.expert_id").alias("expert_id"),
        F.col("g.client").alias("client"),
        F.col("g.business_unit").alias("business_unit"),
        F.col("g.recording_link").alias("recording_link"),
        F.col("g.segstop").alias("segstop"),
        elapsed_seconds(F.col("t.outdial_segstart"), F.col("g.segstop")).alias("duration_seconds"))


def client_transfers(transfers: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Transfers to the client (exact type and disposition), optionally within a date range."""
    cond = (F.col("outdial_type") == CLIENT_TRANSFER["outdial_type"]) & \
           (F.col("disposition") == CLIENT_TRANSFER["disposition"])
    if start is not None:
        cond = cond & F.col("event_date_cst").between(F.lit(start), F.lit(end))
    return transfers.where(cond)


def _scoped_tags(tags: DataFrame, client: str | None, unit: str | None) -> DataFrame:
    cond = F.lit(True)
    if client is not None:
        cond = cond & (F.col("client") == F.lit(client))
    if unit is not None:
        cond = cond & (F.col("business_unit") == F.lit(unit))
    return tags.where(cond)


def transfer_duration_metric(transfers: DataFrame, tags: DataFrame, client: str, unit: str,
                             start: _dt.date, end: _dt.date) -> DataFrame:
    """Mean post-transfer seconds per (expert_id, client, business_unit).

    ``num`` sums the stays, ``den`` counts pairs with a dialled number, and
    ``calc`` is their ratio rounded to whole seconds (0 when ``den`` is 0).
    ``site`` is null.
    """
    pairs = transfer_tag_pairs(client_transfers(transfers, start, end), _scoped_tags(tags, client, unit))
    return (pairs.groupBy("expert_id", "client", "business_unit")
            .agg(F.sum("duration_seconds").alias("num"), F.count("dialed_number").alias("den"))
            .select("expert_id", "client", "business_unit", F.lit(None).cast("string").alias("site"),
                    "num", "den", ratio("num", "den", 0).alias("calc")))


def transfer_seconds_per_agent(transfers: DataFrame, tags: DataFrame) -> DataFrame:
    """Total stay over the count of pairs with a dialled number, per tag agent, all dates."""
    pairs = transfer_tag_pairs(client_transfers(transfers), tags)
    return (pairs.groupBy("expert_id")
            .agg(F.sum("duration_seconds").alias("total_seconds"),
                 F.count("dialed_number").alias("dialed_count"))
            .withColumn("mean_seconds", ratio("total_seconds", "dialed_count", 0)))


def longest_outdial_links(transfers: DataFrame, tags: DataFrame, client: str, unit: str,
                          start: _dt.date, end: _dt.date, min_seconds: int = 90,
                          ids: DataFrame | None = None) -> DataFrame:
    """Per agent, the recording of the longest client-transfer stay of at least ``min_seconds``."""
    t = _scoped_tags(tags, client, unit).where(F.col("recording_link").isNotNull())
    if ids is not None:
        t = restrict_to_ids(t, ids, "expert_id")
    pairs = transfer_tag_pairs(client_transfers(transfers, start, end), t)
    pairs = pairs.where(F.col("duration_seconds") >= F.lit(min_seconds))
    return longest_per_agent(pairs, "expert_id", "duration_seconds", "event_date_cst", "outdial_segstart",
                             "recording_link")
