"""Reports on call data: checklist score, transfers, overrides and recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.maps import EVIDENCE_KEY, call_id, map_value
from cohortlens.functions.nulls import label_or, present_flag
from cohortlens.functions.text import agent_day_key, digits_to_int, leading_chars, normalize_key, unit_letter
from cohortlens.functions.time import (elapsed_seconds, iso_instant, local_wall_clock, shift_hours,
                                       utc_wall_clock, wall_clock_micros)
from cohortlens.operators.compare import distinct_ids
from cohortlens.plans import agents
from cohortlens.plans import checklist as ck
from cohortlens.plans import overrides as ov
from cohortlens.plans import transfers as tr
from cohortlens.plans import lookups
from cohortlens.reports import weekly as cfg
from cohortlens.sources.tables import Tables

S, E = cfg.WINDOW_START, cfg.WINDOW_END


def roster_agents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct agents of the roster."""
    return distinct_ids(Tables(spark, base).roster)


# ------------------------------------------------------------------ checklist

def behavior_flags(spark: SparkSession, base: str) -> DataFrame:
    """Checklist behaviour flags per call in the weekly window."""
    return ck.behavior_flags(Tables(spark, base).behavior_events, S, E)


def behavior_pivot_all(spark: SparkSession, base: str) -> DataFrame:
    """Six behaviour flags and the event count per call, over every event."""
    names = ["ask_for_the_sale", "examples_of_coverage", "discovery_questions", "transition_statement",
             "price", "rrr"]
    return ck.behavior_pivot(Tables(spark, base).behavior_events, names)


def behavior_score_all(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour flags merged over feeds into a 0-10 score per call, over every event."""
    return ck.behavior_score_by_call(Tables(spark, base).behavior_events)


def workorder_events_by_local_date(spark: SparkSession, base: str) -> DataFrame:
    """Work-order checklist events of the window by US Central date."""
    ev = Tables(spark, base).behavior_events.where(
        (F.col("feed") == ck.LOCAL_DATE_FEED) & (F.col("ingest_date") >= F.lit(S.isoformat())))
    parsed = ev.select("ingest_date", map_value("payload", "Time").alias("time_text"),
                       call_id("payload").alias("call_id"),
                       map_value("payload", "ExtraData_behavior").alias("behavior"))
    parsed = parsed.withColumn("local_date", F.to_date(local_wall_clock(iso_instant("time_text"), ck.LOCAL_TZ)))
    return parsed.where(F.col("local_date").between(F.lit(S), F.lit(E))).select(
        "ingest_date", "time_text", "local_date", "call_id", "behavior")


def home_events_by_instant(spark: SparkSession, base: str) -> DataFrame:
    """Home-feed events from the window's first midnight to the midnight after its end."""
    ev = Tables(spark, base).behavior_events.where(
        F.col("feed").isin("home_1", "home_2", "home_3") & (F.col("ingest_date") >= F.lit(S.isoformat())))
    parsed = ev.select("feed", map_value("payload", "Time").alias("time_text"),
                       call_id("payload").alias("call_id")).withColumn("instant", iso_instant("time_text"))
    kept = parsed.where(F.coalesce(ck.window_predicate(S, E), F.lit(False)))
    return kept.select("feed", "time_text", utc_wall_clock("instant").alias("event_utc"), "call_id")


def funnel_by_call(spark: SparkSession, base: str) -> DataFrame:
    """Sales funnel per call over both feeds in the window."""
    return ck.funnel_calls(Tables(spark, base).sales_funnel, S, E)


def funnel_by_feed(spark: SparkSession, base: str) -> DataFrame:
    """Sales funnel per call and feed, stacked."""
    return ck.funnel_calls_per_feed(Tables(spark, base).sales_funnel, S, E)


def _legs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    flags = ck.behavior_flags(t.behavior_events, S, E)
    calls = ck.funnel_calls(t.sales_funnel, S, E)
    return t, flags, calls


def inbound_calls(spark: SparkSession, base: str) -> DataFrame:
    """In-scope inbound calls of the window with attributes, time, sales and flags."""
    t, flags, calls = _legs(spark, base)
    return ck.inbound_calls(t.call_segments, t.routing_dim, t.call_tags, calls, flags, S, E)


def outbound_calls(spark: SparkSession, base: str) -> DataFrame:
    """In-scope outbound legs of the window merged per inbound call."""
    t, flags, calls = _legs(spark, base)
    return ck.outbound_calls(t.outbound_links, t.routing_dim, t.call_tags, calls, flags, S, E)


def call_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Calls of the window merged and credited to their earliest agent, with the behaviour score."""
    t = Tables(spark, base)
    return ck.call_rollup_from_sources(t.call_segments, t.outbound_links, t.routing_dim, t.call_tags,
                                       t.behavior_events, t.sales_funnel, S, E)


def _season_calls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ck.merged_calls(*ck.legs_from_sources(t.call_segments, t.outbound_links, t.routing_dim, t.call_tags, t.behavior_events,
                                                 t.sales_funnel, cfg.SEASON_START, cfg.SEASON_END))


def behavior_lift(spark: SparkSession, base: str) -> DataFrame:
    """Sale rate of calls with and without each checklist behaviour over the whole season, per client and unit."""
    return ck.behavior_lift(_season_calls(spark, base))


def behavior_to_practise(spark: SparkSession, base: str) -> DataFrame:
    """For each agent the checklist behaviour in which they trail their team most, with a recording that lacks it."""
    return agents.coaching_focus(_season_calls(spark, base))


def checklist_score(spark: SparkSession, base: str, calls: DataFrame | None = None) -> DataFrame:
    """Checklist score per agent for the configured client and unit letters; ``calls`` may hold the call rollup."""
    return ck.checklist_score(calls if calls is not None else call_rollup(spark, base), cfg.CLIENT_LETTER, cfg.UNIT_LETTER)


def checklist_score_all(spark: SparkSession, base: str) -> DataFrame:
    """Checklist score per agent for every client and unit letter pair."""
    return ck.checklist_score_all(call_rollup(spark, base))


def checklist_score_for_roster(spark: SparkSession, base: str) -> DataFrame:
    """Checklist score for the roster's agents, restricted after calls are credited."""
    return ck.checklist_score(call_rollup(spark, base), cfg.CLIENT_LETTER, cfg.UNIT_LETTER,
                              with_site=False, ids=roster_agents(spark, base))


def outbound_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Outbound legs and resolution time per inbound call, over all legs."""
    return ck.leg_resolution(Tables(spark, base).outbound_links)


def calls_within_cap(spark: SparkSession, base: str) -> DataFrame:
    """Calls with an inbound leg and at most eight hours in total."""
    t = Tables(spark, base)
    return ck.calls_within_cap(t.call_segments, t.outbound_links)


def first_touch(spark: SparkSession, base: str) -> DataFrame:
    """Per call: agent, routing key and start of its earliest segment.

    Two plain aggregates instead of a distinct count: segments collapse per
    (call, segment id) first, then per call, so both levels combine map-side.
    """
    seg = Tables(spark, base).call_segments
    first = F.min(F.struct("segstart", "interaction_id", "answering_id", "interaction_routing_key"))
    per_segment = seg.groupBy("reservation_id", "interaction_id").agg(
        first.alias("__f"), F.min("event_date_cst").alias("__d"))
    return per_segment.groupBy("reservation_id").agg(
        F.min("__f").alias("__f"), F.min("__d").alias("first_date"),
        F.count("interaction_id").alias("segments")).select(
        "reservation_id", F.col("__f.segstart").alias("first_segstart"), "first_date",
        F.col("__f.answering_id").alias("first_answering_id"),
        F.col("__f.interaction_routing_key").alias("first_routing_key"), "segments")


def inbound_segments_with_matches(spark: SparkSession, base: str) -> DataFrame:
    """Inbound segments of the window with their funnel, flags and tags attached (left joins)."""
    t, flags, calls = _legs(spark, base)
    seg = t.call_segments.where((F.col("direction") == "inbound")
                                & F.col("event_date_cst").between(F.lit(S), F.lit(E)))
    f = calls.select(F.col("reservation_id").alias("__f"), "funnel_match", "opportunity_ch")
    b = flags.select(F.col("reservation_id").alias("__b"), "model_match", "ask_for_the_sale")
    g = t.call_tags.select(F.col("reservation_id").alias("__g"), "recording_link")
    out = seg.join(f, seg["reservation_id"] == f["__f"], "left")
    out = out.join(b, out["reservation_id"] == b["__b"], "left")
    out = out.join(g, out["reservation_id"] == g["__g"], "left")
    return out.select("interaction_id", "reservation_id", "funnel_match", "opportunity_ch", "model_match",
                      "ask_for_the_sale", "recording_link")


def segments_with_routing(spark: SparkSession, base: str) -> DataFrame:
    """Window segments with the routing row valid on their date, key case ignored."""
    t = Tables(spark, base)
    seg = t.call_segments.where(F.col("event_date_cst").between(F.lit(S), F.lit(E)))
    rk = t.routing_dim.select("routingrulekey", "startdate", "enddate", "client", "business_unit", "subclient")
    cond = (F.lower(seg["interaction_routing_key"]) == F.lower(rk["routingrulekey"])) & \
        seg["event_date_cst"].between(rk["startdate"], rk["enddate"])
    return seg.join(rk, cond, "left").select(
        "interaction_id", "interaction_routing_key", "event_date_cst", "routingrulekey", "startdate",
        "client", "business_unit", "subclient")


def routing_in_scope(spark: SparkSession, base: str) -> DataFrame:
    """Routing rows of the sales-enabled lines of business."""
    return ck.routing_scope(Tables(spark, base).routing_dim)


def longest_segment_per_agent(spark: SparkSession, base: str) -> DataFrame:
    """Each answering agent's longest segment (then latest date, start, smallest id)."""
    seg = Tables(spark, base).call_segments.withColumn(
        "talk_seconds", elapsed_seconds("segstart", "segstop"))
    key = F.struct((-F.col("talk_seconds")).alias("l"), (-F.unix_date("event_date_cst")).alias("d"),
                   (-wall_clock_micros("segstart")).alias("s"), F.col("interaction_id").alias("i"),
                   F.col("reservation_id").alias("r"), F.col("talk_seconds").alias("t"))
    return seg.groupBy("answering_id").agg(F.min(key).alias("__b")).select(
        "answering_id", F.col("__b.i").alias("interaction_id"), F.col("__b.r").alias("reservation_id"),
        F.col("__b.t").alias("talk_seconds"))


# ------------------------------------------------------------------ transfers

def transfer_duration(spark: SparkSession, base: str) -> DataFrame:
    """Mean post-transfer seconds per agent for the configured client and unit."""
    t = Tables(spark, base)
    return tr.transfer_duration_metric(t.transfers, t.call_tags, cfg.CALL_CLIENT, cfg.CALL_UNIT, S, E)


def transfer_seconds_per_agent(spark: SparkSession, base: str) -> DataFrame:
    """Post-transfer seconds over counted transfers per agent, all dates and clients."""
    t = Tables(spark, base)
    return tr.transfer_seconds_per_agent(t.transfers, t.call_tags)


def transfers_with_tags(spark: SparkSession, base: str) -> DataFrame:
    """Transfer and tag pairs of a reservation whose post-transfer time is at least 90 s."""
    t = Tables(spark, base)
    pairs = tr.transfer_tag_pairs(t.transfers, t.call_tags)
    return pairs.where(F.col("duration_seconds") >= cfg.MIN_RECORDING_SECONDS).select(
        "reservation_id", "interaction_id", "expert_id", "outdial_segstart", "segstop", "duration_seconds")


def longest_call_links(spark: SparkSession, base: str) -> DataFrame:
    """Recording of each roster agent's longest qualifying call segment."""
    t = Tables(spark, base)
    return longest_call_links_for(spark, base, roster_agents(spark, base), t)


def longest_call_links_for(spark: SparkSession, base: str, ids: DataFrame, t: Tables | None = None) -> DataFrame:
    """Recording of the longest qualifying call segment for the agents in ``ids``."""
    t = t or Tables(spark, base)
    return lookups.longest_call_links(t.call_segments, t.call_tags, cfg.CALL_CLIENT, cfg.CALL_UNIT, S, E,
                cfg.MIN_RECORDING_SECONDS, ids)


def longest_outdial_links(spark: SparkSession, base: str) -> DataFrame:
    """Recording of each roster agent's longest qualifying stay after a client transfer."""
    return longest_outdial_links_for(spark, base, roster_agents(spark, base))


def longest_outdial_links_for(spark: SparkSession, base: str, ids: DataFrame) -> DataFrame:
    """Recording of the longest qualifying post-transfer stay for the agents in ``ids``."""
    t = Tables(spark, base)
    return tr.longest_outdial_links(t.transfers, t.call_tags, cfg.CALL_CLIENT, cfg.CALL_UNIT, S, E,
                                    cfg.MIN_RECORDING_SECONDS, ids)


# ------------------------------------------------------------------ overrides

def override_rate(spark: SparkSession, base: str) -> DataFrame:
    """Overrides per flagged interaction per agent for the configured client and unit."""
    t = Tables(spark, base)
    return ov.override_rate_metric(t.override_lines, t.override_staging, t.roster, cfg.CALL_CLIENT,
                                   cfg.CALL_UNIT, S, E)


def overrides_per_login(spark: SparkSession, base: str) -> DataFrame:
    """Interactions, overrides and flagged interactions per normalised login."""
    return ov.overrides_per_login(Tables(spark, base).override_lines)


def override_agents(spark: SparkSession, base: str) -> DataFrame:
    """Window override lines with the agent found from staging or the roster."""
    t = Tables(spark, base)
    lines = ov.lines_in_window(t.override_lines, S, E)
    return ov.attach_agents(lines, t.override_staging, t.roster).select(
        "interaction_line_id", "created_by", "staging_expert_id", "roster_expert_id", "expert_id")


def override_lines_in_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Override lines within a one-row table of window bounds."""
    return ov.with_bounds(Tables(spark, base).override_lines, S, E)


# ------------------------------------------------------------------ column functions

def routing_key_codes(spark: SparkSession, base: str) -> DataFrame:
    """Normalised routing key, 3-letter code, unit letter and agent-day key per segment."""
    seg = Tables(spark, base).call_segments
    return seg.select("interaction_id",
                      normalize_key("interaction_routing_key").alias("key_norm"),
                      leading_chars("interaction_routing_key", 3).alias("key_code"),
                      unit_letter("interaction_routing_key").alias("unit_letter"),
                      agent_day_key("answering_id", "event_date_cst").alias("agent_day_key"))


def override_dates(spark: SparkSession, base: str) -> DataFrame:
    """Shifted creation times and dates of override lines matched to staging."""
    t = Tables(spark, base)
    lines, st = t.override_lines.alias("l"), t.override_staging.alias("s")
    pairs = lines.join(st, F.col("l.interaction_line_id") == F.col("s.interaction_line_id"), "inner")
    shifted = shift_hours(F.col("l.created_date"), ov.DAY_SHIFT_HOURS)
    midnight = F.timestamp_add("DAY", F.lit(1), F.to_date(F.col("l.created_date")).cast("timestamp_ntz"))
    return pairs.select(
        F.col("l.interaction_line_id").alias("interaction_line_id"),
        shifted.alias("shifted"),
        F.to_date(shifted).alias("shifted_date"),
        F.date_format(F.to_date(shifted), "yyyy-MM-dd").alias("date_text"),
        elapsed_seconds(F.col("l.created_date"), midnight).alias("seconds_to_midnight"),
        F.datediff(F.col("s.segdate"), F.to_date(shifted)).alias("days_to_segdate"))


def event_times(spark: SparkSession, base: str) -> DataFrame:
    """Event times parsed and shown as UTC and US Central wall-clock times."""
    ev = Tables(spark, base).behavior_events
    parsed = ev.select("feed", "ingest_date", map_value("payload", "Time").alias("time_text")) \
        .withColumn("__i", iso_instant("time_text"))
    local = local_wall_clock("__i", ck.LOCAL_TZ)
    return parsed.select("feed", "ingest_date", "time_text", utc_wall_clock("__i").alias("utc"),
                         local.alias("local"), F.to_date(local).alias("local_date"))


def event_fields(spark: SparkSession, base: str) -> DataFrame:
    """Payload fields of every event, null when absent."""
    ev = Tables(spark, base).behavior_events
    return ev.select("feed", map_value("payload", "Name").alias("event_name"),
                     call_id("payload").alias("call_id"),
                     map_value("payload", "ExtraData_behavior").alias("behavior"),
                     F.char_length(map_value("payload", EVIDENCE_KEY)).cast("int").alias("evidence_chars"))


def staging_labels(spark: SparkSession, base: str) -> DataFrame:
    """Staging rows with unknown labels filled and an agent-present flag."""
    st = Tables(spark, base).override_staging
    return st.select("interaction_line_id",
                     label_or("client", ov.UNKNOWN_CLIENT).alias("client_label"),
                     label_or("business_unit", ov.UNKNOWN_UNIT).alias("unit_label"),
                     present_flag("expert_id").alias("has_agent"),
                     F.col("segdate").alias("segdate_or_none"))


def agent_id_casts(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct answering id as an integer, back as text, and as a double."""
    ids = Tables(spark, base).call_segments.select("answering_id").where(
        F.col("answering_id").isNotNull()).distinct()
    as_int = digits_to_int("answering_id")
    return ids.select("answering_id", as_int.alias("as_int"), as_int.cast("string").alias("as_text"),
                      as_int.cast("double").alias("as_double"))
