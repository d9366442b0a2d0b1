"""Metric families on small made-up tables, with results worked out by hand."""

import datetime as dt

from cohortlens.functions.nulls import label_or, present_flag
from cohortlens.plans import lookups, ratio_metric as rm
from cohortlens.plans import overrides as ov
from cohortlens.plans import transfers as tr
from cohortlens.reports import calls, cohorts
from cohortlens.sources.tables import TABLE_SCHEMAS

S, E = dt.date(2026, 3, 6), dt.date(2026, 3, 20)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def store(spark, folder, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def day(n):
    return dt.date(2026, 3, n)


def at(n, hour, minute=0, second=0):
    return dt.datetime(2026, 3, n, hour, minute, second)


# ------------------------------------------------------------------ ratio metrics

def facts(spark):
    return table(spark, "metric_facts", [
        ("1", "Talk Time", "C", "s", day(6), 10.0, 2.0),    # this day is in the calendar twice
        ("1", "Talk Time", "C", "s", day(7), 5.0, 3.0),
        ("1", "Talk Time", "C", "s", day(20), 1.0, 1.0),    # not in the calendar: counts once
        ("1", "Talk Time", "C", "s", day(5), 100.0, 1.0),   # a day early
        ("1", "Talk Time", "C", "s", day(21), 100.0, 1.0),  # a day late
        ("1", "Talk Time ", "C", "s", day(7), 100.0, 1.0),  # a stray space
        ("1", "Talk Time", "c", "s", day(7), 100.0, 1.0),   # another client
        ("2", "TALK TIME", "C", None, day(7), None, 4.0),
        ("3", "talk time", "C", "s", day(7), 3.0, 0.0)])


def calendar(spark):
    return table(spark, "pay_calendar", [(at(6, 0),), (at(6, 0),), (at(7, 0),), (at(8, 0),), (None,)])


def test_ratio_metric_counts_a_repeated_calendar_day_twice(spark):
    got = rm.ratio_metric(facts(spark), calendar(spark), "Talk Time", "C", S, E)
    assert rows(got) == [("1", "Talk Time", "C", "s", 26.0, 8.0, 3.25), ("2", "TALK TIME", "C", None, None, 4.0, 0.0),
                         ("3", "talk time", "C", "s", 3.0, 0.0, 0.0)]


def test_ratio_metric_for_given_agents(spark):
    ids = spark.createDataFrame([("1",), ("1",), ("9",)], "expert_id string")
    got = rm.ratio_metric(facts(spark), calendar(spark), "talk time", "C", S, E, ids)
    assert rows(got, "expert_id", "num", "den") == [("1", 26.0, 8.0)]


def test_facts_joined_to_calendar_rows(spark):
    kept = rm.facts_in_window(facts(spark), "talk time", "C", S, E)
    assert kept.count() == 5
    joined = rm.join_calendar(kept.where("expert_id = '1'"), calendar(spark))
    assert rows(joined, "date", "event_date") == [
        (day(20), None), (day(6), at(6, 0)), (day(6), at(6, 0)), (day(7), at(7, 0))]


# ------------------------------------------------------------------ transfers and recordings

def transfers(spark):
    return table(spark, "transfers", [
        ("r1", "i1", day(6), at(6, 9), "client", "transfer", "555"),
        ("r2", "i2", day(20), at(20, 10), "client", "transfer", None),
        ("r3", "i3", day(7), at(7, 10), "Client", "transfer", "555"),
        ("r4", "i4", day(7), at(7, 10), "client", "hangup", "555"),
        ("r5", "i5", day(21), at(21, 10), "client", "transfer", "555"),
        ("r6", "i6", day(8), at(8, 10), "client", "transfer", None),
        ("r7", "i7", day(8), at(8, 10), "client", "transfer", "555")])


def tags(spark):
    stops = {"r1": at(6, 9, 2), "r2": at(20, 10, 2), "r3": at(7, 11), "r4": at(7, 11), "r5": at(21, 10, 1), "r6": at(8, 10, 1)}
    found = [(r, "B" if r == "r6" else "A", "V", "S", f"link-{r}", stop) for r, stop in stops.items()]
    return table(spark, "call_tags", [*found, found[0]])  # the first tag is there twice


def test_transfers_pair_with_every_tag_of_their_call(spark):
    got = tr.transfer_tag_pairs(transfers(spark), tags(spark)).where("reservation_id in ('r1', 'r2', 'r7')")
    assert rows(got, "reservation_id", "expert_id", "duration_seconds") == [
        ("r1", "A", 120), ("r1", "A", 120), ("r2", "A", 120)]


def test_transfer_duration(spark):
    got = tr.transfer_duration_metric(transfers(spark), tags(spark), "V", "S", S, E)
    # 120 s twice and 120 s over the two pairs with a dialled number; B has none.
    assert rows(got) == [("A", "V", "S", None, 360, 2, 180.0), ("B", "V", "S", None, 60, 0, 0.0)]
    assert tr.transfer_duration_metric(transfers(spark), tags(spark), "V", "other", S, E).count() == 0
    everything = tr.transfer_seconds_per_agent(transfers(spark), tags(spark))
    assert rows(everything) == [("A", 420, 3, 140.0), ("B", 60, 0, 0.0)]


def test_longest_outdial_prefers_the_later_day_among_equals(spark):
    got = tr.longest_outdial_links(transfers(spark), tags(spark), "V", "S", S, E)
    assert rows(got) == [("A", "link-r2")]  # B's minute is too short
    assert rows(tr.longest_outdial_links(transfers(spark), tags(spark), "V", "S", S, E, 60)) == [
        ("A", "link-r2"), ("B", "link-r6")]


def segment(call, number, agent, start, seconds, direction="inbound"):
    return (call, number, agent, "KEY_1", direction, "handled", start.date(), start,
            start + dt.timedelta(seconds=seconds), seconds, 0)


def test_longest_call_recording(spark):
    segments = table(spark, "call_segments", [
        segment("r1", "i1", "x", at(6, 9), 90), segment("r2", "i2", "x", at(6, 10), 90),
        segment("r3", "i3", "x", at(5, 9), 900), segment("r6", "i6", "x", at(8, 9), 89),
        segment("r8", "i8", "x", at(8, 9), 5000)])
    more = table(spark, "call_tags", [("r2", "A", "V", "S", "link-a", None), ("r8", "A", "V", "S", None, None),
                                      ("r8", "C", "W", "S", "link-c", None)])
    found = lookups.longest_call_links(segments, tags(spark).unionByName(more), "V", "S", S, E)
    assert rows(found) == [("A", "link-a")]  # equal lengths: the later start, then the smaller link


def test_longest_segment_per_agent(spark, tmp_path):
    base = store(spark, tmp_path, call_segments=[
        segment("r1", "i1", "1", at(6, 9), 50), segment("r2", "i3", "1", at(7, 9), 50),
        segment("r3", "i2", "1", at(7, 9), 50), segment("r4", "i4", "1", at(7, 8), 50),
        segment("r5", "i5", None, at(7, 8), 7), segment("r6", "i6", "2", at(7, 8), 0)])
    assert rows(calls.longest_segment_per_agent(spark, base)) == [
        ("1", "i2", "r3", 50), ("2", "i6", "r6", 0), (None, "i5", "r5", 7)]


# ------------------------------------------------------------------ overrides

def lines(spark):
    return table(spark, "override_lines", [
        ("n1", "l1", "amy", at(6, 5), 1, 1),              # five hours earlier is still the first day
        ("n1", "l1", "amy", at(6, 5), 1, 1),              # the same line again
        ("n1", "l2", " AMY ", at(21, 4, 59, 59), 0, 1),   # ... and this the last
        ("n2", "l3", "amy", at(10, 12), None, 1),
        ("n3", "l4", "bob", at(10, 12), 1, 1),
        ("n4", "l5", " Web ", at(10, 12), 1, 1),
        ("n5", "l6", "amy", at(6, 4, 59, 59), 1, 1),      # a second too early
        ("n6", "l7", "amy", at(21, 5), 1, 1)])            # too late


def test_override_lines_within_bounds(spark):
    got = ov.with_bounds(lines(spark), S, E)
    assert rows(got, "interaction_line_id") == [("l1",), ("l1",), ("l2",), ("l3",), ("l4",), ("l5",)]
    assert rows(got.select("start_date", "end_date").distinct()) == [(S, E)]
    assert rows(ov.lines_in_window(lines(spark), S, E), "interaction_line_id") == [
        ("l1",), ("l1",), ("l2",), ("l3",), ("l4",)]


def staging(spark):
    return table(spark, "override_staging", [
        ("l1", "7", "V", "S", day(6)), ("l2", None, "V", "S", day(9)), ("l3", None, "V", "S", None),
        ("l9", "8", "V", "S", day(6))])


def roster(spark):
    return table(spark, "roster", [
        ("70", "Amy ", day(1), day(9)),    # ends on the day staging gives for l2
        ("71", "amy", day(10), day(31)),   # starts on the day of l3 itself
        ("72", "amy", day(1), None),       # an open end matches nothing
        ("73", "bob", day(11), day(31))])


def test_agents_of_override_lines(spark):
    got = ov.attach_agents(ov.lines_in_window(lines(spark), S, E), staging(spark), roster(spark)).distinct()
    assert rows(got, "interaction_line_id", "staging_expert_id", "roster_expert_id", "expert_id") == [
        ("l1", "7", "70", "7"), ("l2", None, "70", "70"), ("l3", None, "71", "71"), ("l4", None, None, None)]


def test_override_rate(spark):
    known = ov.override_rate_metric(lines(spark), staging(spark), roster(spark), "V", "S", S, E)
    assert rows(known, "expert_id", "num", "den", "calc") == [("7", 1, 1, 1.0), ("70", 0, 1, 0.0), ("71", None, 1, 0.0)]
    unknown = ov.override_rate_metric(lines(spark), staging(spark), roster(spark), ov.UNKNOWN_CLIENT,
                                      ov.UNKNOWN_UNIT, S, E)
    assert rows(unknown, "expert_id", "num", "den", "calc") == [(None, 1, 1, 1.0)]


def test_overrides_per_login(spark):
    got = ov.overrides_per_login(lines(spark))
    assert rows(got) == [("amy", 4, 3, 4), ("bob", 1, 1, 1), ("web", 1, 1, 1)]


def test_labels_and_presence(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "c string")
    assert rows(df.select(label_or("c", "none"), present_flag("c"))) == [("", 1), ("a", 1), ("none", 0)]


# ------------------------------------------------------------------ calls


def funnel(feed, call, opportunity, sale, on=day(7), unit="solutions"):
    return (feed, call, opportunity, None, sale, "voice", unit, "Connected Home", on)


def test_funnel_by_feed(spark, tmp_path):
    base = store(spark, tmp_path, sales_funnel=[
        funnel("a", "c1", 1, None), funnel("a", "c1", 0, 2), funnel("b", "c1", 0, 0), funnel("b", "c2", 1, 1),
        funnel("b", "c3", 1, 1, unit="Solutions"), funnel("b", "c4", 1, 1, on=day(21))])
    assert rows(calls.funnel_by_feed(spark, base), "feed", "reservation_id", "opportunity_ch", "ai_offer_ch", "sale_ch") == [
        ("a", "c1", 1, 0, 2), ("b", "c1", 0, 0, 0), ("b", "c2", 1, 0, 1)]


def test_flag_counts_of_a_compared_cohort(spark, tmp_path):
    # Ten agents; the worst fifth by cancellation has percentiles 0.8, 0.9 and 1.0.  Their callback
    # rates 1, 2 and 3 have the percentiles 1/3, 2/3 and 1 among themselves, so one is flagged.
    daily = [(str(i), "cancellation rate", "PSS-Vantora", "s", day(9), float(i), 10.0) for i in range(1, 11)]
    daily += [(str(i), "callback rate", "PSS-Vantora", "s", day(9), float(i - 7), 2.0) for i in range(1, 11)]
    base = store(spark, tmp_path, metric_facts=daily, pay_calendar=[(at(9, 0),)])
    assert rows(cohorts.cancel_rate_ids(spark, base)) == [("10",), ("8",), ("9",)]
    assert sorted((int(flag), n) for flag, n in cohorts.callback_flag_counts(spark, base).collect()) == [(0, 2), (1, 1)]
