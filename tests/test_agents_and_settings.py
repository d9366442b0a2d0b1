"""Scorecards, behaviours to practise, limits and dirty rows, worked by hand on made-up rows."""

import datetime as dt

import pytest

from cohortlens.operators.selection import Selection
from cohortlens.plans.agents import agent_scorecard, coaching_focus
from cohortlens.plans.jobs import RatioJob
from cohortlens.plans.settings_review import changed_by_cleaning, limit_table

FACTS = "expert_id string, metric string, icp_client string, site string, date date, numerator double, denominator double"
FRIDAY = dt.date(2026, 5, 8)


def test_scorecard(spark):
    weak = {"hold time": Selection("percentile", 0.8, "lower_is_good", "worst"),
            "sales per 100": Selection("percentile", 0.34, "higher_is_good", "worst")}
    rows = [("11", "Hold Time ", "A", "x", 30.0, 10.0), ("11", "hold time", "A", None, 60.0, 5.0),  # one metric, two spellings
            ("12", "hold time", "A", "x", 20.0, 10.0), ("13", "hold time", "A", "x", 90.0, 3.0),  # too few
            ("11", "Sales per 100", "A", "x", 1.0, 20.0), ("12", "sales per 100", "A", "x", 4.0, 20.0),
            ("13", "sales per 100", "A", "x", None, 20.0), ("14", "hold time", "A", "West TRN", 9.0, 30.0),
            ("11", "hold time", "B", "x", 7.0, 14.0), ("15", "other", "A", "x", 7.0, 14.0), ("16", "hold time", "A", "x", 5.0, None)]
    facts = spark.createDataFrame([(e, m, c, s, FRIDAY, n, d) for e, m, c, s, n, d in rows], FACTS)
    found = agent_scorecard(facts, None, weak, FRIDAY, FRIDAY, site_exclude=["trn"])
    assert sorted(map(tuple, found.collect())) == [
        ("A", "11", 6.0, 1.0, 0.05, 2 / 3, ["hold time"]), ("A", "12", 2.0, 0.5, 0.2, 1.0, []),
        ("A", "13", None, None, 0.0, 1 / 3, ["sales per 100"]), ("B", "11", 0.5, 1.0, None, None, ["hold time"])]
    assert agent_scorecard(facts.where("false"), None, weak, FRIDAY, FRIDAY).count() == 0


def test_coaching_focus(spark):
    schema = ("business_unit_ string, client_ string, employee string, call_date date, url string, model_match int, "
              "price int, rrr int")
    day = [dt.date(2026, 4, d) for d in range(1, 5)]
    rows = [("S", "V", "7", day[0], "old", 1, 0, 1), ("S", "V", "07", day[1], "b", 1, 0, 0), ("S", "V", "7", day[1], "a", 1, 0, 1),
            ("S", "V", "7", day[2], None, 1, 0, 1), ("S", "V", "7", day[3], "shown", 1, 1, 1),  # 7 shows price on 1 of 5 calls
            ("S", "V", "8", day[0], "u", 1, 1, 0), ("S", "V", "8", day[0], "w", 0, 0, 0),  # the second has no events
            ("S", "V", None, day[0], "n", 1, 1, 1), ("S", None, "8", day[0], None, 1, 0, 0)]
    found = coaching_focus(spark.createDataFrame(rows, schema), ["rrr", "price"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        ("S", "V", "7"): (5, "price", 0.2, 0.429, "a"),  # latest call without it that has a recording
        ("S", "V", "8"): (1, "rrr", 0.0, 0.714, "u"),
        ("S", "V", None): (1, "rrr", 1.0, 0.714, None),
        ("S", None, "8"): (1, "price", 0.0, 0.0, None)}  # a tie takes the first name


def test_limit_table(spark):
    ranked = spark.createDataFrame(
        [("g", "1", 2.0, 0.25), ("g", "2", 3.0, 0.625), ("g", "2", 3.0, 0.625), ("g", "3", 9.0, 1.0), ("g", "4", None, None),
         (None, "1", 5.0, 1.0), ("none", "1", None, None)], "grp string, expert_id string, calc double, percentile double")
    got = {(r.grp, r.limit_pct): tuple(r)[2:] for r in limit_table(ranked, [20, 60], ["grp"]).collect()}
    assert got == {("g", 20): (3, 2.0, 0, None), ("g", 60): (2, 3.0, 1, 2.0),
                   (None, 20): (1, 5.0, 0, None), (None, 60): (1, 5.0, 0, None)}


def test_changed_by_cleaning(spark):
    job = RatioJob("resolve", "resolution rate", "A", Selection("percentile", 0.5, "lower_is_good", "worst"))
    rows = [("1", "Resolution Rate", 8.0, 10.0), ("1", "Resolution Rate", 8.0, 10.0), ("1", "resolution rate", 1.0, 10.0),
            ("2", "resolution rate", 5.0, 10.0), ("3", "resolution rate ", 9.0, 10.0)]
    facts = spark.createDataFrame([(e, m, "A", "x", FRIDAY, n, d) for e, m, n, d in rows], FACTS)
    # As run: 1 has 0.8 and 0.1 apart, and 3 is not found.  Clean: 1 has 0.45, 2 has 0.5, 3 has 0.9.
    got = changed_by_cleaning(facts, None, job, FRIDAY, FRIDAY).collect()
    assert sorted(map(tuple, got)) == [(FRIDAY, "1", "as run", 1.0, 1 / 3), (FRIDAY, "3", "clean", None, 1.0)]
    with pytest.raises(ValueError):
        changed_by_cleaning(facts, None, RatioJob("raw", "resolution rate", "A", Selection("calc", 0.5)), FRIDAY, FRIDAY)
