"""Daily sums kept between runs give the cohorts of a full run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cohortlens.operators.selection import Selection
from cohortlens.plans.jobs import RatioJob, weekly_cohorts
from cohortlens.plans.ratio_metric import stored_daily_sums
from cohortlens.reports.cohorts import cancel_rate_by_week
from cohortlens.sources.tables import Tables

FIRST, NEXT = dt.date(2026, 3, 20), dt.date(2026, 3, 27)
JOB = RatioJob("callback", "callback rate", "Altiva", Selection("percentile", 0.7, "lower_is_good", "worst"))


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_adding_a_week_reads_only_its_days(spark, sf001, tmp_path):
    t, folder, start = Tables(spark, sf001), str(tmp_path / "sums"), FIRST - dt.timedelta(days=14)
    stored_daily_sums(t.metric_facts, t.pay_calendar, folder, start, FIRST)
    # Stored days are not read again: without their facts the result stays whole.
    new_facts = t.metric_facts.where(F.col("date") > F.lit(FIRST))
    sums = stored_daily_sums(new_facts, t.pay_calendar, folder, start, NEXT)
    full = weekly_cohorts(t.metric_facts, t.pay_calendar, JOB, FIRST, NEXT, 1)
    assert full.select("week_end").distinct().count() == 2
    assert rows(weekly_cohorts(sums, None, JOB, FIRST, NEXT, 1)) == rows(full)


def test_late_facts_are_found_in_the_days_looked_at_again(spark, tmp_path):
    schema = "expert_id string, metric string, icp_client string, site string, date date, numerator double, denominator double"
    days = [dt.date(2026, 5, d) for d in (4, 5, 6)]

    def facts(n):
        return spark.createDataFrame([("1", "m", "c", None, d, n, None) for d in days[1:]], schema)

    folder = str(tmp_path / "sums")
    assert stored_daily_sums(facts(1.0).where("false"), None, folder, days[0], days[2]).count() == 0
    stored_daily_sums(facts(1.0), None, folder, days[0], days[2])
    assert sorted(os.listdir(folder))[-2:] == ["date=2026-05-05", "date=2026-05-06"]
    again = stored_daily_sums(facts(5.0), None, folder, days[0], days[2], recheck_days=1)
    assert sorted((r.date, r.numerator, r.denominator) for r in again.collect()) == [(days[1], 1.0, None), (days[2], 5.0, None)]


def test_season_from_stored_sums(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "sums")
    cancel_rate_by_week(spark, odd_dir, folder)
    assert rows(cancel_rate_by_week(spark, odd_dir, folder)) == rows(cancel_rate_by_week(spark, odd_dir))
