import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.compare import promote_metrics
from cohortlens.operators.selection import Selection, ordered_positions
from cohortlens.plans.jobs import (Comparison, Enrichment, Job, Labels, RatioJob, Shaping, fridays, run_job,
                                   run_ratio_batch, weekly_cohorts, weekly_metric_frames)
from cohortlens.operators.compare import restrict_to_ids

# Made-up weekly upsell rates of seven agents; the ones at Riga have few calls.
PRIMARY = [(101, "Riga", 3, 2, 1.5), (102, "Riga", 0, 1, 0.0), (205, "Faro", 12, 48, 0.25), (206, "Faro", 9, 60, 0.15),
           (207, "Faro", 33, 44, 0.75), (310, None, 21, 42, 0.5), (311, "Oulu", 5, 50, 0.1)]
PSCHEMA = "expert_id long, site string, num long, den long, calc double"


def test_job_without_optional_settings_only_selects(spark):
    df = spark.createDataFrame(PRIMARY, PSCHEMA)
    result = run_job(Job("plain", lambda: df, Selection("calc", 0.3, "higher_is_good", "worst")))
    assert sorted(r.expert_id for r in result.cohort.collect()) == [102, 205, 206, 311]
    assert {(r.cohort, r.coaching_override, r.recording_link) for r in result.cohort.collect()} == {("", "", "")}
    assert result.counts().first()[2:] == (7, 7, 7, 4)


@pytest.mark.parametrize("keep", [True, False])
def test_second_metric_flags_filters_and_takes_over(spark, keep):
    primary = spark.createDataFrame(PRIMARY, PSCHEMA)
    # Made-up complaint rates; 207 has none, 999 is no agent of the cohort.
    complaints = spark.createDataFrame([(205, 8, 40, 0.2), (206, 30, 50, 0.6), (310, 14, 40, 0.35), (311, 2, 50, 0.04), (999, 9, 9, 1.0)],
                                       "expert_id long, num long, den long, calc double")
    asked = []

    def metric(ids):
        asked.append(sorted(r.expert_id for r in ids.collect()))
        return restrict_to_ids(complaints, ids)

    job = Job("loud", lambda: primary, Selection("calc", 0.12, "higher_is_good", "best"), denominator_limit=40,
              comparisons=(Comparison("complaints", metric, Selection("percentile", 0.6, "lower_is_good", "worst")),),
              shaping=Shaping("complaints", "complaints", keep_original=keep))
    out = run_job(job).cohort
    assert asked == [[205, 206, 207, 310]]
    # Percentiles 1/3, 1 and 2/3 among the three agents with complaints.
    assert sorted((r.expert_id, r.num, r.den, r.calc) for r in out.collect()) == [(206, 30, 50, 0.6), (310, 14, 40, 0.35)]
    assert ("primary__calc" in out.columns) == keep
    if keep:
        assert {r.expert_id: r.primary__calc for r in out.collect()} == {206: 0.15, 310: 0.5}


def test_flag_is_per_agent_after_join(spark):
    # One agent at two sites on both sides gives four rows; one comparison row past the limit flags all four.
    primary = spark.createDataFrame([(1, "x", 1, 1, 0.5), (1, "y", 1, 1, 0.5), (2, "x", 1, 1, 0.5)], PSCHEMA)
    comp = spark.createDataFrame([(1, "x", 1, 1, 0.9), (1, "y", 1, 1, 0.1), (2, "x", 1, 1, 0.1)],
                                 "expert_id long, site string, num long, den long, calc double")
    job = Job("fan", lambda: primary, Selection("percentile", 0.0, "higher_is_good", "best"),
              comparisons=(Comparison("c", lambda ids: comp, Selection("calc", 0.5, "lower_is_good", "worst")),))
    rows = run_job(job).cohort.collect()
    assert len(rows) == 5
    assert all(r.c__is_outlier for r in rows if r.expert_id == 1)
    assert not any(r.c__is_outlier for r in rows if r.expert_id == 2)


def test_empty_cohort_keeps_full_schema(spark):
    primary = spark.createDataFrame(PRIMARY, PSCHEMA)
    comp = spark.createDataFrame([(1, 1, 1, 0.2)], "expert_id long, num long, den long, calc double")
    job = Job("empty", lambda: primary, Selection("calc", 99.0, "higher_is_good", "best"),
              comparisons=(Comparison("c", lambda ids: comp, Selection("calc", 0.5, "lower_is_good", "worst")),),
              shaping=Shaping("c", "c", True))
    out = run_job(job).cohort
    assert out.count() == 0
    assert {"primary__num", "primary__den", "primary__calc", "num", "den", "calc", "c__is_outlier"} <= set(out.columns)


def test_enrichment_replaces_link_and_null_for_missing(spark):
    primary = spark.createDataFrame(PRIMARY, PSCHEMA)
    lookup = spark.createDataFrame([(310, "https://rec/310")], "expert_id long, recording_link string")
    job = Job("enr", lambda: primary, Selection("calc", 0.0, "higher_is_good", "best"),
              labels=Labels("9", "theme", "https://const"),
              enrichments=(Enrichment("rec", lambda ids: lookup),))
    got = {r.expert_id: r.recording_link for r in run_job(job).cohort.collect()}
    assert got[310] == "https://rec/310" and got[205] is None


def test_promote_requires_columns(spark):
    import pytest
    with pytest.raises(KeyError):
        promote_metrics(spark.createDataFrame(PRIMARY, PSCHEMA), "nothing")


def test_stage_counts(spark):
    df = spark.createDataFrame([(1, "trn1", 1, 5, 0.1), (2, "b", 1, 0, 0.2), (3, "c", 1, 5, 0.3)], PSCHEMA)
    job = Job("counts", lambda: df, Selection("calc", 0.0, "higher_is_good", "best"), denominator_limit=1,
              site_exclude=("trn",))
    row = run_job(job).counts().collect()[0]
    assert (row.rows_raw, row.rows_valid, row.rows_eligible, row.rows_out) == (3, 2, 1, 1)


def test_compared_batch_keeps_stage_counts(spark, sf001, tmp_path):
    from cohortlens.reports.cohorts import quality_sales_by_client
    sizes = {r.job: r["count"] for r in quality_sales_by_client(spark, sf001, str(tmp_path)).groupBy("job").count().collect()}
    rows = spark.read.parquet(str(tmp_path / "stage_counts")).collect()
    assert sorted(r.job for r in rows) == ["Altiva", "Kestrel", "Meridio Care", "PSS-Vantora"]
    for r in rows:
        assert r.status == "success" and r.rows_out == sizes.get(r.job, 0)
        assert r.rows_raw >= r.rows_valid >= r.rows_eligible >= r.rows_out and r.rows_raw > 0


FACTS = "expert_id string, metric string, icp_client string, site string, date date, numerator double, denominator double"


def _facts(spark):
    # Made-up daily facts for two metrics and two clients.
    rows = []
    for a in range(1, 13):
        for d in range(1, 15):
            day = dt.date(2026, 3, d)
            rows.append((str(a), "Talk Time", "C1", "s1" if a % 4 else "TRN_1", day, float(a * d % 17), 1.0))
            rows.append((str(a), "hold time", "C2", None if a == 3 else "s2", day, float((a + d) % 5), 2.0))
    return spark.createDataFrame(rows, FACTS)


def test_batch_equals_separate_runs(spark):
    from cohortlens.plans.ratio_metric import ratio_metric
    from cohortlens.operators.filters import exclude_sites, apply_validity
    from cohortlens.operators.selection import select_tail
    facts = _facts(spark)
    jobs = [RatioJob("talk", "talk time", "C1", Selection("percentile", 0.5, "lower_is_good", "worst"), 1, ("trn",)),
            RatioJob("hold", "hold time", "C2", Selection("calc", 0.3, "higher_is_good", "best"), 1, ("trn",))]
    s, e = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    res = run_ratio_batch(facts, None, jobs, s, e)
    for j in jobs:
        sep = select_tail(exclude_sites(apply_validity(ratio_metric(facts, None, j.metric, j.client, s, e), 1), ["trn"]),
                          j.selection)
        got = sorted((r.expert_id, r.site, r.calc) for r in res.cohorts.where(F.col("job") == j.name).collect())
        exp = sorted((r.expert_id, r.site, r.calc) for r in sep.collect())
        assert got == exp and got
    counts = {r.job: r for r in res.counts().collect()}
    assert counts["talk"].rows_raw == 12 and counts["talk"].rows_eligible == 9


def test_batch_reports_failed_job_and_runs_others(spark):
    facts = _facts(spark)
    jobs = [RatioJob("ok", "talk time", "C1", Selection("percentile", 0.5, "lower_is_good", "worst")),
            RatioJob("bad", "talk time", "C1", Selection("percentile", 0.5, "sideways", "worst"))]
    res = run_ratio_batch(facts, None, jobs, dt.date(2026, 3, 1), dt.date(2026, 3, 14))
    status = {r.job: r.status for r in res.counts().collect()}
    assert status == {"ok": "success", "bad": "failed"}
    assert res.cohorts.count() > 0


def test_batch_unknown_job_name(spark):
    import pytest
    with pytest.raises(KeyError):
        run_ratio_batch(_facts(spark), None, [], dt.date(2026, 3, 1), dt.date(2026, 3, 2), only="nope")


def test_weekly_windows_overlap(spark):
    # A fact on a Friday lands in three weekly windows, one on a Saturday in two.
    rows = [("1", "m", "c", "s", dt.date(2026, 3, 6), 1.0, 1.0), ("2", "m", "c", "s", dt.date(2026, 3, 7), 1.0, 1.0)]
    facts = spark.createDataFrame(rows, FACTS)
    job = RatioJob("w", "m", "c", Selection("percentile", 0.0, "higher_is_good", "best"))
    out = weekly_cohorts(facts, None, job, dt.date(2026, 2, 20), dt.date(2026, 4, 3), 29)
    weeks = {}
    for r in out.collect():
        weeks.setdefault(r.expert_id, []).append((r.week_end, r.cohort))
    assert sorted(w for w, _ in weeks["1"]) == [dt.date(2026, 3, 6), dt.date(2026, 3, 13), dt.date(2026, 3, 20)]
    assert len(weeks["2"]) == 2
    assert dict(weeks["1"])[dt.date(2026, 3, 6)] == "31"
    assert fridays(dt.date(2026, 1, 16), dt.date(2026, 1, 30)) == [dt.date(2026, 1, 16), dt.date(2026, 1, 23),
                                                                  dt.date(2026, 1, 30)]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

job_settings = st.tuples(st.sampled_from(["talk time", "hold time"]), st.sampled_from(["C1", "C2"]),
                         st.sampled_from(["percentile", "calc"]), st.sampled_from([0.0, 0.25, 0.5, 0.9]),
                         st.sampled_from(["higher_is_good", "lower_is_good"]), st.sampled_from(["best", "worst"]),
                         st.sampled_from([1, 14, 20]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(job_settings, min_size=1, max_size=3))
def test_batch_equals_separate_runs_property(spark, specs):
    from cohortlens.plans.ratio_metric import ratio_metric
    from cohortlens.operators.filters import apply_validity, exclude_sites
    from cohortlens.operators.selection import select_tail
    facts = _facts(spark)
    s, e = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    jobs = [RatioJob(f"j{i}", m, c, Selection(t, lim, d, side), den, ("trn",))
            for i, (m, c, t, lim, d, side, den) in enumerate(specs)]
    res = run_ratio_batch(facts, None, jobs, s, e)
    got = sorted((r.job, r.expert_id, r.metric, r.site, r.percentile) for r in res.cohorts.collect())
    exp = []
    for j in jobs:
        base = exclude_sites(apply_validity(ratio_metric(facts, None, j.metric, j.client, s, e), j.denominator_limit),
                             ["trn"])
        for r in select_tail(base, j.selection).collect():
            exp.append((j.name, r.expert_id, r.metric, r.site, r["percentile"] if "percentile" in r else None))
    assert got == sorted(exp)


def test_union_of_job_shapes(spark):
    from cohortlens.plans.jobs import union_tagged
    a = spark.createDataFrame([("1", 0.5, 0.9)], "expert_id string, calc double, percentile double")
    b = spark.createDataFrame([("2", "Vantora", 3.0)], "expert_id string, client string, calc double")
    out = union_tagged({"ratio": a, "transfer": b})
    rows = {r.job: r.asDict() for r in out.collect()}
    assert rows["ratio"]["client"] is None and rows["transfer"]["percentile"] is None
    assert out.columns[0] == "job"


def test_weekly_configuration_run_writes_every_cohort(spark, sf001, tmp_path):
    from cohortlens.reports.cohorts import weekly_config_run
    from cohortlens.sinks.versioned import read_cohort_versions
    out = {r.job: r for r in weekly_config_run(spark, sf001, str(tmp_path / "weekly")).collect()}
    assert {"cancel_rate", "quality_sales", "callback", "talk", "callback_altiva_sql"} <= set(out)
    assert all(r.status == "success" for r in out.values())
    back = read_cohort_versions(spark, str(tmp_path / "weekly"), "cancel_rate")
    assert back.count() == out["cancel_rate"].rows_out
    again = {r.job: r.version for r in weekly_config_run(spark, sf001, str(tmp_path / "weekly")).collect()}
    assert again["cancel_rate"] == 2


def test_batch_unchanged_by_repartitioning(spark):
    facts = _facts(spark)
    jobs = [RatioJob("talk", "talk time", "C1", Selection("percentile", 0.5, "lower_is_good", "worst")),
            RatioJob("hold", "hold time", "C2", Selection("percentile", 0.25, "higher_is_good", "both"))]
    s, e = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    a = sorted(tuple(r) for r in run_ratio_batch(facts, None, jobs, s, e).cohorts.collect())
    b = sorted(tuple(r) for r in run_ratio_batch(facts.repartition(7, "site"), None, jobs, s, e).cohorts.collect())
    assert a == b and a


def test_batch_applies_each_jobs_own_rules(spark):
    from cohortlens.plans.ratio_metric import ratio_metric
    from cohortlens.operators.filters import apply_column_rules, apply_validity
    from cohortlens.operators.selection import select_tail
    facts = _facts(spark)
    s, e = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    rules = ({"column": "site", "op": "!=", "value": "s1"},)
    jobs = [RatioJob("ruled", "talk time", "C1", Selection("calc", 0.0, "higher_is_good", "best"), 1, (), rules),
            RatioJob("open", "talk time", "C1", Selection("calc", 0.0, "higher_is_good", "best"), 1)]
    res = run_ratio_batch(facts, None, jobs, s, e)
    got = {j: sorted(r.expert_id for r in res.cohorts.where(F.col("job") == j).collect()) for j in ("ruled", "open")}
    base = apply_validity(ratio_metric(facts, None, "talk time", "C1", s, e), 1)
    exp_ruled = sorted(r.expert_id for r in select_tail(apply_column_rules(base, list(rules)), jobs[0].selection).collect())
    assert got["ruled"] == exp_ruled and len(got["open"]) == 12 and len(exp_ruled) == 3
    counts = {r.job: r.rows_eligible for r in res.counts().collect()}
    assert counts == {"ruled": 3, "open": 12}


def test_metric_names_in_any_case_and_short_weeks(spark):
    facts = spark.createDataFrame([("1", "Talk Time", "c", None, dt.date(2026, 3, d), 6.0, 2.0) for d in (2, 5, 6)],
                                  "expert_id string, metric string, icp_client string, site string, date date, "
                                  "numerator double, denominator double")
    week = (dt.date(2026, 3, 6), dt.date(2026, 3, 6))
    for name in ("Talk Time", "TALK TIME"):
        assert [r.den for r in weekly_metric_frames(facts, None, name, "c", *week, days_back=3).collect()] == [4.0]
    job = RatioJob("a", "TALK time", "c", Selection("calc", 1, "lower_is_good", "worst"))
    assert run_ratio_batch(facts, None, [job], dt.date(2026, 3, 1), week[1]).cohorts.count() == 1
    with pytest.raises(ValueError):
        run_ratio_batch(facts, None, [job, job], dt.date(2026, 3, 1), week[1])


def test_positions_of_many_rows(spark):
    rows = spark.range(150_000).withColumn("v", F.xxhash64("id"))
    got = ordered_positions(rows, [F.col("v")], partitions=7).toPandas().sort_values("position")
    assert got.position.tolist() == list(range(1, 150_001)) and got.v.is_monotonic_increasing
