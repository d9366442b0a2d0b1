"""Plan shape: no Python in the hot path, filters reach the scan, no whole-frame single-task window."""

import pytest

from cohortlens.reports import calls, cohorts, metrics


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [metrics.metric_ratio, cohorts.cancel_rate_cohort, calls.call_rollup,
                                cohorts.batch_cohorts, cohorts.cancel_rate_callback_flagged])
def test_no_python_udf(spark, sf001, fn):
    text = plan(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_filters_pushed_to_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan(metrics.metric_ratio(spark, sf001))
    assert "PushedFilters: [IsNotNull(date)" in text and "EqualTo(icp_client,PSS-Vantora)" in text


def test_ranking_window_is_partitioned(spark, sf001):
    text = plan(metrics.hold_time_worst_tail(spark, sf001))
    # The running sums are partitioned by bucket, so no window sorts the whole frame in one task.
    assert "__bucket" in text
