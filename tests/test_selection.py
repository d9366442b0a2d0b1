import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.operators.approx import approx_percentile
from cohortlens.operators.selection import (Selection, average_percentile, extremeness, select_tail, select_tail_by_group,
                                            sort_extreme_first)


def frame(spark, calcs, dens=None):
    dens = dens or [10] * len(calcs)
    rows = [(i + 1, c, d) for i, (c, d) in enumerate(zip(calcs, dens))]
    return spark.createDataFrame(rows, "expert_id long, calc double, den long")


def pct_by_id(df):
    return {r.expert_id: r.percentile for r in df.collect()}


@pytest.mark.parametrize("target", ["calc", "percentile"])
@pytest.mark.parametrize("direction, side, upper", [
    ("lower_is_good", "worst", True), ("lower_is_good", "best", False),
    ("HIGHER_is_good", "Worst", False), ("higher_is_good", "best", True)])
def test_each_tail_holds_its_bound(spark, target, direction, side, upper):
    calcs = [0.875, 0.25, 1.5, 0.0, 0.625, 0.375, 1.25, 0.125]  # made-up ratios without ties
    bound = {"calc": 0.375, "percentile": 0.5}[target]  # both name the fourth smallest
    got = select_tail(frame(spark, calcs), Selection(target, bound, direction, side)).collect()
    assert sorted(r.calc for r in got) == [c for c in sorted(calcs) if (c >= 0.375 if upper else c <= 0.375)]


def test_every_group_is_cut_by_its_own_selection(spark):
    rows = [(g, float(v), 5) for g, values in {"hold": range(10), "sales": range(0, 20, 5), "spare": [1]}.items() for v in values]
    df = spark.createDataFrame([*rows, ("hold", 99.0, 0)], "job string, calc double, den int")
    picks = {"hold": Selection("percentile", 0.8, "lower_is_good", "worst"), "sales": Selection("calc", 5, "higher_is_good", "worst")}
    got = select_tail_by_group(df, picks, "job")
    assert sorted((r.job, r.calc, r.percentile) for r in got.collect()) == [
        ("hold", 7.0, 0.8), ("hold", 8.0, 0.9), ("hold", 9.0, 1.0), ("sales", 0.0, None), ("sales", 5.0, None)]
    assert [(r.job, r.calc) for r in got.orderBy("job", extremeness(picks, "job")).collect()] == [
        ("hold", 9.0), ("hold", 8.0), ("hold", 7.0), ("sales", 0.0), ("sales", 5.0)]


def test_average_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None), (6, float("nan"))],
                               "expert_id long, calc double")
    p = pct_by_id(average_percentile(df))
    assert p == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None, 6: None}


def test_four_equal_values(spark):
    p = pct_by_id(average_percentile(frame(spark, [5.0] * 4)))
    assert set(p.values()) == {0.625}


def test_limit_is_not_mirrored(spark):
    out = select_tail(frame(spark, [float(i) for i in range(1, 11)]), Selection("percentile", 0.9, "higher_is_good", "worst"))
    assert out.count() == 9


def test_both_tails_low_cut_is_binary_double(spark):
    out = select_tail(frame(spark, [float(i) for i in range(1, 11)]), Selection("percentile", 0.9, "lower_is_good", "both"))
    assert sorted(r.expert_id for r in out.collect()) == [9, 10]


def test_denominator_below_one_is_not_ranked(spark):
    df = frame(spark, [0.1, 0.2, 0.3], [0, 1, 1])
    out = select_tail(df, Selection("percentile", 0.0, "higher_is_good", "best", denominator_limit=1))
    assert sorted(r.expert_id for r in out.collect()) == [2, 3]
    assert pct_by_id(out) == {2: 0.5, 3: 1.0}


@pytest.mark.parametrize("kwargs", [dict(direction="sideways"), dict(side="middle"), dict(target="rank"),
                                    dict(target="calc", side="both")])
def test_unknown_options_fail_even_on_empty_input(spark, kwargs):
    empty = frame(spark, [1.0]).where("false")
    with pytest.raises(ValueError):
        select_tail(empty, Selection(**{**dict(target="percentile", limit=0.5), **kwargs}))


def test_options_ignore_case(spark):
    out = select_tail(frame(spark, [1.0, 2.0]), Selection("PERCENTILE", 0.5, "Higher_Is_Good", "BEST"))
    assert out.count() == 2


def test_missing_columns_fail(spark):
    with pytest.raises(KeyError):
        select_tail(frame(spark, [1.0]).drop("den"), Selection())


def test_empty_result_keeps_columns(spark):
    out = select_tail(frame(spark, [1.0, 2.0]), Selection("percentile", 2.0, "higher_is_good", "best"))
    assert out.count() == 0 and out.columns == ["expert_id", "calc", "den", "percentile"]


def test_sort_extreme_first_orders_and_numbers(spark):
    df = spark.createDataFrame([(3, "b", 0.5), (1, None, 0.5), (1, "a", 0.5), (2, "a", 0.25), (4, "x", 1.0)],
                               "expert_id long, site string, percentile double")
    asc = sort_extreme_first(df, Selection("percentile", 0.9, "higher_is_good", "worst"), tie_cols=())
    assert [(r.position, r.expert_id, r.site) for r in asc.collect()] == [
        (1, 2, "a"), (2, 1, None), (3, 1, "a"), (4, 3, "b"), (5, 4, "x")]
    desc = sort_extreme_first(df, Selection("percentile", 0.9, "lower_is_good", "worst"))
    assert [r.expert_id for r in desc.collect()][0] == 4


values = st.lists(st.one_of(st.none(), st.integers(0, 8).map(lambda x: x / 4)), min_size=1, max_size=40)
groups = st.lists(st.sampled_from(["a", "b", None]), min_size=40, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, groups, st.integers(1, 6))
def test_percentile_equals_pandas_rank(spark, vals, grps, buckets):
    rows = [(i, grps[i], v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, g string, calc double")
    got = {r.id: r.percentile for r in average_percentile(df, "calc", ["g"], buckets=buckets).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "calc"])
    pdf["g"] = pdf["g"].fillna("<null>")
    exp = pdf.groupby("g")["calc"].rank(pct=True, method="average")
    for i, e in zip(pdf["id"], exp):
        if e is None or (isinstance(e, float) and math.isnan(e)):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(e, abs=1e-12)


def test_percentile_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "id long, calc double")
    a = {r.id: r.percentile for r in average_percentile(df).collect()}
    b = {r.id: r.percentile for r in average_percentile(df.repartition(13), buckets=3).collect()}
    assert a == b


def test_approx_percentile_within_error(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 400)) / 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, calc double")
    exact = {r.id: r.percentile for r in average_percentile(df).collect()}
    est = {r.id: r.percentile for r in approx_percentile(df, max_error=0.01).collect()}
    assert max(abs(exact[i] - est[i]) for i in exact) <= 0.01


def test_approx_report_meets_its_error_bound(spark, sf001):
    from cohortlens.operators.filters import apply_validity
    from cohortlens.reports import metrics
    key = ["expert_id", "metric", "icp_client", "site"]
    exact = average_percentile(apply_validity(metrics.metric_ratio(spark, sf001), 1))
    p = {tuple(r[k] for k in key): r.percentile for r in exact.collect()}
    got = {tuple(r[k] for k in key): r.percentile for r in metrics.talk_time_worst_approx(spark, sf001).collect()}
    assert {k for k, v in p.items() if v >= 0.81} <= set(got)
    assert all(p[k] >= 0.79 and abs(p[k] - v) <= 0.01 for k, v in got.items())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=0, max_size=60),
       st.integers(1, 7))
def test_ordered_positions_equal_python_sort(spark, pairs, parts):
    from pyspark.sql import functions as F
    from cohortlens.operators.selection import ordered_positions
    rows = [(i, v, s) for i, (v, s) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, v long, s string").repartition(parts)
    order = [F.col("v").desc(), F.col("s").asc_nulls_first(), F.col("id").asc()]
    got = [(r.position, r.id) for r in ordered_positions(df, order, partitions=parts).orderBy("position").collect()]
    exp = sorted(rows, key=lambda r: (-r[1], r[2] is not None, r[2] or "", r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(exp)]
