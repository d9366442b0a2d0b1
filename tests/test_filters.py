"""Filters against the same rules in plain Python, on made-up agents with every odd value."""

import operator
import random
import re

import pytest

from cohortlens.operators.filters import apply_column_rules, apply_eligibility, apply_validity, exclude_sites, keep_flagged

SITES = [None, "", "Porto", "Porto TRN", "trnava", "Cebu-2", "cebu 3", "None", "Łódź", "łódź b"]
CALLS = [None, 0.0, 0.5, 6.0, 6.99, 7.0, 31.0]


@pytest.fixture(scope="module")
def agents():
    r = random.Random(31)
    return [(f"ag-{i:03}", r.choice(SITES), r.choice(CALLS), r.choice([None, -2, 0, 3, 8])) for i in range(120)]


@pytest.fixture(scope="module")
def frame(spark, agents):
    return spark.createDataFrame(agents, "expert_id string, site string, den double, streak int")


def kept(df):
    return [r.expert_id for r in df.orderBy("expert_id").collect()]


@pytest.mark.parametrize("limit", [None, 0, 1, 6, 6.99, 7, "7"])
def test_validity_cuts_the_limit_to_a_whole_number(frame, agents, limit):
    want = [a for a, _, calls, _ in agents if limit is None or calls is not None and calls >= int(float(limit))]
    assert kept(apply_validity(frame, limit if limit != "7" else 7.2)) == want


def test_validity_names_the_missing_column(frame):
    with pytest.raises(KeyError, match="calls_taken"):
        apply_validity(frame, 3, den_col="calls_taken")


@pytest.mark.parametrize("patterns", [[], ["porto"], ["TRN"], ["none"], ["^cebu.\\d$", "ŁÓDŹ$"], ["."]])
def test_sites_are_excluded_by_expression_in_any_case_but_never_when_null(frame, agents, patterns):
    want = [a for a, site, *_ in agents if site is None or not any(re.search(p, site, re.I) for p in patterns)]
    assert kept(exclude_sites(frame, patterns)) == want


@pytest.mark.parametrize("symbol, compare", [("==", operator.eq), ("!=", operator.ne), (">", operator.gt), (">=", operator.ge),
                                             ("<", operator.lt), ("<=", operator.le)])
def test_only_unequal_keeps_nulls(frame, agents, symbol, compare):
    want = [a for a, *_, streak in agents if (symbol == "!=" if streak is None else compare(streak, 3))]
    assert kept(apply_column_rules(frame, [{"column": "streak", "op": symbol, "value": 3}])) == want


def test_eligibility_applies_sites_and_all_rules(frame, agents):
    rules = [{"column": "streak", "op": ">", "value": -1}, {"column": "site", "op": "!=", "value": "Cebu-2"}]
    want = [a for a, site, _, streak in agents if "porto" not in (site or "").lower() and site != "Cebu-2" and (streak or 0) > -1
            and streak is not None]
    assert kept(apply_eligibility(frame, ["porto"], rules)) == want
    assert kept(apply_eligibility(frame, None, None)) == kept(apply_eligibility(frame, [], [])) == [a for a, *_ in agents]


@pytest.mark.parametrize("rule, exc", [
    ({"column": "shift", "op": "<", "value": 4}, KeyError),
    ({"column": "streak", "op": "like", "value": 4}, ValueError),
    ({"value": 4, "op": "<"}, ValueError),
    (("streak", "<", 4), ValueError),
])
def test_bad_rules_fail_before_running(frame, rule, exc):
    with pytest.raises(exc):
        apply_column_rules(frame, [rule])


def test_keep_flagged_needs_its_comparison(frame):
    with pytest.raises(KeyError):
        keep_flagged(frame, "upsell")
