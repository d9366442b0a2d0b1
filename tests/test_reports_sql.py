"""Each report with a DuckDB statement of its result must return the same rows."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from cohortlens.reports import calls, cohorts, metrics, quality, streams
from cohortlens.reports.result_sql import SQL_DIR, result_sql

TABLES = ["metric_facts", "pay_calendar", "call_segments", "outbound_links", "routing_dim", "call_tags",
          "transfers", "behavior_events", "sales_funnel", "override_lines", "override_staging", "roster"]
REPORTS = {}
for module in (metrics, calls, cohorts, quality, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if getattr(fn, "__module__", None) == module.__name__ and os.path.exists(os.path.join(SQL_DIR, f"{name}.sql")):
            REPORTS[name] = fn


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


def test_every_sql_file_has_a_report():
    names = {f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")}
    assert names == set(REPORTS)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, cons, name, data):
    folder, con = cons[data]
    df = REPORTS[name](spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    res = con.execute(result_sql(name))
    assert [d[0].lower() for d in res.description] == [c.lower() for c in df.columns]
    exp = [tuple(norm(v) for v in r) for r in res.fetchall()]
    if name in ("overlap_report", "overlap_by_week", "hold_time_worst_ordered"):
        assert got == exp  # these reports promise an order
    assert sorted(got, key=sort_key) == sorted(exp, key=sort_key)
