import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.overlap import compare_cohorts, pairwise_long
from cohortlens.operators.overlap import tag_cohorts
from cohortlens.sinks.overlap_files import write_overlap_tables
from cohortlens.sinks.versioned import (VersionExists, read_cohort_versions, read_written, write_cohort_versioned,
                                        write_groups_versioned)
from cohortlens.sources.cohort_files import read_cohort_file, read_cohort_ids
from cohortlens.sources.sql_source import MissingParameter, metric_from_sql
from cohortlens.sources.tables import SchemaMismatch, TABLE_SCHEMAS, scan_table


@pytest.fixture()
def cohorts(spark):
    def mk(ids):
        return spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "expert_id string, value long")
    return [("A", mk(["E1", "E2", "E3", "E5"])), ("B", mk(["E2", "E3", "E4"])), ("C", mk(["E1", "E4", "E6"]))]


def test_overlap_example(cohorts):
    res = compare_cohorts(cohorts)
    summary = [(r.expert_id, r.total_files, list(r.files_list)) for r in res["summary"].collect()]
    assert summary == [("E1", 2, ["A", "C"]), ("E2", 2, ["A", "B"]), ("E3", 2, ["A", "B"]), ("E4", 2, ["B", "C"]),
                       ("E5", 1, ["A"]), ("E6", 1, ["C"])]
    pair = {r.cohort: (r.A, r.B, r.C) for r in res["pairwise"].collect()}
    assert pair == {"A": (4, 2, 1), "B": (2, 3, 1), "C": (1, 1, 3)}
    pres = {r.expert_id: (r.A, r.B, r.C) for r in res["presence"].collect()}
    assert pres["E5"] == (True, False, False) and len(pres) == 6


def test_pairwise_long_includes_zeros(spark):
    a = spark.createDataFrame([("x",)], "expert_id string")
    b = spark.createDataFrame([("y",), (None,)], "expert_id string")
    rows = {(r.cohort_a, r.cohort_b): r.shared for r in pairwise_long(tag_cohorts([("a", a), ("b", b)]), ["a", "b"]).collect()}
    assert rows == {("a", "a"): 1, ("a", "b"): 0, ("b", "a"): 0, ("b", "b"): 1}


def test_overlap_missing_id_column(spark):
    with pytest.raises(KeyError):
        compare_cohorts([("a", spark.createDataFrame([(1,)], "other long"))])


def test_overlap_files_written(cohorts, tmp_path):
    paths = write_overlap_tables(compare_cohorts(cohorts), str(tmp_path / "ov"))
    assert set(paths) == {"summary", "pairwise", "presence"}
    text = "".join(open(os.path.join(paths["summary"], f)).read() for f in os.listdir(paths["summary"])
                   if f.endswith(".csv"))
    assert '"A, C"' in text


def test_cohort_files_by_extension(spark, tmp_path):
    # Made-up cohort ids with a leading zero, written in three formats.
    df = spark.createDataFrame([("007", 1), ("12", 2), (None, 3)], "expert_id string, n long")
    df.write.option("header", True).csv(str(tmp_path / "a.csv"))
    df.write.option("header", True).option("sep", "\t").csv(str(tmp_path / "b.tsv"))
    df.write.parquet(str(tmp_path / "c.parquet"))
    out = read_cohort_ids(spark, {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.tsv"),
                                  "c": str(tmp_path / "c.parquet")})
    got = sorted((r.source, r.expert_id) for r in out.collect())
    assert got == [("a", "007"), ("a", "12"), ("b", "007"), ("b", "12"), ("c", "007"), ("c", "12")]
    with pytest.raises(ValueError):
        read_cohort_file(spark, str(tmp_path / "x.xlsx"))
    with pytest.raises(KeyError):
        read_cohort_ids(spark, {"d": df.drop("expert_id")})


def test_versioned_writes_never_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("1", 0.5)], "expert_id string, calc double")
    root = str(tmp_path / "out")
    p1, v1 = write_cohort_versioned(df, root, "job one", "29", "2026-03-21")
    p2, v2 = write_cohort_versioned(df, root, "job one", "29", "2026-03-21")
    assert (v1, v2) == (1, 2) and p1 != p2
    back = read_cohort_versions(spark, root, "job one")
    assert sorted(r.version for r in back.collect()) == [1, 2]
    with pytest.raises(VersionExists):
        write_cohort_versioned(df.where("false"), root, "job one", "29", "2026-03-21", version=1)
    assert spark.read.parquet(p1).count() == 1
    assert not [name for name in os.listdir(root) if name.startswith("_staged")]
    # A version folder left without its success marker (a stopped write) is skipped,
    # and the next write still takes a new number.
    os.remove(os.path.join(p2, "_SUCCESS"))
    assert sorted(r.version for r in read_cohort_versions(spark, root, "job one").collect()) == [1]
    assert write_cohort_versioned(df, root, "job one", "29", "2026-03-21")[1] == 3


def test_scan_table_checks_schema(spark, sf001):
    path = os.path.join(sf001, "metric_facts.parquet")
    assert scan_table(spark, path, TABLE_SCHEMAS["metric_facts"]).count() == \
        spark.read.parquet(path).count()
    with pytest.raises(SchemaMismatch):
        scan_table(spark, os.path.join(sf001, "roster.parquet"), TABLE_SCHEMAS["metric_facts"])


def test_sql_source_binds_and_requires(spark):
    spark.createDataFrame([("a", 1)], "k string, v long").createOrReplaceTempView("kv")
    sql = "SELECT v FROM kv WHERE k = :key AND v >= :lo"
    out = metric_from_sql(spark, sql, {"key": "zz", "lo": 0}, {"key": "a"})
    assert [r.v for r in out.collect()] == [1]
    # A value that looks like SQL is bound as text, never spliced.
    assert metric_from_sql(spark, sql, {"key": "a' OR '1'='1", "lo": 0}).count() == 0
    with pytest.raises(MissingParameter):
        metric_from_sql(spark, sql, {"key": "a"})


def test_weekly_groups_written_as_versions(spark, tmp_path):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2026, 3, 6), "1", "29"), (dt.date(2026, 3, 13), "2", "30"),
                                (dt.date(2026, 3, 13), "3", "30")], "week_end date, expert_id string, cohort string")
    root = str(tmp_path / "weeks")
    first = write_groups_versioned(df, root, job="cancel", run_date_col="week_end")
    assert [(w.cohort_id, w.run_date, w.version) for w in first] == [("29", "2026-03-06", 1), ("30", "2026-03-13", 1)]
    assert sorted(map(tuple, read_written(spark, root, first, df, run_date_col="week_end").collect())) == sorted(map(tuple, df.collect()))
    again = write_groups_versioned(df.where("week_end = DATE'2026-03-13'"), root, job="cancel", run_date_col="week_end")
    assert [(w[2], w[3]) for w in again] == [("2026-03-13", 2)]
    back = read_cohort_versions(spark, root, "cancel")
    assert sorted((str(r.run_date), r.version, r.expert_id) for r in back.collect()) == [
        ("2026-03-06", 1, "1"), ("2026-03-13", 1, "2"), ("2026-03-13", 1, "3"), ("2026-03-13", 2, "2"),
        ("2026-03-13", 2, "3")]


def test_period_churn_against_sets(spark):
    import datetime as dt
    from cohortlens.operators.overlap import period_churn
    w = [dt.date(2026, 1, 2) + dt.timedelta(days=7 * i) for i in range(4)]
    # Made-up weekly cohorts, with a repeated row and a gap week (w[2] has no cohort).
    cohorts = {w[0]: {"a", "b"}, w[1]: {"b", "c"}, w[3]: {"c", "d"}}
    rows = [(d, i) for d, s in cohorts.items() for i in sorted(s)] + [(w[0], "a")]
    out = {r.week_end: (r.cohort_size, r.repeat_agents, r.new_agents, r.dropped_agents)
           for r in period_churn(spark.createDataFrame(rows, "week_end date, expert_id string"), "week_end").collect()}
    expected = {}
    for d, s in cohorts.items():
        prev = cohorts.get(d - dt.timedelta(days=7), set())
        expected[d] = (len(s), len(s & prev), len(s - prev), len(prev - s))
    assert out == expected


def test_tables_from_folder_and_catalog(spark, sf001, tmp_path):
    import uuid
    from cohortlens.sources.tables import Tables
    t = Tables(spark, sf001)
    assert t.roster is t.roster
    db = f"cohort_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    t.roster.write.saveAsTable(f"{db}.roster")
    c = Tables(spark, database=db)
    assert c.roster.count() == t.roster.count()
    with pytest.raises(Exception):
        c.call_tags  # not in the database
    with pytest.raises(ValueError):
        Tables(spark)


def test_versioned_text_comes_back_unchanged(spark, tmp_path):
    odd = ["007", "", None, " 7 ", 'say "hi", she', "two\nlines", "a\r\nb\rc", "\\N", "null", "Zoë 中", "\t", '"', "#x", "a,b"]  # made up
    rows = [(t, float(i) / 3 if i % 4 else None, i) for i, t in enumerate(odd)]
    schema = "expert_id string, calc double, n int"
    df = spark.createDataFrame(rows, schema).repartition(4)
    for _ in range(2):
        write_cohort_versioned(df, str(tmp_path), "j", "", "2026-03-21", fmt="csv", order=[F.desc("n")])
    back = read_cohort_versions(spark, str(tmp_path), "j", schema=schema, fmt="csv").collect()
    want = [(v, i + 1, *row) for v in (1, 2) for i, row in enumerate(reversed(rows))]
    assert sorted((r.version, r.position, r.expert_id, r.calc, r.n) for r in back) == want
    for folder, _, names in os.walk(tmp_path):
        if folder.endswith("version=1"):
            assert len([n for n in names if n.startswith("part-")]) == 1


def test_jobs_with_similar_names_keep_apart(spark, tmp_path):
    rows = [("Meridio Care", "1", "b"), ("Meridio_Care", "1", "a"), ("Meridio Care", "1", "a"), ("a/b=c%", "", "x"), ("..", None, "y")]
    df = spark.createDataFrame(rows, "job string, cohort string, expert_id string")
    written = write_groups_versioned(df, str(tmp_path), job_col="job", run_date="2026-03-21", order=[F.desc("expert_id")])
    assert [w.job for w in written] == sorted({r[0] for r in rows})
    for name in {r[0] for r in rows}:
        back = read_cohort_versions(spark, str(tmp_path), name).collect()
        assert sorted(r.expert_id for r in back) == sorted(r[2] for r in rows if r[0] == name)
    spaced = next(w.path for w in written if w.job == "Meridio Care")
    assert [r.expert_id for r in spark.read.parquet(spaced).coalesce(1).collect()] == ["b", "a"]
    again = write_groups_versioned(df.where("false"), str(tmp_path), job_col="job", run_date="2026-03-21")
    assert again == [] and read_written(spark, str(tmp_path), again, df).columns == df.columns
