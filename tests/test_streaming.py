import datetime as dt
import os
from cohortlens.sources.tables import TABLE_SCHEMAS
from cohortlens.streaming.checklist_flags import read_flag_table, start_flag_stream

S, E = dt.date(2026, 3, 6), dt.date(2026, 3, 20)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_without_events_gives_an_empty_table(spark, tmp_path):
    src = tmp_path / "src"
    spark.createDataFrame([], TABLE_SCHEMAS["behavior_events"]).write.parquet(str(src))
    start_flag_stream(spark, str(src), str(tmp_path / "table"), str(tmp_path / "ckpt"), S, E).awaitTermination()
    assert rows(read_flag_table(spark, str(tmp_path / "table"))) == []


def _event(call, code):
    """A made-up checklist event."""
    return "home_1", "2026-03-10", {"Name": "SalesChecklistBehaviorMentioned", "ExtraData_behavior": code,
                                    "Time": "2026-03-10T10:00:00Z", "Identities_ReservationSid": call}


def _files(table):
    return {path: path.stat().st_mtime_ns for path in table.glob("calls/*/bucket=*/*.parquet")}


def test_a_batch_rewrites_only_the_buckets_of_its_calls(spark, tmp_path):
    src, table = tmp_path / "src", tmp_path / "table"
    schema = TABLE_SCHEMAS["behavior_events"]

    def arrive(*events):
        spark.createDataFrame(list(events), schema).coalesce(1).write.mode("append").parquet(str(src))
        start_flag_stream(spark, str(src), str(table), str(tmp_path / "ckpt"), S, E, buckets=8).awaitTermination()

    arrive(*(_event(f"call {i}", "ASK_SALE") for i in range(40)))
    before = _files(table)
    assert len(before) > 4
    arrive(_event("call 7", "TRANSITION"))
    after = _files(table)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    found = {r.reservation_id: (r.ask_for_the_sale, r.transition_statement) for r in read_flag_table(spark, str(table)).collect()}
    assert found == {f"call {i}": (1, int(i == 7)) for i in range(40)}


def test_replaced_buckets_are_deleted_once_no_reader_needs_them(spark, tmp_path):
    src, table = tmp_path / "src", tmp_path / "table"
    for code in ("ASK_SALE", "TRANSITION", "COVERAGE", "BILLING"):
        spark.createDataFrame([_event("call", code)], TABLE_SCHEMAS["behavior_events"]).coalesce(1).write.mode("append").parquet(str(src))
    start_flag_stream(spark, str(src), str(table), str(tmp_path / "ckpt"), S, E, max_files_per_trigger=1).awaitTermination()
    assert len(_files(table)) == 2  # of the last version and the one before
    (row,) = read_flag_table(spark, str(table)).collect()
    assert row.ask_for_the_sale + row.transition_statement + row.examples_of_coverage + row.price == 4
