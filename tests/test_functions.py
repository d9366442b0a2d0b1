import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions import (agent_day_key, call_id, digits_to_int, elapsed_seconds, iso_instant, leading_chars,
                                  local_wall_clock, map_value, ratio, round_half_away, sign_int, unit_letter,
                                  utc_wall_clock)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1001.0, 2000.0), (-1001.0, 2000.0), (5.0, 0.0), (None, 1.0)], "n double, d double")
    got = [(r.a, r.b, r.c) for r in df.select(ratio("n", "d", 3).alias("a"),
                                               ratio("n", "d", 3, zero_when_undefined=False).alias("b"),
                                               round_half_away(F.lit(2.5), 0).alias("c")).collect()]
    assert got == [(0.501, 0.501, 3.0), (-0.501, -0.501, 3.0), (0.0, None, 3.0), (0.0, None, 3.0)]


def test_elapsed_whole_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 2, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(elapsed_seconds("a", "b").alias("f"), elapsed_seconds("b", "a").alias("r")).collect()[0]
    assert (r.f, r.r) == (1, -1)


def test_iso_times_and_chicago_date(spark):
    df = spark.createDataFrame([("2024-07-01T03:00:00Z",), ("2026-03-08T08:30:00-06:00",), ("garbage",), (None,)],
                               "t string")
    out = df.select(utc_wall_clock(iso_instant("t")).alias("u"),
                    F.to_date(local_wall_clock(iso_instant("t"))).alias("d")).collect()
    assert out[0].d == dt.date(2024, 6, 30)
    assert out[1].u == dt.datetime(2026, 3, 8, 14, 30)
    assert out[2].u is None and out[3].u is None


def test_text_helpers(spark):
    df = spark.createDataFrame([("ABC_Solutions", "020000017", dt.date(2026, 3, 6)), ("NOSEP", "x1", None),
                                ("END_", None, dt.date(2026, 3, 6))], "k string, a string, d date")
    out = df.select(leading_chars("k", 3).alias("c"), unit_letter("k").alias("u"), digits_to_int("a").alias("i"),
                    agent_day_key("a", "d").alias("key")).collect()
    assert [(r.c, r.u, r.i) for r in out] == [("ABC", "S", 20000017), ("NOS", None, None), ("END", None, None)]
    assert out[0].key == "020000017-2026-03-06" and out[2].key is None


def test_overflow_and_sign(spark):
    df = spark.createDataFrame([("99999999999", 3.0, 1.0)], "a string, n double, d double")
    r = df.select(digits_to_int("a").alias("i"), sign_int(F.col("n") - F.col("d")).alias("s")).collect()[0]
    assert r.i is None and r.s == 1


def test_map_lookup(spark):
    df = spark.createDataFrame([({"Identities_SessionId": "s1"},), ({"Identities_ReservationSid": "r1",
                                                                      "Identities_SessionId": "s2"},), ({},)],
                               "payload map<string,string>")
    out = df.select(call_id("payload").alias("c"), map_value("payload", "Name").alias("n")).collect()
    assert [(r.c, r.n) for r in out] == [("s1", None), ("r1", None), (None, None)]
