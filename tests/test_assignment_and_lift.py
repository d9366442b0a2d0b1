"""One theme per agent, behaviour lift and flags of calls, worked by hand on made-up rows."""

from cohortlens.operators.assignment import assign_first_layer
from cohortlens.operators.aggregate import earliest
from pyspark.sql import functions as F


def test_first_layer_wins(spark):
    schema = "icp_client string, expert_id string, site string, cohort string, coaching_override string, recording_link string"
    layers = {
        "sales": [("A", "7", "x", "16", "Sell", ""), ("A", "7", "y", "16", "Sell", "")],
        "calls": [("A", "7", None, "12", "Talk", "l"), ("A", "07", None, "12", "Talk", None), (None, "7", None, "12", "Talk", "l")],
        "rest": [("A", "7", "x", "1", "All", ""), ("A", "07", "x", "1", "All", ""), ("B", "7", "x", "1", "All", ""), ("A", None, "x", "1", "All", "")],
    }
    frames = {name: spark.createDataFrame(rows, schema) for name, rows in layers.items()}
    got = sorted(map(tuple, assign_first_layer(frames).collect()))
    assert got == [("A", "07", "calls", "12", "Talk", None, ["rest"]), ("A", "7", "sales", "16", "Sell", "", ["calls", "rest"]),
                   ("B", "7", "rest", "1", "All", "", [])]
    assert assign_first_layer({n: f.where("false") for n, f in frames.items()}).count() == 0


def test_earliest_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, None), ("a", 1, "z"), ("a", 1, "y"), ("b", 3, None)], "k string, t int, v string")
    assert sorted(map(tuple, df.groupBy("k").agg(earliest(F.col("t"), F.col("v"))).collect())) == [("a", "y"), ("b", None)]
