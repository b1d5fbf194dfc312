"""Surrogate keys equal a global row_number over the same order."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import keep_first_by_key, with_sequence_ids


def test_sequence_ids_match_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3, 50]), rnd.choice([None, "a", "b"]), rnd.randint(0, 3))
            for _ in range(3000)]
    # A hot key: a third of the rows share one value.
    rows += [(2, "a", 1)] * 1500
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(13)
    got = with_sequence_ids(df, ["k"], "id")
    expected = df.select(F.row_number().over(Window.orderBy(
        F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(),
        F.col("v").asc_nulls_first())).alias("id"), "k", "s", "v")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()),
                                                                  key=repr)
    ids = [r.id for r in got.collect()]
    assert sorted(ids) == list(range(1, len(rows) + 1))


def test_keep_first_by_key_orders_nulls_first(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, "a", None), (None, "b", "x"),
                                (None, "a", "y"), (2, "q", "r")], "k int, a string, b string")
    got = {r.k: (r.a, r.b) for r in keep_first_by_key(df, "k").collect()}
    assert got == {1: (None, "z"), None: ("a", "y"), 2: ("q", "r")}
