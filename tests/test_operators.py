"""Operators against brute-force answers on generated rows with nulls and repeats."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlake.operators import duplicate_keys, keep_first_by_key, orphan_keys, rule_violations


def _rows(seed, n=600):
    rnd = random.Random(seed)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5, 6, 7]), rnd.choice([None, "a", "b", "B", "á"]),
             rnd.choice([None, 0, 1, 2])) for _ in range(n)]
    return rows + rows[:50]


def _sort_key(value):
    return (value is not None, value if value is not None else 0)


def test_keep_first_by_key_matches_brute_force(spark):
    for seed in (1, 2):
        rows = _rows(seed)
        df = spark.createDataFrame(rows, "k int, s string, v int").repartition(5)
        got = sorted(map(tuple, keep_first_by_key(df, "k").collect()),
                     key=repr)
        groups = defaultdict(list)
        for r in rows:
            groups[r[0]].append(r)
        expected = sorted((min(g, key=lambda r: (_sort_key(r[1]), _sort_key(r[2])))
                           for g in groups.values()), key=repr)
        assert got == expected, seed


def test_duplicate_keys_matches_brute_force(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k int, s string, v int")
    got = {r.key_value: (r.occurrences, r.identical)
           for r in duplicate_keys(df, "t", "k").collect()}
    groups = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            groups[r[0]].append(r)
    expected = {k: (len(g), len(set(g)) == 1) for k, g in groups.items() if len(g) > 1}
    assert got == expected


def test_orphans_and_rules(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "k int")
    dim = spark.createDataFrame([(1,), (None,)], "k int")
    got = {(r.key_value, r.rows) for r in orphan_keys(fact, "f", "k", dim, "k").collect()}
    assert got == {(2, 2), (9, 1)}
    table = spark.createDataFrame([("abc", None), ("a", 1)], "s string, n int")
    rules = [("s", "max_length", F.length("s") > 2), ("n", "not_null", F.col("n").isNull()),
             ("s", "not_null", F.col("s").isNull())]
    got = {(r.column_name, r.rule, r.violations)
           for r in rule_violations(table, "t", rules).collect()}
    assert got == {("s", "max_length", 1), ("n", "not_null", 1)}


def test_orphan_keys_of_several_columns_in_one_scan(spark):
    from ledgerlake.operators import orphan_keys_of
    fact = spark.createDataFrame([(1, 10), (2, 10), (2, None), (None, 99)], "a int, b int")
    dim_a = spark.createDataFrame([(1,)], "a int")
    dim_b = spark.createDataFrame([(10,), (11,)], "id int")
    got = {(r.key_column, r.key_value, r.rows)
           for r in orphan_keys_of(fact, "f", [("a", dim_a, "a"), ("b", dim_b, "id")]).collect()}
    assert got == {("a", 2, 2), ("b", 99, 1)}
