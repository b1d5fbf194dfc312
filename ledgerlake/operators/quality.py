"""Data-quality operators: key uniqueness, referential integrity, field rules.

Each one pre-aggregates before any shuffle-heavy step, so a hot key or a large
group of copies costs one row per map task, not one task for the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of counted rule violations.
VIOLATIONS = "table_name string, column_name string, rule string, violations bigint"


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-null key values held by two or more rows.

    Columns: table_name, key_value, occurrences, identical (all rows equal). One
    grouping of keys and row digests, combined on the map side. The digest includes
    which columns are null, as hashing passes over nulls.
    """
    rest = [c for c in df.columns if c != key]
    row = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest]) if rest else F.lit(0)
    return (df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key_value"), row.alias("_row"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"),
                                      (F.min("_row") == F.max("_row")).alias("identical"))
            .where("occurrences > 1")
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences", "identical"))


def orphan_keys(fact: DataFrame, fact_name: str, key: str, dimension: DataFrame,
                dim_key: str) -> DataFrame:
    """Non-null ``fact.key`` values absent from ``dimension.dim_key``.

    Columns: fact_name, key_column, key_value, rows.
    """
    counts = (fact.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows")))
    dim = dimension.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return (counts.join(dim, key, "left_anti")
            .select(F.lit(fact_name).alias("fact_name"), F.lit(key).alias("key_column"),
                    F.col(key).cast("bigint").alias("key_value"), F.col("rows").cast("bigint")))


def orphan_keys_of(fact: DataFrame, fact_name: str,
                   checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Orphan check of several key columns of one fact in a single scan.

    ``checks`` lists (key column, dimension, dimension key). The fact's keys
    are stacked into (key_column, key_value) pairs and counted (combined on
    the map side), then one anti join against the tagged dimension keys finds
    the values no dimension carries. Columns as in :func:`orphan_keys`.
    """
    pairs = F.array(*[F.struct(F.lit(key).alias("key_column"),
                               F.col(key).cast("bigint").alias("key_value"))
                      for key, _, _ in checks])
    counts = (fact.select(F.inline(pairs)).where(F.col("key_value").isNotNull())
              .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    known = None
    for key, dim, dim_key in checks:
        keys = dim.select(F.lit(key).alias("key_column"),
                          F.col(dim_key).cast("bigint").alias("key_value"))
        known = keys if known is None else known.unionByName(keys)
    known = known.where(F.col("key_value").isNotNull()).distinct()
    return (counts.join(known, ["key_column", "key_value"], "left_anti")
            .select(F.lit(fact_name).alias("fact_name"), "key_column", "key_value",
                    F.col("rows").cast("bigint")))


def rule_violations(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count rows breaking each (column, rule, predicate-of-violation) in one pass.

    Returns table_name, column_name, rule, violations for rules with at least
    one violating row.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATIONS)
    counts = df.agg(*[F.count_if(pred).alias(f"_{i}") for i, (_, _, pred) in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                                 F.col(f"_{i}").cast("bigint").alias("violations"))
                        for i, (col, rule, _) in enumerate(rules)])
    return (counts.select(F.inline(entries))
            .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations")
            .where(F.col("violations") > 0))
