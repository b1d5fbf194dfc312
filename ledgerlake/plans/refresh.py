"""Warehouse refresh: rebuild every table from the operational sources.

Dimensions are written first; the facts then read the dimensions back from
storage, so they reference exactly what was written. All tables are replaced
together, so nothing from an earlier run survives, a rerun on the same input gives
identical tables, and a run that fails leaves the last complete ones in use. Rows and
broken field rules are counted while the tables are written; orphan keys are looked up
in what was written. Both results are stored beside the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import BANK_TAX_ID_COLLATION, MAX_LENGTHS, WAREHOUSE_SCHEMAS
from ..session import reclaimed_scratch
from ..sources import Releases, overwrite_table, read_table
from ..operators import orphan_keys_of
from ..operators.quality import VIOLATIONS
from . import warehouse as W
from .checks import table_rules

DIMENSIONS = ["d_tiempo", "d_empresa", "d_proveedor", "d_entidad_financiera", "d_personal"]
FACTS = ["fact_compras", "fact_bancarizacion", "fact_control_fiscal_ventas"]

# (fact, key column, dimension, dimension key) pairs checked after each load.
FOREIGN_KEYS = [
    ("fact_compras", "id_fecha", "d_tiempo", "id_fecha"),
    ("fact_compras", "id_empresa", "d_empresa", "id_empresa"),
    ("fact_compras", "id_proveedor", "d_proveedor", "id_proveedor"),
    ("fact_bancarizacion", "id_fecha", "d_tiempo", "id_fecha"),
    ("fact_bancarizacion", "id_empresa", "d_empresa", "id_empresa"),
    ("fact_bancarizacion", "id_entidad", "d_entidad_financiera", "id_entidad"),
    ("fact_control_fiscal_ventas", "id_fecha", "d_tiempo", "id_fecha"),
    ("fact_control_fiscal_ventas", "id_empresa", "d_empresa", "id_empresa"),
    ("fact_control_fiscal_ventas", "id_personal", "d_personal", "id_personal"),
]


def _checked_write(df: DataFrame, table: str, path: str, fmt: str) -> tuple[int, list[tuple]]:
    """Write ``df`` and count, in the same pass, its rows and the violations of each of
    the table's field rules."""
    rules, seen = table_rules(table), Observation()
    counts = [F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(rules)]
    overwrite_table(df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), path, fmt)
    found = [(table, column, rule, seen.get[f"_{i}"]) for i, (column, rule, _) in enumerate(rules)]
    return seen.get["rows"], [row for row in found if row[-1]]


def warehouse_refresh(spark: SparkSession, tables, location: str, fmt: str = "parquet",
                      run_checks: bool = True) -> DataFrame:
    """Rebuild the eight warehouse tables as a new release under ``location``.

    Returns (table_name, row_count) for the written tables. The quality results are
    stored with them as ``_quality/required_fields`` and ``_quality/orphan_keys``. The
    release takes effect once everything is written; see :class:`~ledgerlake.sources.Releases`.
    """
    releases = Releases(spark, location)
    folder = releases.upcoming()
    counts: dict[str, int] = {}
    broken: list[tuple] = []

    def write(name: str, df: DataFrame) -> None:
        counts[name], found = _checked_write(df, name, f"{folder}/{name}", fmt)
        broken.extend(found)

    def read(name: str) -> DataFrame:
        return read_table(spark, f"{folder}/{name}", fmt)

    t = tables
    with reclaimed_scratch(spark):
        wh = W.Warehouse(t)
        # The calendar is small (one row per observed day): one file, in key order.
        # Days are collected in many tasks; only finished ones move to the last.
        write("d_tiempo", wh.dim_date.repartition(1).sortWithinPartitions("id_fecha"))
        write("d_empresa", wh.dim_company)
        write("d_proveedor", wh.dim_supplier)
        write("d_entidad_financiera", wh.dim_bank)
        write("d_personal", wh.dim_staff)

        # Rows sorted by day inside each file give tight min/max statistics, so
        # readers filtering a period skip most row groups (no shuffle).
        by_day = lambda fact: fact.sortWithinPartitions("id_fecha")
        suppliers = W.supplier_key_map(wh.supplier_pairs, read("d_proveedor"))
        write("fact_compras", by_day(W.fact_purchases(
            W.purchase_rows(t["compra"], t["puntoventa"], suppliers))))
        banks = read("d_entidad_financiera").select(F.col("id_entidad").alias("identidad"), "nit")
        write("fact_bancarizacion", by_day(W.fact_bank_payments(W.bank_payment_rows(
            t["bancarizacion_detalle"], W.bank_tax_id_matches(t["bancarizacion_detalle"], banks)))))
        staff = W.staff_ids(read("d_personal"))
        write("fact_control_fiscal_ventas", by_day(W.fact_fiscal(
            W.fiscal_monthly(t["seguimiento"], read("d_tiempo"), staff),
            W.sales_daily(t["ventaestandar"], t["puntoventa"], staff))))

        if run_checks:
            overwrite_table(spark.createDataFrame(broken, VIOLATIONS), f"{folder}/_quality/required_fields", fmt)
            overwrite_table(reduce(DataFrame.unionByName, [
                orphan_keys_of(read(fact), fact, [(key, read(dim), dim_key)
                                                  for f, key, dim, dim_key in FOREIGN_KEYS if f == fact])
                for fact in FACTS]), f"{folder}/_quality/orphan_keys", fmt)
        releases.publish()
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def _ddl_type(table: str, field) -> str:
    limit = MAX_LENGTHS.get(table, {}).get(field.name)
    if limit:
        text = f"VARCHAR({limit})"
        if table == "d_entidad_financiera" and field.name == "nit":
            text = f"STRING COLLATE {BANK_TAX_ID_COLLATION}"
        return text
    return field.dataType.simpleString().upper()


def warehouse_ddl(database: str, table: str) -> str:
    """``CREATE TABLE`` statement for one warehouse table.

    Required columns are ``NOT NULL``; text columns carry their length limit;
    the bank tax id uses the bank collation. The first column is the key;
    Parquet tables do not enforce keys, which the quality checks cover.
    """
    schema = WAREHOUSE_SCHEMAS[table]
    cols = ",\n  ".join(f"`{f.name}` {_ddl_type(table, f)}{'' if f.nullable else ' NOT NULL'}"
                        for f in schema.fields)
    return f"CREATE TABLE {database}.{table} (\n  {cols}\n) USING parquet"


def create_warehouse_schema(spark: SparkSession, database: str = "dw_contable",
                            location: str | None = None) -> DataFrame:
    """Drop and create the warehouse database with its nine empty tables.

    Returns (table_name, column_name, data_type, nullable) of what was created.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE {database}{where}")
    for table in WAREHOUSE_SCHEMAS:
        spark.sql(warehouse_ddl(database, table))
    rows = [(t, f.name, f.dataType.simpleString(), f.nullable)
            for t in WAREHOUSE_SCHEMAS for f in spark.table(f"{database}.{t}").schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "data_type string, nullable boolean")
