"""Purchase warehouse kept up to date by purchase messages, without full reloads.

The calendar and the suppliers only grow: known days and suppliers keep their rows
and keys, new ones are appended. Invoices are merged into the purchase fact by their
source id, which rewrites only the key ranges that a batch touches.

Every step first looks at what is stored, so a batch that was interrupted, or is
delivered twice, can simply be applied again. A register of the latest message per
invoice keeps an old message that arrives late from undoing a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import date_key, supplier_name_key
from ..operators import stored_lookup, with_sequence_ids
from ..schemas import MONEY, SUM_MONEY, WAREHOUSE_SCHEMAS
from ..session import reclaimed_scratch
from ..sources import KeyedTable, overwrite_table, read_table
from ..streaming.ingest import message_register, register_messages, unseen_messages
from . import warehouse as W

FACT, FACT_KEY, SOURCE_ID = "fact_compras", "id_fact_compra", "id_compra_oltp"
# Fact columns that a message carries; it leaves the others as they are.
FROM_MESSAGE = ["id_fecha", "id_empresa", "id_proveedor", "total_factura", "importe_neto", "credito_fiscal"]


def new_suppliers(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Suppliers of ``pairs(nitProv, razonSocialProv)`` that ``known`` lacks, with keys
    that continue from its highest. Known suppliers keep their keys for good."""
    found = (pairs.groupBy(F.col("nitProv").alias("nit_proveedor"),
                           supplier_name_key("razonSocialProv").alias("_k"))
             .agg(F.min("razonSocialProv").alias("razon_social")))
    present = known.select("nit_proveedor", supplier_name_key("razon_social").alias("_k"))
    missing = found.join(present, ["nit_proveedor", "_k"], "left_anti").drop("_k")
    last = known.agg(F.coalesce(F.max("id_proveedor"), F.lit(0))).first()[0]
    numbered = with_sequence_ids(missing, ["nit_proveedor", "razon_social"], "id_proveedor")
    return numbered.withColumn("id_proveedor", F.col("id_proveedor") + last)


def invoice_changes(updates: DataFrame, points_of_sale: DataFrame, supplier_map: DataFrame) -> DataFrame:
    """Messages with a known point of sale and supplier, in the fact's columns."""
    owners = points_of_sale.select("idPuntoVenta", F.col("idEmpresa").alias("id_empresa"))
    amount = lambda c: F.coalesce(F.round(c, 2).cast(MONEY), F.lit(0).cast(MONEY))
    return (updates.join(owners, "idPuntoVenta").join(supplier_map, ["nitProv", "razonSocialProv"])
            .select(F.col("idcompra").alias(SOURCE_ID),
                    date_key(F.try_to_date("fechaProv", "yyyy-MM-dd")).alias("id_fecha"),
                    "id_empresa", "id_proveedor", amount("totalFact").alias("total_factura"),
                    amount("importeNeto").alias("importe_neto"),
                    amount("creditoFiscal").alias("credito_fiscal")))


def merged_invoices(stored: DataFrame, changes: DataFrame, last_key: int) -> DataFrame:
    """Fact rows with ``changes`` applied: every row with a changed source id takes the
    message's values, and ids not stored yet are added with keys after ``last_key``."""
    new = changes.select(SOURCE_ID, F.struct(*FROM_MESSAGE).alias("_new"))
    updated = stored.join(new, SOURCE_ID, "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
        if c in FROM_MESSAGE else F.col(c) for c in stored.columns])
    added = with_sequence_ids(changes.join(stored.select(SOURCE_ID), SOURCE_ID, "left_anti"),
                              [SOURCE_ID], FACT_KEY)
    return updated.unionByName(added.withColumn(FACT_KEY, F.col(FACT_KEY) + last_key),
                               allowMissingColumns=True)


class PurchaseWarehouse:
    """Calendar, suppliers and purchase fact stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.fact = KeyedTable(spark, self._path(FACT), SOURCE_ID, WAREHOUSE_SCHEMAS[FACT])
        self.register = message_register(spark, self._path("mensajes_compra"))

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.fact.read() if name == FACT else read_table(self.spark, self._path(name))

    def load(self, tables) -> None:
        """Replace all three tables by those built from ``tables`` and forget all messages."""
        with reclaimed_scratch(self.spark):
            source = W.Warehouse(tables)
            overwrite_table(source.dim_date, self._path("d_tiempo"))
            overwrite_table(source.dim_supplier, self._path("d_proveedor"))
            suppliers = W.supplier_key_map(source.supplier_pairs, self.read("d_proveedor"))
            self.fact.create(W.fact_purchases(W.purchase_rows(
                tables["compra"], tables["puntoventa"], suppliers)), in_key_order=True)
            self.register.clear()

    def _append(self, rows: DataFrame, name: str) -> int:
        """Append rows not stored yet and return their number."""
        rows = stored_lookup(rows.select(*self.read(name).columns), f"new-{name}")
        count = rows.count()
        if count:
            rows.write.mode("append").parquet(self._path(name))
        return count

    def apply(self, messages: DataFrame, points_of_sale: DataFrame) -> DataFrame:
        """Apply a batch of messages; per table, its rows before and after, those added
        and updated, and the fact's invoiced total."""
        with reclaimed_scratch(self.spark):
            return self._apply(messages, points_of_sale)

    def _apply(self, messages: DataFrame, points_of_sale: DataFrame) -> DataFrame:
        names = ["d_tiempo", "d_proveedor", FACT]
        self.fact.recover()
        before = {name: self.read(name).count() for name in names}
        updates = unseen_messages(messages, self.register)
        days = updates.select(F.try_to_date("fechaProv", "yyyy-MM-dd").alias("d")).where("d is not null")
        added = {"d_tiempo": self._append(W.new_calendar_rows(days, self.read("d_tiempo")), "d_tiempo")}
        pairs = updates.select("nitProv", "razonSocialProv").dropna().distinct()
        added["d_proveedor"] = self._append(new_suppliers(pairs, self.read("d_proveedor")), "d_proveedor")
        changes = stored_lookup(invoice_changes(updates, points_of_sale, W.supplier_key_map(
            pairs, self.read("d_proveedor"))), "invoice-changes")
        updated = self.fact.near(changes).join(changes, SOURCE_ID, "left_semi").count()
        last_key = self.fact.row_count()  # keys number the rows from 1
        added[FACT] = self.fact.merge(changes, lambda stored, new: merged_invoices(stored, new, last_key))
        register_messages(self.register, updates)
        total = self.read(FACT).agg(F.sum("total_factura").cast(SUM_MONEY)).first()[0]
        return self.spark.createDataFrame(
            [(name, before[name], added[name], updated if name == FACT else 0, before[name] + added[name],
              total if name == FACT else None) for name in names],
            "table_name string, rows_before long, rows_added long, rows_updated long, rows_after long, "
            "total_factura decimal(28,2)")
