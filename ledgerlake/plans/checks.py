"""Data-quality checks and reconciliations.

They expose what the loads drop, multiply or reject, instead of failing the
load: duplicate source keys, orphan fact keys, required-field and length
violations, dropped records with the reason, bank and supplier matching issues,
and totals reconciled between layers and against the sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bank_tax_id, date_key_from_parts, fact_month, supplier_name_key
from ..functions import vat_credit_expected
from ..operators import (stored_lookup, duplicate_keys, orphan_keys_of,
                         rule_violations)
from ..schemas import MAX_LENGTHS, SOURCE_KEYS, SUM_MONEY, WAREHOUSE_SCHEMAS
from .warehouse import FISCAL_COLUMNS, Warehouse


def dq_duplicate_keys(tables) -> DataFrame:
    """Non-null key values repeated in an operational table, per table."""
    return reduce(DataFrame.unionByName,
                  [duplicate_keys(tables[t], t, key) for t, key in SOURCE_KEYS.items()])


def fiscal_rows(wh: Warehouse) -> DataFrame:
    """Rows of the fiscal fact without the generated key."""
    return wh.fiscal_monthly.select(*FISCAL_COLUMNS).unionByName(
        wh.sales_daily.select(*FISCAL_COLUMNS))


def dq_orphan_keys(wh: Warehouse) -> DataFrame:
    """Fact key values that no dimension row carries (null keys pass).

    Supplier keys are not looked up: suppliers are built from the invoices themselves,
    and an invoice gets its key by joining them.
    """
    checks = [
        ("fact_compras", wh.unkeyed_purchase_rows, [("id_fecha", wh.dim_date, "id_fecha"),
                                                    ("id_empresa", wh.dim_company, "id_empresa")]),
        ("fact_bancarizacion", wh.bank_payment_rows, [
            ("id_fecha", wh.dim_date, "id_fecha"), ("id_empresa", wh.dim_company, "id_empresa"),
            ("id_entidad", wh.dim_bank, "id_entidad")]),
        ("fact_control_fiscal_ventas", fiscal_rows(wh), [
            ("id_fecha", wh.dim_date, "id_fecha"), ("id_empresa", wh.dim_company, "id_empresa"),
            ("id_personal", wh.dim_staff, "id_personal")]),
    ]
    return reduce(DataFrame.unionByName, [orphan_keys_of(fact, name, keys)
                                          for name, fact, keys in checks])


def table_rules(table: str) -> list:
    """NOT NULL and length rules of a warehouse table, from its declared schema."""
    schema = WAREHOUSE_SCHEMAS[table]
    rules = [(f.name, "not_null", F.col(f.name).isNull()) for f in schema.fields
             if not f.nullable]
    rules += [(c, "max_length", F.coalesce(F.length(c) > n, F.lit(False)))
              for c, n in MAX_LENGTHS.get(table, {}).items() if c in schema.fieldNames()]
    return rules


def required_field_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, column, rule) over the given warehouse tables."""
    return reduce(DataFrame.unionByName,
                  [rule_violations(df, name, table_rules(name)) for name, df in tables.items()])


def dq_required_fields(wh: Warehouse) -> DataFrame:
    """Required-value and length violations of the warehouse tables as built."""
    return required_field_violations({
        "d_tiempo": wh.dim_date, "d_empresa": wh.dim_company, "d_proveedor": wh.dim_supplier,
        "d_entidad_financiera": wh.dim_bank, "d_personal": wh.dim_staff,
        "fact_compras": wh.unkeyed_purchase_rows.withColumn("id_fact_compra", F.lit(0)),
        "fact_bancarizacion": wh.bank_payment_rows.withColumn("id_fact_bancarizacion", F.lit(0)),
        "fact_control_fiscal_ventas": fiscal_rows(wh).withColumn("id_fact_control", F.lit(0)),
    })


def dq_dropped_tracking_records(tracking: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tracking records the monthly load drops: their month start is no calendar day."""
    keyed = tracking.select("idsgto", "ano", "mes", fact_month("mes").alias("fact_month"))
    keyed = keyed.withColumn("_k", date_key_from_parts("ano", "fact_month"))
    days = F.broadcast(calendar.select(F.col("id_fecha").cast("bigint").alias("_k")))
    return (keyed.join(days, "_k", "left_anti")
            .select("idsgto", "ano", "mes", "fact_month",
                    F.col("_k").try_cast("int").alias("id_fecha")))


def dq_dropped_purchases(compra: DataFrame, points_of_sale: DataFrame) -> DataFrame:
    """Invoices the purchase fact drops, with the reason."""
    known = points_of_sale.select("idPuntoVenta", F.lit(True).alias("_known"))
    rows = compra.join(known, "idPuntoVenta", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown point of sale"))
              .when(F.col("nitProv").isNull() | F.col("razonSocialProv").isNull(),
                    F.lit("no supplier")))
    return (rows.select("idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "totalFact",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def dq_shared_bank_tax_ids(banks: DataFrame) -> DataFrame:
    """Tax ids (under the bank collation) carried by more than one bank.

    The bank catalogue is a fixed list, so gathering ids per group is bounded.
    """
    return (banks.where(F.col("nit").isNotNull())
            .groupBy(bank_tax_id("nit").alias("_k"))
            .agg(F.min("nit").alias("nit"), F.count(F.lit(1)).alias("bank_count"),
                 F.sort_array(F.collect_list(F.col("identidad").cast("bigint"))).alias("bank_ids"))
            .where(F.col("bank_count") > 1)
            .select(F.col("nit").cast("string").alias("nit"), "bank_count", "bank_ids"))


def dq_unmatched_bank_payments(payments: DataFrame, matches: DataFrame) -> DataFrame:
    """Payments whose typed bank tax id is null or matches no bank, per typed text."""
    matched = (matches.where(F.col("id_entidad").isNotNull())
               .select("nit_entidad_financiera").distinct())
    return (payments.join(stored_lookup(matched), "nit_entidad_financiera", "left_anti")
            .groupBy("nit_entidad_financiera")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum(F.coalesce("monto_percibido", F.lit(0).cast("decimal(18,2)")))
                 .cast(SUM_MONEY).alias("amount")))


def dq_supplier_spelling_variants(compra: DataFrame, compraestandar: DataFrame) -> DataFrame:
    """Supplier tax ids written with several legal-name spellings."""
    cols = ["nitProv", "razonSocialProv"]
    pairs = (compra.select(*cols).unionByName(compraestandar.select(*cols))
             .where(F.col("nitProv").isNotNull() & F.col("razonSocialProv").isNotNull()))
    per_name = pairs.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_fold = (per_name.groupBy("nitProv", supplier_name_key("razonSocialProv").alias("_k"))
                .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_spellings")))
    return (per_fold.groupBy("nitProv")
            .agg(F.sum("_spellings").cast("bigint").alias("spellings"),
                 F.count(F.lit(1)).alias("folded_names"), F.sum("_n").cast("bigint").alias("rows"))
            .where(F.col("spellings") > 1))


def dq_companies_sharing_name(empresa: DataFrame) -> DataFrame:
    """Legal names held by two or more company ids."""
    ids = (empresa.where(F.col("razonSocial").isNotNull() & F.col("idempresa").isNotNull())
           .select("razonSocial", "idempresa").distinct())
    return (ids.groupBy("razonSocial")
            .agg(F.count(F.lit(1)).alias("companies"), F.min("idempresa").alias("first_id"),
                 F.max("idempresa").alias("last_id"))
            .where(F.col("companies") > 1))


def dq_vat_credit_mismatch(compra: DataFrame) -> DataFrame:
    """Invoices whose VAT credit is off 13% of net by more than a cent."""
    expected = vat_credit_expected("importeNeto")
    return (compra.where(F.col("importeNeto").isNotNull() & F.col("creditoFiscal").isNotNull())
            .select("idcompra", "importeNeto", "creditoFiscal", expected.alias("expected"))
            .where(F.abs(F.col("creditoFiscal") - F.col("expected")) > F.lit(0.01))
            .select("*", (F.col("creditoFiscal") - F.col("expected")).cast("decimal(18,2)")
                    .alias("difference")))


def dq_unknown_points_of_sale(compra: DataFrame, sales: DataFrame,
                              points_of_sale: DataFrame) -> DataFrame:
    """Point-of-sale ids used by purchases or sales but missing from the table."""
    known = points_of_sale.select("idPuntoVenta")
    parts = []
    for name, df in (("compra", compra), ("ventaestandar", sales)):
        used = (df.where(F.col("idPuntoVenta").isNotNull()).groupBy("idPuntoVenta")
                .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(used.join(known, "idPuntoVenta", "left_anti")
                     .select(F.lit(name).alias("table_name"), "idPuntoVenta", "rows"))
    return reduce(DataFrame.unionByName, parts)


def _side_totals(frames: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Rows (name, side, rows, amount) from single-pass aggregates."""
    parts = []
    for name, side, df, amount in frames:
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.sum(F.coalesce(F.col(amount).cast(SUM_MONEY),
                                             F.lit(0).cast(SUM_MONEY))).alias("amount"))
                     .select(F.lit(name).alias("name"), F.lit(side).alias("side"), "rows",
                             F.coalesce(F.col("amount"), F.lit(0).cast(SUM_MONEY))
                             .cast(SUM_MONEY).alias("amount")))
    return reduce(DataFrame.unionByName, parts)


def reconcile_facts_to_sources(tables, wh: Warehouse) -> DataFrame:
    """Rows and amounts of each fact against its source."""
    totals = _side_totals([
        ("fact_compras", "source", tables["compra"], "totalFact"),
        ("fact_compras", "loaded", wh.purchase_rows, "total_factura"),
        ("fact_bancarizacion", "source", tables["bancarizacion_detalle"], "monto_percibido"),
        ("fact_bancarizacion", "loaded", wh.bank_payment_rows, "monto_percibido"),
        ("fiscal_monthly", "source", tables["seguimiento"], "total"),
        ("fiscal_monthly", "loaded", wh.fiscal_monthly, "monto_total"),
    ])

    def pick(side, c):
        return F.max(F.when(F.col("side") == side, F.col(c)))

    return (totals.groupBy(F.col("name").alias("fact_name"))
            .agg(pick("source", "rows").cast("bigint").alias("source_rows"),
                 pick("loaded", "rows").cast("bigint").alias("loaded_rows"),
                 pick("source", "amount").alias("source_amount"),
                 pick("loaded", "amount").alias("loaded_amount")))


def _declared_vs_recorded(tracking: DataFrame, declared_col: str, records: DataFrame,
                          record_key: str, date_col: str, amount_col: str,
                          points_of_sale: DataFrame, names: tuple[str, str]) -> DataFrame:
    declared_name, recorded_name = names
    month = fact_month("mes")
    declared = (tracking.distinct()
                .where(F.col("idempresa").isNotNull() & F.col("ano").isNotNull()
                       & month.between(1, 12))
                .groupBy("idempresa", F.col("ano").alias("anio"), month.alias("mes"))
                .agg(F.sum(F.coalesce(declared_col, F.lit(0).cast("decimal(18,2)"))).alias("_d")))
    owners = points_of_sale.where(F.col("idEmpresa").isNotNull()).select(
        "idPuntoVenta", F.col("idEmpresa").alias("idempresa"))
    recorded = (records.distinct().where(F.col(date_col).isNotNull())
                .join(owners, "idPuntoVenta")
                .groupBy("idempresa", F.year(date_col).alias("anio"),
                         F.month(date_col).alias("mes"))
                .agg(F.sum(F.coalesce(amount_col, F.lit(0).cast("decimal(18,2)"))).alias("_r")))
    zero = F.lit(0).cast(SUM_MONEY)
    both = (declared.select("idempresa", "anio", "mes", F.col("_d").cast(SUM_MONEY).alias("_d"),
                            zero.alias("_r"))
            .unionByName(recorded.select("idempresa", "anio", "mes", zero.alias("_d"),
                                         F.col("_r").cast(SUM_MONEY).alias("_r"))))
    return (both.groupBy("idempresa", "anio", "mes")
            .agg(F.sum("_d").cast(SUM_MONEY).alias(declared_name),
                 F.sum("_r").cast(SUM_MONEY).alias(recorded_name))
            .select("idempresa", F.col("anio").cast("int"), F.col("mes").cast("int"),
                    declared_name, recorded_name,
                    (F.col(declared_name) - F.col(recorded_name)).cast(SUM_MONEY)
                    .alias("difference")))


def tracking_vs_sales_reconciliation(tracking: DataFrame, sales: DataFrame,
                                     points_of_sale: DataFrame) -> DataFrame:
    """Declared monthly sales against recorded sales lines, per company and month."""
    return _declared_vs_recorded(tracking, "ventas", sales, "idventa", "fechaCliente",
                                 "importeTotal", points_of_sale,
                                 ("declared_sales", "recorded_sales"))


def tracking_vs_purchases_reconciliation(tracking: DataFrame, compra: DataFrame,
                                         points_of_sale: DataFrame) -> DataFrame:
    """Declared monthly purchases against recorded invoices, per company and month."""
    return _declared_vs_recorded(tracking, "compras", compra, "idcompra", "fechaProv",
                                 "totalFact", points_of_sale,
                                 ("declared_purchases", "recorded_purchases"))


def dq_repeated_supplier_invoices(compra: DataFrame) -> DataFrame:
    """A supplier's invoice number booked under two or more invoice ids.

    Such invoices can claim the same VAT credit twice. Rows need a supplier
    tax id and an invoice number; ``invoices`` counts distinct non-null ids,
    ``rows`` all rows, and the amounts are exact sums (null as 0).
    """
    keyed = compra.where(F.col("nitProv").isNotNull() & F.col("numfact").isNotNull())
    per_id = (keyed.groupBy("nitProv", "numfact", "idcompra")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.sum(F.coalesce("totalFact", F.lit(0).cast("decimal(18,2)"))).alias("_t"),
                   F.sum(F.coalesce("creditoFiscal", F.lit(0).cast("decimal(18,2)")))
                   .alias("_c")))
    return (per_id.groupBy("nitProv", "numfact")
            .agg(F.count("idcompra").alias("invoices"),
                 F.sum("_rows").cast("bigint").alias("rows"),
                 F.sum("_t").cast(SUM_MONEY).alias("total_factura"),
                 F.sum("_c").cast(SUM_MONEY).alias("credito_fiscal"))
            .where(F.col("invoices") > 1))
