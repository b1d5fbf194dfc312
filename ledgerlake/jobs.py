"""Runnable jobs: each takes a session and the folder of operational tables.

These are the entry points a scheduler calls; each returns the DataFrame of its
result (lazy unless the job has to write). The logic lives in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from .functions import calendar_month, fact_month, filing_status as status_of, is_canonical_month
from .plans import analysis, checks, filings, matching, reports
from .plans.lakehouse import Lakehouse
from .plans.lakehouse import lakehouse_refresh as run_lakehouse_refresh
from .plans.lakehouse import reconcile_gold_to_silver as run_reconcile_gold_to_silver
from .plans.incremental import PurchaseWarehouse
from .plans.refresh import warehouse_refresh as run_warehouse_refresh
from .plans.warehouse import Warehouse
from .session import scratch_path
from .sources import KeyedTable, SourceTables, read_table
from . import streaming as S
from .streaming.events import EVENT_FIELDS, purchase_event_values


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(SourceTables(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of every day seen in purchases, payments, sales and tracking
    records, with key, year, month, English month name, quarter and ISO week."""
    return warehouse_for(spark, folder).dim_date


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """One row per client company with its legal name, tax id, address,
    year-end month and one resolved economic activity."""
    return warehouse_for(spark, folder).dim_company


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """One row per supplier (tax id and name, spellings differing only in case
    or accents merged) from both purchase registers, with a generated key."""
    return warehouse_for(spark, folder).dim_supplier


def dim_bank(spark: SparkSession, folder: str) -> DataFrame:
    """The financial-entity catalogue renamed as the bank dimension."""
    return warehouse_for(spark, folder).dim_bank


def dim_staff(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with a built full name and default role, area,
    contract and nationality, plus the unassigned placeholder person."""
    return warehouse_for(spark, folder).dim_staff


def bank_tax_id_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct bank tax id typed on payments with the catalogued banks it
    matches ignoring case, accents and trailing blanks."""
    return warehouse_for(spark, folder).bank_matches


def fact_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase fact: invoices with a known point of sale and supplier, with date
    key, company, supplier key, account and six amounts."""
    return warehouse_for(spark, folder).fact_purchases


def fact_bank_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-payment fact: each payment with date key, company and matched bank;
    a missing amount reads 0."""
    return warehouse_for(spark, folder).fact_bank_payments


def fiscal_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tracking records dated to day 1 of their month, kept when that day
    is a calendar day, with amounts defaulting to 0 and a filing status."""
    return warehouse_for(spark, folder).fiscal_monthly


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sales summed per day, company and person, with VAT debit and the 3%
    transaction tax."""
    return warehouse_for(spark, folder).sales_daily


def fact_fiscal(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal-control fact: the monthly rows and the daily sales rows stacked,
    with a generated key."""
    return warehouse_for(spark, folder).fact_fiscal


# -------------------------------------------------------------- reports

def report_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase reporting view (registered as ``v_compras_fiscal``)."""
    wh = warehouse_for(spark, folder)
    return reports.report_purchases(wh.fact_purchases, wh.dim_date, wh.dim_company, wh.dim_supplier,
                                    wh.dim_account)


def report_bank_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-payment reporting view (registered as ``v_bancarizacion``)."""
    wh = warehouse_for(spark, folder)
    return reports.report_bank_payments(wh.fact_bank_payments, wh.dim_date, wh.dim_company,
                                  wh.dim_bank)


def report_fiscal_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal-control reporting view (registered as ``v_control_fiscal``)."""
    wh = warehouse_for(spark, folder)
    return reports.report_fiscal_ledger(wh.fact_fiscal, wh.fact_purchases, wh.dim_date,
                                  wh.dim_company, wh.dim_staff)


# ------------------------------------------------------------ lakehouse

def _lake(spark: SparkSession, folder: str) -> Lakehouse:
    return Lakehouse(SourceTables(spark, folder))


def silver_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice id; total, net and VAT credit as doubles, null as 0."""
    return _lake(spark, folder).silver("compras")


def silver_bank_payments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payment id; amount as double and exclusion flag as int."""
    return _lake(spark, folder).silver("bancarizacion")


def silver_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tracking id; declared amounts as doubles, null as 0."""
    return _lake(spark, folder).silver("control_registros")


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per company id."""
    return _lake(spark, folder).silver("empresa")


def gold_purchases_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals, VAT credit and invoice count per supplier tax id and
    name exactly as written."""
    return _lake(spark, folder).gold("compras_por_proveedor")


def gold_payments_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Amount paid through banks and payment count per typed bank tax id."""
    return _lake(spark, folder).gold("bancarizacion_por_banco")


def gold_fiscal_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Declared sales, purchases, VAT, transaction tax and total tax per company
    name, year and month text."""
    return _lake(spark, folder).gold("control_por_empresa")


def lakehouse_refresh(spark: SparkSession, folder: str, root: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Bronze copies, silver clean tables and gold totals written under
    ``root`` (a fresh scratch folder by default), each layer read back from
    storage; returns each table's row count."""
    return run_lakehouse_refresh(spark, SourceTables(spark, folder),
                                 root or scratch_path(spark, "lakehouse"), fmt)


def reconcile_gold_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Gold totals against the silver totals they summarise."""
    lake = _lake(spark, folder)
    return run_reconcile_gold_to_silver(lake.silver, lake.gold)


# --------------------------------------------------------------- checks

def tracking_month_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How each month text of the tracking records is read by both rules."""
    t = SourceTables(spark, folder)
    return (t["seguimiento"].groupBy("mes").agg(F.count(F.lit(1)).alias("rows"))
            .select("mes", "rows", calendar_month("mes").alias("calendar_month"),
                    fact_month("mes").alias("fact_month"),
                    is_canonical_month("mes").alias("canonical")))


def filing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Filing status of each monthly tracking record: approved, sent or draft."""
    t = SourceTables(spark, folder)
    return t["seguimiento"].select("idsgto", "cancelado", "pago",
                                   status_of("cancelado", "pago").alias("estado_registro"))


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values repeated in the operational tables, and whether the repeats
    are identical rows."""
    return checks.dq_duplicate_keys(SourceTables(spark, folder))


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values that no dimension row carries (null keys pass)."""
    return checks.dq_orphan_keys(warehouse_for(spark, folder))


def dq_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Required-value and length violations of the warehouse tables, per column
    and rule."""
    return checks.dq_required_fields(warehouse_for(spark, folder))


def dq_dropped_tracking_records(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking records the monthly fiscal load drops because their month start
    is not a calendar day."""
    wh = warehouse_for(spark, folder)
    return checks.dq_dropped_tracking_records(wh.t["seguimiento"], wh.dim_date)


def dq_dropped_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices the purchase fact drops, with the reason."""
    t = SourceTables(spark, folder)
    return checks.dq_dropped_purchases(t["compra"], t["puntoventa"])


def dq_shared_bank_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bank tax ids carried by several catalogued banks, which duplicate payments
    in the warehouse."""
    return checks.dq_shared_bank_tax_ids(
        SourceTables(spark, folder)["bancarizacion_entidades_financieras"])


def dq_unmatched_bank_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose typed bank tax id is missing or matches no bank, per text."""
    wh = warehouse_for(spark, folder)
    return checks.dq_unmatched_bank_payments(wh.t["bancarizacion_detalle"], wh.bank_matches)


def dq_supplier_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier tax ids written with several legal-name spellings."""
    t = SourceTables(spark, folder)
    return checks.dq_supplier_spelling_variants(t["compra"], t["compraestandar"])


def dq_companies_sharing_name(spark: SparkSession, folder: str) -> DataFrame:
    """Legal names shared by several companies, which gold merges."""
    return checks.dq_companies_sharing_name(SourceTables(spark, folder)["empresa"])


def dq_vat_credit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose VAT credit is off 13% of the net amount by over a cent."""
    return checks.dq_vat_credit_mismatch(SourceTables(spark, folder)["compra"])


def dq_unknown_points_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Point-of-sale ids used by purchases or sales but missing from the table."""
    t = SourceTables(spark, folder)
    return checks.dq_unknown_points_of_sale(t["compra"], t["ventaestandar"], t["puntoventa"])


def dq_repeated_supplier_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier invoice numbers booked under several invoice ids."""
    return checks.dq_repeated_supplier_invoices(SourceTables(spark, folder)["compra"])


def reconcile_facts_to_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts of each fact against its source: what the load dropped or
    multiplied."""
    wh = warehouse_for(spark, folder)
    return checks.reconcile_facts_to_sources(wh.t, wh)


def tracking_vs_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against recorded sales per company and month."""
    t = SourceTables(spark, folder)
    return checks.tracking_vs_sales_reconciliation(t["seguimiento"], t["ventaestandar"],
                                                      t["puntoventa"])


def tracking_vs_purchases_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against recorded purchases per company and month."""
    t = SourceTables(spark, folder)
    return checks.tracking_vs_purchases_reconciliation(t["seguimiento"], t["compra"],
                                                          t["puntoventa"])


# ------------------------------------------------------------- analyses

def purchases_rollup_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by company, supplier, year and month with subtotals."""
    return analysis.purchases_rollup_by_period(warehouse_for(spark, folder))


def cumulative_vat_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly VAT credit per company with its running total."""
    return analysis.cumulative_vat_credit(warehouse_for(spark, folder))


def sales_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, VAT debit and transaction tax per company and month."""
    return analysis.sales_by_company_month(warehouse_for(spark, folder))


def monthly_vat_position(spark: SparkSession, folder: str) -> DataFrame:
    """Net VAT position per company and month."""
    return analysis.monthly_vat_position(warehouse_for(spark, folder))


def _bank_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The bank-payment report without its generated key, for totals.

    Aggregations do not need the fact's numbering, so they skip it.
    """
    wh = warehouse_for(spark, folder)
    rows = wh.bank_payment_rows.withColumn("id_fact_bancarizacion", F.lit(None).cast("bigint"))
    return reports.report_bank_payments(rows, wh.dim_date, wh.dim_company, wh.dim_bank,
                                        view=None)


def bank_threshold_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Payments at or above the bank-reporting threshold."""
    return analysis.bank_threshold_compliance(_bank_report_rows(spark, folder))


def payments_by_bank_month(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts paid through each bank per year and month."""
    return analysis.payments_by_bank_month(_bank_report_rows(spark, folder))


def excluded_payments_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Share of excluded payments per bank."""
    return analysis.excluded_payments_by_bank(_bank_report_rows(spark, folder))


def top_suppliers_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Five suppliers with the most VAT credit per company."""
    return analysis.top_suppliers_by_company(warehouse_for(spark, folder))


def purchase_excise_exempt_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Excise, exempt and discount amounts per supplier."""
    return analysis.purchase_excise_exempt_by_supplier(warehouse_for(spark, folder))


def fiscal_ledger_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal ledger totals per company, year and month.

    Built from the facts without their generated keys, which totals ignore.
    """
    wh = warehouse_for(spark, folder)
    no_id = F.lit(None).cast("bigint")
    ledger = reports.report_fiscal_ledger(
        checks.fiscal_rows(wh).withColumn("id_fact_control", no_id),
        wh.purchase_rows.withColumn("id_fact_compra", no_id),
        wh.dim_date, wh.dim_company, wh.dim_staff, view=None)
    size = sum(wh.t[name].count() for name in ("seguimiento", "ventaestandar", "compra"))
    return analysis.fiscal_ledger_by_company_month(ledger, size)


def staff_filing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal records per person and status."""
    wh = warehouse_for(spark, folder)
    return analysis.staff_filing_load(checks.fiscal_rows(wh), wh.dim_staff)


def filing_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly filings per year, month and status."""
    return analysis.filing_status_summary(warehouse_for(spark, folder).fiscal_monthly)


def company_activity_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Number of client companies per resolved economic activity."""
    return analysis.company_activity_mix(warehouse_for(spark, folder).dim_company)


def approx_distinct_suppliers_by_company_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct suppliers per company and month."""
    return analysis.approx_distinct_suppliers_by_company_month(warehouse_for(spark, folder))


def approx_invoice_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of invoice totals per company."""
    return analysis.approx_invoice_amount_quantiles(warehouse_for(spark, folder))


def large_purchase_bank_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Large purchase invoices against large purchase payments made through banks."""
    wh = warehouse_for(spark, folder)
    return analysis.large_purchase_bank_coverage(wh, wh.t["bancarizacion_detalle"])


def tracking_filing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months missing from each company's monthly tracking records."""
    t = SourceTables(spark, folder)
    return analysis.tracking_filing_gaps(t["seguimiento"], [t["compra"].select("fechaProv"),
                                                            t["ventaestandar"].select("fechaCliente")])


def vat_credit_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and VAT credit per ledger account, year and month."""
    return analysis.vat_credit_by_account(warehouse_for(spark, folder))


def account_tree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase totals at every level of the chart of accounts."""
    t = SourceTables(spark, folder)
    return analysis.account_tree_totals(t["compra"], t["cuenta"])


def payroll_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll and paid people per area and month, from salary histories."""
    t = SourceTables(spark, folder)
    return analysis.payroll_by_month(t["persona"], t["af_personal"])


def fiscal_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, purchases and VAT per company and fiscal year, closed at its own year end."""
    t = SourceTables(spark, folder)
    return filings.fiscal_year_totals(t["ventaestandar"], t["compra"], t["puntoventa"], t["empresa"])


def monthly_vat_returns(spark: SparkSession, folder: str) -> DataFrame:
    """VAT due per company and month, with unused credit carried forward."""
    t = SourceTables(spark, folder)
    return filings.monthly_vat_returns(t["ventaestandar"], t["compra"], t["puntoventa"])


def monthly_purchase_books(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write each company's numbered monthly purchase book, and the invoices that fit
    none, under ``location``; returns the books."""
    t = SourceTables(spark, folder)
    location = location or scratch_path(spark, "purchase-books")
    filings.write_purchase_books(t["compra"], t["puntoventa"], f"{location}/books", f"{location}/set_aside")
    return read_table(spark, f"{location}/books")


def invoice_payment_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase invoices matched one to one with the bank payments that settled them."""
    t = SourceTables(spark, folder)
    return matching.invoice_payment_matches(t["compra"], t["puntoventa"], t["bancarizacion_detalle"])


def supplier_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each supplier tax id, grouped by the legal name they probably mean."""
    t = SourceTables(spark, folder)
    return matching.supplier_name_groups(t["compra"], t["compraestandar"])


def staff_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and payroll by area, contract type and role, without the
    placeholder person."""
    wh = warehouse_for(spark, folder)
    return analysis.staff_headcount(wh.dim_staff, wh.t["af_personal"])


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger accounts with the useful life and depreciation rate of their code."""
    return warehouse_for(spark, folder).dim_account


def fixed_asset_depreciation(spark: SparkSession, folder: str) -> DataFrame:
    """Value, accumulated depreciation and net cost of fixed assets by unit, account
    and state, as of the latest purchase invoice. An asset keeps its account code even
    if no depreciation rate or no account is on record for it."""
    t = SourceTables(spark, folder)
    as_of = t["compra"].agg(F.max("fechaProv")).first()[0]
    clean = lambda c: F.initcap(F.trim(c)).alias(c)
    assets = t["af_activos"].distinct().select(
        F.col("idactivo").alias("id_activo"), clean("unidad"), F.col("codigo").alias("id_cuenta"),
        clean("estado"), "costo", F.col("fechaadq").alias("fecha_alta"))
    rates = t["af_cuentas"].select(F.col("codigo").alias("id_cuenta"), F.col("codigo").alias("codigo_cuenta"),
                                   F.col("vidautil").alias("vida_util"), F.col("pdep").alias("porcentaje_depreciacion"))
    totals = analysis.fixed_asset_depreciation(assets, rates, as_of).drop("codigo_cuenta")
    names = t["cuenta"].groupBy(F.col("cod").alias("codigo_cuenta")).agg(F.min("nombre").alias("cuenta"))
    coded = totals.withColumnRenamed("id_cuenta", "codigo_cuenta").join(names, "codigo_cuenta", "left")
    return coded.select("unidad", "codigo_cuenta", "cuenta", *totals.columns[2:])


# ------------------------------------------------------------ streaming

def purchase_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Captured purchase messages (``compra_eventos``) as a batch table."""
    return SourceTables(spark, folder)["compra_eventos"]


def purchase_message_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured purchase messages replayed as a file stream, in arrival order."""
    reader = spark.readStream.schema(purchase_messages(spark, folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob path lets the file source take a single file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/compra_eventos*.parquet")


def decode_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase messages decoded permissively into nine typed invoice fields."""
    return S.decode_purchase_events(purchase_messages(spark, folder))


def purchase_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the captured messages: bad ones to a quarantine table, good ones
    to bronze; returns the quarantine table."""
    root = scratch_path(spark, "purchase-quarantine")
    for query in S.purchase_stream_with_quarantine(
            purchase_message_stream(spark, folder), f"{root}/bronze", f"{root}/quarantine",
            f"{root}/checkpoints", available_now=True):
        query.awaitTermination()
    return read_table(spark, f"{root}/quarantine")


def late_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived more than 30 days after their invoice date."""
    return S.late_purchase_events(purchase_messages(spark, folder))


def purchase_stream_to_bronze(spark: SparkSession, folder: str,
                              bronze: str | None = None) -> DataFrame:
    """Stream the captured messages into a bronze table and read it back."""
    bronze = bronze or scratch_path(spark, "bronze-kafka-compras")
    query = S.purchase_stream_to_bronze(purchase_message_stream(spark, folder), bronze,
                                        bronze + "-checkpoint", available_now=True)
    query.awaitTermination()
    return S.read_streamed_bronze(spark, bronze)


def purchase_stream_without_repeats(spark: SparkSession, folder: str,
                                    location: str | None = None) -> DataFrame:
    """Stream the captured messages into a bronze table with all of them, and into one
    that has a message sent again within ten minutes only once; returns the second."""
    location = location or scratch_path(spark, "purchase-messages-once")
    bronze = S.purchase_stream_to_bronze(purchase_message_stream(spark, folder), f"{location}/bronze",
                                         f"{location}/bronze-checkpoint", available_now=True)
    once = S.purchase_stream_without_repeats(purchase_message_stream(spark, folder), f"{location}/once",
                                             f"{location}/once-checkpoint", available_now=True)
    for query in (bronze, once):
        query.awaitTermination()
    return read_table(spark, f"{location}/once")


def read_streamed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """What the purchase stream committed, read as a batch."""
    return purchase_stream_to_bronze(spark, folder)


def purchase_events_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly message monitor, run as a stream over the captured messages."""
    out = scratch_path(spark, "purchase-events-by-hour")
    S.purchase_events_by_hour(purchase_message_stream(spark, folder), out,
                              out + "-checkpoint").awaitTermination()
    return read_table(spark, out)


def streamed_purchases_upsert(spark: SparkSession, folder: str,
                              location: str | None = None) -> DataFrame:
    """Silver purchases, stored and then kept up to date by a stream of the captured
    messages: the latest message for an invoice replaces it or adds it."""
    location = location or scratch_path(spark, "silver-purchases")
    purchases = silver_purchases(spark, folder).select(*EVENT_FIELDS)
    silver = KeyedTable(spark, f"{location}/compras", "idcompra", purchases.schema)
    silver.create(purchases)
    register = S.message_register(spark, f"{location}/mensajes")
    register.clear()
    S.purchase_stream_to_silver(purchase_message_stream(spark, folder), silver, register,
                                f"{location}/checkpoint", available_now=True).awaitTermination()
    return silver.read()


def incremental_warehouse_load(spark: SparkSession, folder: str,
                               location: str | None = None) -> DataFrame:
    """Load calendar, suppliers and purchase fact, then apply the captured messages to
    them: new days, new suppliers, new and corrected invoices. Returns each table's
    row counts."""
    tables = SourceTables(spark, folder)
    warehouse = PurchaseWarehouse(spark, location or scratch_path(spark, "purchase-warehouse"))
    warehouse.load(tables)
    return warehouse.apply(tables["compra_eventos"], tables["puntoventa"])


def publish_purchase_events(spark: SparkSession, folder: str,
                            topic_folder: str | None = None) -> DataFrame:
    """Publish every invoice as a keyless JSON message and return the values.

    Without a Kafka cluster the topic is a folder of UTF-8 text files, one
    message per line; :func:`publish_to_kafka` sends the same values to Kafka.
    """
    target = topic_folder or scratch_path(spark, "topic-compras")
    values = purchase_event_values(SourceTables(spark, folder)["compra"])
    values.write.mode("overwrite").text(target)
    return read_table(spark, target, "text")


def publish_to_kafka(values: DataFrame, servers: str, topic: str) -> None:
    """Send ``value`` strings to ``topic`` without keys (needs the Kafka package)."""
    (values.selectExpr("CAST(NULL AS BINARY) AS key", "CAST(value AS BINARY) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


# ------------------------------------------------------------- refresh

def warehouse_refresh(spark: SparkSession, folder: str, location: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Rebuild every warehouse table, dimensions before facts, into ``location``
    (a fresh scratch folder by default), check what was written and return
    each table's row count."""
    return run_warehouse_refresh(spark, SourceTables(spark, folder),
                                 location or scratch_path(spark, "warehouse"), fmt)
