"""Analyses for the office's goals: purchases and VAT credit, bank-payment
compliance, filings per person and status, activity mix, and approximate
dashboard metrics for very large purchase volumes.

Aggregations are pre-aggregated at the finest grain before rollups and windows,
so the expensive operators only see one row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import spread_by_key
from ..schemas import SUM_FISCAL, SUM_MONEY
from .warehouse import STAFF_DEFAULTS, Warehouse

# Payments at or above this amount (BOB) must be made through a bank.
BANK_REPORTING_THRESHOLD = 50000


def _zsum(c: str, dtype=SUM_MONEY):
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(dtype)


def dated_purchases(wh: Warehouse) -> DataFrame:
    """Purchase fact rows whose date is a calendar day, with its year and month."""
    days = F.broadcast(wh.dim_date.select("id_fecha", "anio", "mes"))
    return wh.purchase_rows.join(days, "id_fecha")


def purchases_rollup_by_period(wh: Warehouse) -> DataFrame:
    """Purchases by company, supplier, year and month, with subtotals.

    grouping_level 0 is (company, supplier, year, month); 1 drops the month,
    2 the year, 3 the supplier and 4 is the grand total. The finest level is
    aggregated first, so the rollup expands one row per group, not per invoice.
    Most invoices are a group of their own, so each task takes a bounded number.
    """
    keys = ["id_empresa", "id_proveedor", "anio", "mes"]
    invoices = spread_by_key(dated_purchases(wh), wh.t["compra"].count(), "id_empresa", "id_proveedor")
    fine = invoices.groupBy(*keys).agg(
        _zsum("total_factura").alias("total_factura"),
        _zsum("credito_fiscal").alias("credito_fiscal"),
        _zsum("importe_exento").alias("importe_exento"), _zsum("total_ice").alias("total_ice"),
        F.count(F.lit(1)).alias("invoices"))
    level = (F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1)
             .when(F.grouping_id() == 3, 2).when(F.grouping_id() == 7, 3).otherwise(4))
    return (fine.rollup(*keys)
            .agg(level.alias("grouping_level"),
                 *[F.sum(c).cast(SUM_MONEY).alias(c)
                   for c in ["total_factura", "credito_fiscal", "importe_exento", "total_ice"]],
                 F.sum("invoices").cast("bigint").alias("invoices"))
            .select(F.col("grouping_level").cast("int"), "id_empresa", "id_proveedor",
                    F.col("anio").cast("int"), F.col("mes").cast("int"), "total_factura",
                    "credito_fiscal", "importe_exento", "total_ice", "invoices"))


def cumulative_vat_credit(wh: Warehouse) -> DataFrame:
    """Monthly VAT credit per company and its running total, never reset."""
    monthly = (dated_purchases(wh).groupBy("id_empresa", "anio", "mes")
               .agg(_zsum("credito_fiscal").alias("credito_mes")))
    running = Window.partitionBy("id_empresa").orderBy("anio", "mes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("id_empresa", "anio", "mes", "credito_mes",
                          F.sum("credito_mes").over(running).cast(SUM_MONEY)
                          .alias("credito_acumulado"))


def _year_month_of_key(key: str = "id_fecha"):
    return ((F.col(key) / 10000).cast("int").alias("anio"),
            ((F.col(key) / 100).cast("int") % 100).cast("int").alias("mes"))


def sales_by_company_month(wh: Warehouse) -> DataFrame:
    """Sales, VAT debit and transaction tax per company and month."""
    anio, mes = _year_month_of_key()
    per_day = (wh.sales_daily.groupBy("id_empresa", anio, mes, "id_fecha")
               .agg(F.sum("total_ventas").alias("v"), F.sum("monto_iva").alias("i"),
                    F.sum("monto_it").alias("t")))
    return (per_day.groupBy("id_empresa", "anio", "mes")
            .agg(F.sum("v").cast(SUM_FISCAL).alias("total_ventas"),
                 F.sum("i").cast(SUM_FISCAL).alias("monto_iva"),
                 F.sum("t").cast(SUM_FISCAL).alias("monto_it"),
                 F.count(F.lit(1)).alias("days")))


def monthly_vat_position(wh: Warehouse) -> DataFrame:
    """VAT debit on sales minus VAT credit on purchases, per company and month."""
    anio, mes = _year_month_of_key()
    zero = F.lit(0).cast(SUM_FISCAL)
    debit = (wh.sales_daily.groupBy("id_empresa", anio, mes)
             .agg(F.sum("monto_iva").cast(SUM_FISCAL).alias("d"))
             .select("id_empresa", "anio", "mes", "d", zero.alias("c")))
    credit = (wh.purchase_rows.where(F.col("id_fecha").isNotNull())
              .groupBy("id_empresa", anio, mes)
              .agg(_zsum("credito_fiscal", SUM_FISCAL).alias("c"))
              .select("id_empresa", "anio", "mes", zero.alias("d"), "c"))
    return (debit.unionByName(credit).groupBy("id_empresa", "anio", "mes")
            .agg(F.sum("d").cast(SUM_FISCAL).alias("iva_debito"),
                 F.sum("c").cast(SUM_FISCAL).alias("iva_credito"))
            .select("*", (F.col("iva_debito") - F.col("iva_credito")).cast(SUM_FISCAL)
                    .alias("iva_neto")))


def bank_threshold_compliance(report: DataFrame,
                              threshold: int = BANK_REPORTING_THRESHOLD) -> DataFrame:
    """Payments at or above the reporting threshold by bank, type, form and exclusion."""
    return (report.where(F.col("monto_percibido") >= F.lit(threshold).cast("decimal(18,2)"))
            .groupBy("banco_entidad", "tipo_transaccion", "forma_pago", "es_excluido")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("monto_percibido").cast(SUM_MONEY).alias("amount")))


def payments_by_bank_month(report: DataFrame) -> DataFrame:
    """Amounts through each bank per year and month, excluded amounts apart."""
    return (report.groupBy("banco_entidad", "sigla_banco", "anio",
                           F.month("fecha").alias("mes"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("monto_percibido").cast(SUM_MONEY).alias("amount"),
                 F.coalesce(F.sum(F.when(F.col("es_excluido") == 1, F.col("monto_percibido"))),
                            F.lit(0)).cast(SUM_MONEY).alias("excluded_amount")))


def excluded_payments_by_bank(report: DataFrame) -> DataFrame:
    """Share of payments flagged as excluded, per bank label."""
    return (report.groupBy("banco_entidad")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.coalesce(F.col("es_excluido") == 1, F.lit(False))).alias("excluded"))
            .select("*", (F.col("excluded") / F.col("payments")).cast("double")
                    .alias("excluded_share")))


def top_suppliers_by_company(wh: Warehouse, top: int = 5) -> DataFrame:
    """The ``top`` suppliers by VAT credit of each company (ties: smaller id).

    The ranking window sees one row per (company, supplier); Spark applies the
    rank limit on the map side before the shuffle.
    """
    sums = (wh.purchase_rows.groupBy("id_empresa", "id_proveedor")
            .agg(_zsum("credito_fiscal").alias("credito_fiscal"),
                 F.count(F.lit(1)).alias("invoices")))
    order = Window.partitionBy("id_empresa").orderBy(F.col("credito_fiscal").desc(),
                                                     F.col("id_proveedor").asc())
    ranked = sums.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)
    names = wh.dim_supplier.select("id_proveedor", "nit_proveedor", "razon_social")
    return (ranked.join(names, "id_proveedor", "left")
            .select("id_empresa", F.col("rank").cast("int"), "id_proveedor", "nit_proveedor",
                    "razon_social", "credito_fiscal", "invoices"))


def purchase_excise_exempt_by_supplier(wh: Warehouse) -> DataFrame:
    """Excise, exempt and discount amounts per supplier."""
    sums = (wh.purchase_rows.groupBy("id_proveedor")
            .agg(_zsum("total_ice").alias("total_ice"),
                 _zsum("importe_exento").alias("importe_exento"),
                 _zsum("descuentos").alias("descuentos"), F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.coalesce(F.col("total_ice") > 0, F.lit(False))).alias("with_ice")))
    names = wh.dim_supplier.select("id_proveedor", "nit_proveedor", "razon_social")
    return sums.join(names, "id_proveedor", "left").select(
        "id_proveedor", "nit_proveedor", "razon_social", "total_ice", "importe_exento",
        "descuentos", "invoices", "with_ice")


def fiscal_ledger_by_company_month(ledger: DataFrame, size: int) -> DataFrame:
    """Totals per company name, year and month name of a ledger of about ``size`` rows."""
    keys = ["empresa", "anio", "nombre_mes"]
    return (spread_by_key(ledger, size, *keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[_zsum(c, SUM_FISCAL).alias(c) for c in
                   ["total_ventas", "total_compras", "monto_iva", "monto_it",
                    "total_impuestos_apagar"]]))


def staff_filing_load(fiscal_rows: DataFrame, staff: DataFrame) -> DataFrame:
    """Fiscal-control records per responsible person and status."""
    counts = (fiscal_rows.groupBy("id_personal", "estado_registro")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum("total_ventas").cast(SUM_FISCAL).alias("total_ventas")))
    names = staff.select("id_personal", "nombre_completo")
    return counts.join(names, "id_personal", "left").select(
        "id_personal", "nombre_completo", "estado_registro", "records", "total_ventas")


def filing_status_summary(monthly: DataFrame) -> DataFrame:
    """Monthly filings per year, month and status, with the total tax declared."""
    anio, mes = _year_month_of_key()
    return (monthly.groupBy(anio, mes, "estado_registro")
            .agg(F.count(F.lit(1)).alias("filings"),
                 F.sum("monto_total").cast(SUM_FISCAL).alias("monto_total")))


def company_activity_mix(companies: DataFrame) -> DataFrame:
    """Number of companies per resolved economic activity."""
    return companies.groupBy("actividad_economica").agg(F.count(F.lit(1)).alias("companies"))


def approx_distinct_suppliers_by_company_month(wh: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct suppliers per company and month (HLL sketches).

    Sketches merge on the map side, so the shuffle carries one small sketch per
    group and task; small groups are counted exactly by the sketch's list mode.
    With ``lg_config_k`` 14 the relative standard error is about 0.8%, so a
    5% deviation is over six standard errors away.
    """
    return (dated_purchases(wh).groupBy("id_empresa", "anio", "mes")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_proveedor", lg_config_k))
                 .cast("double").alias("distinct_suppliers")))


def approx_invoice_amount_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of invoice totals per company.

    ``percentile_approx`` keeps a bounded quantile summary per group and task;
    its rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col("total_factura").cast("double"), [0.5, 0.9], accuracy)
    return (wh.purchase_rows.where(F.col("total_factura").isNotNull())
            .groupBy("id_empresa")
            .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
            .select("id_empresa", "invoices", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def staff_headcount(staff: DataFrame, posts: DataFrame, placeholder_id: int = 1) -> DataFrame:
    """Headcount and monthly payroll by area, contract type and role.

    ``posts`` holds (idpersonal, cargo, area, relacionlab, sueldos). A person
    earns the salary with the latest day, the higher one if two start on it; a
    person without a post gets the default labels and no salary. Labels that
    differ only in case are one group. The placeholder person is left out.
    """
    paid = F.filter("sueldos", lambda s: s["desde"].isNotNull() & s["sueldo"].isNotNull())
    people = (staff.where(F.col("id_personal") != placeholder_id).select("id_personal")
              .join(posts.withColumnRenamed("idpersonal", "id_personal"), "id_personal", "left")
              .withColumn("_pay", F.array_max(F.transform(paid, lambda s: F.struct(
                  s["desde"], s["sueldo"])))["sueldo"]))
    labels = {"AREA": "area", "relacion_laboral": "relacionlab", "cargo": "cargo"}
    labelled = people.select("_pay", *[F.coalesce(F.trim(c), F.lit(STAFF_DEFAULTS[name])).alias(name)
                                       for name, c in labels.items()])
    return (labelled.groupBy(*[F.lower(name).alias(f"_{name}") for name in labels])
            .agg(*[F.min(name).alias(name) for name in labels],
                 F.count(F.lit(1)).alias("headcount"), F.sum("_pay").cast(SUM_MONEY).alias("payroll"))
            .select(*labels, "headcount", "payroll"))


def large_purchase_bank_coverage(wh: Warehouse, bank_payments: DataFrame,
                                 threshold: int = BANK_REPORTING_THRESHOLD) -> DataFrame:
    """Large purchase invoices against the large purchase payments reported as
    made through banks, per company and month.

    Invoices at or above ``threshold`` must be paid through a bank. Invoices
    come from the purchase fact (dated by the calendar); payments are the
    reported bank payments of type 'COMPRA' (any case, outer blanks ignored)
    at or above the threshold. ``unbanked_amount`` is the part of the large
    invoices not covered by such payments in the same month (never negative).
    Both sides are aggregated before they meet, as a union and one grouping.
    """
    limit = F.lit(threshold).cast("decimal(18,2)")
    zero_m, zero_n = F.lit(0).cast(SUM_MONEY), F.lit(0).cast("bigint")
    invoices = (dated_purchases(wh).where(F.col("total_factura") >= limit)
                .groupBy("id_empresa", "anio", "mes")
                .agg(F.count(F.lit(1)).alias("large_invoices"),
                     F.sum("total_factura").cast(SUM_MONEY).alias("large_invoice_amount"))
                .select("id_empresa", "anio", "mes", "large_invoices", "large_invoice_amount",
                        zero_n.alias("banked_payments"), zero_m.alias("banked_amount")))
    payments = (bank_payments
                .where((F.upper(F.trim("tipo_transaccion")) == "COMPRA")
                       & (F.col("monto_percibido") >= limit) & F.col("fecha").isNotNull())
                .groupBy(F.col("idempresa").alias("id_empresa"),
                         F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
                .agg(F.count(F.lit(1)).alias("banked_payments"),
                     F.sum("monto_percibido").cast(SUM_MONEY).alias("banked_amount"))
                .select("id_empresa", "anio", "mes", zero_n.alias("large_invoices"),
                        zero_m.alias("large_invoice_amount"), "banked_payments",
                        "banked_amount"))
    both = invoices.unionByName(payments)
    out = both.groupBy("id_empresa", "anio", "mes").agg(
        F.sum("large_invoices").cast("bigint").alias("large_invoices"),
        F.sum("large_invoice_amount").cast(SUM_MONEY).alias("large_invoice_amount"),
        F.sum("banked_payments").cast("bigint").alias("banked_payments"),
        F.sum("banked_amount").cast(SUM_MONEY).alias("banked_amount"))
    gap = F.greatest(F.col("large_invoice_amount") - F.col("banked_amount"), F.lit(0))
    return out.select(F.col("id_empresa"), F.col("anio").cast("int"), F.col("mes").cast("int"),
                      "large_invoices", "large_invoice_amount", "banked_payments",
                      "banked_amount", gap.cast(SUM_MONEY).alias("unbanked_amount"))


def tracking_filing_gaps(tracking: DataFrame, activity: list[DataFrame]) -> DataFrame:
    """Months in which a company should have filed but has no tracking record.

    A record is expected for every month between a company's first and last one
    in which the office recorded any business: ``activity`` holds tables of one
    date column, sales and purchases. So a record with a mistyped year adds no
    months nobody worked in. Months are read with the fact rule; records without
    company, year or a month 1-12 are ignored.
    """
    from ..functions import fact_month
    m = fact_month("mes")
    seen = (tracking.where(F.col("idempresa").isNotNull() & F.col("ano").isNotNull()
                           & m.between(1, 12))
            .select("idempresa", (F.col("ano").cast("bigint") * 12 + m - 1).alias("_ym"))
            .distinct())
    day = lambda df: F.col(df.columns[0])
    months = reduce(DataFrame.union, [
        df.where(day(df).isNotNull()).select((F.year(day(df)).cast("bigint") * 12 + F.month(day(df)) - 1)
                                             .alias("_ym")).distinct() for df in activity]).distinct()
    spans = seen.groupBy("idempresa").agg(F.min("_ym").alias("_lo"), F.max("_ym").alias("_hi"))
    # Months are bounded by the calendar.
    expected = spans.join(F.broadcast(months), F.col("_ym").between(F.col("_lo"), F.col("_hi")))
    missing = expected.select("idempresa", "_ym").join(seen, ["idempresa", "_ym"], "left_anti")
    return missing.select("idempresa", F.floor(F.col("_ym") / 12).cast("int").alias("anio"),
                          (F.col("_ym") % 12 + 1).cast("int").alias("mes"))


def fixed_asset_depreciation(assets: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Straight-line depreciation of fixed assets, by unit, account and state.

    ``assets`` holds (id_activo, unidad, id_cuenta, estado, costo, fecha_alta);
    ``accounts`` is the account dimension (vida_util in years,
    porcentaje_depreciacion in percent per year). The yearly rate is the
    account's percentage when positive, else one over its useful life, else 0.
    Depreciation accrues from the acquisition date to ``as_of`` (a date or a
    date column) and never exceeds the cost. Each asset is one row; the
    account dimension is joined once per account (broadcast when small).
    """
    from ..operators import stored_lookup
    rate = (F.when(F.col("porcentaje_depreciacion") > 0, F.col("porcentaje_depreciacion") / 100)
            .when(F.col("vida_util") > 0, 1 / F.col("vida_util")).otherwise(F.lit(0.0)))
    accts = stored_lookup(accounts.select("id_cuenta", "codigo_cuenta",
                                               rate.cast("double").alias("_rate")))
    as_of_col = as_of if hasattr(as_of, "alias") else F.lit(as_of).cast("date")
    years = F.greatest(F.months_between(as_of_col, F.col("fecha_alta")) / 12, F.lit(0.0))
    cost = F.col("costo").cast("decimal(18,2)")
    accrued = F.least(cost.cast("double") * F.coalesce("_rate", F.lit(0.0)) * years,
                      cost.cast("double"))
    rows = (assets.join(accts, "id_cuenta", "left")
            .select("unidad", "id_cuenta", "codigo_cuenta", "estado", cost.alias("_cost"),
                    F.round(accrued, 2).cast("decimal(18,2)").alias("_dep")))
    return (rows.groupBy("unidad", "id_cuenta", "codigo_cuenta", "estado")
            .agg(F.count(F.lit(1)).alias("activos"),
                 F.sum("_cost").cast(SUM_MONEY).alias("valor_total"),
                 F.sum("_dep").cast(SUM_MONEY).alias("depreciacion_acumulada"))
            .select("*", (F.col("valor_total") - F.col("depreciacion_acumulada"))
                    .cast(SUM_MONEY).alias("costo_neto")))


def vat_credit_by_account(wh: Warehouse) -> DataFrame:
    """Purchases and VAT credit per ledger account, year and month.

    Over purchase fact rows dated by the calendar; a null account is its own
    group. Amounts are exact sums with null as 0.
    """
    return (dated_purchases(wh).groupBy("id_cuenta", "anio", "mes")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 _zsum("total_factura").alias("total_factura"),
                 _zsum("credito_fiscal").alias("credito_fiscal")))


def account_tree_totals(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Purchases at every level of the chart of accounts.

    Distinct invoices are booked on the code of their account and on every code above
    it (``1.2.04`` and its parents ``1.2`` and ``1``), whether or not the catalogue has
    those. Invoices without an account code are booked on the null code, level 0. They
    are summed per account before the codes are expanded.
    """
    booked = purchases.distinct().groupBy("idcuenta").agg(
        F.count(F.lit(1)).alias("facturas"), _zsum("totalFact").alias("total_factura"),
        _zsum("creditoFiscal").alias("credito_fiscal"))
    parts = F.split("cod", r"\.")
    upwards = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        F.array_join(F.slice(parts, 1, n), ".").alias("codigo"),
        F.when(n > 1, F.array_join(F.slice(parts, 1, n - 1), ".")).alias("codigo_padre"), n.alias("nivel")))
    top = F.array(F.struct(F.lit(None).cast("string").alias("codigo"),
                           F.lit(None).cast("string").alias("codigo_padre"), F.lit(0).alias("nivel")))
    levels = booked.join(accounts.select("idcuenta", "cod"), "idcuenta", "left").select(
        F.inline(F.when(F.col("cod").isNull(), top).otherwise(upwards)),
        "facturas", "total_factura", "credito_fiscal")
    return levels.groupBy("codigo", "codigo_padre", "nivel").agg(
        F.sum("facturas").alias("facturas"), F.sum("total_factura").cast(SUM_MONEY).alias("total_factura"),
        F.sum("credito_fiscal").cast(SUM_MONEY).alias("credito_fiscal"))


def payroll_by_month(persons: DataFrame, posts: DataFrame) -> DataFrame:
    """Monthly payroll and number of paid people per area, from salary histories.

    The salary of a month is the last one that starts in it or before (the higher one
    of two from the same day). Only the changes of each person are kept; per area they
    add up to what is paid in every month from the first change to the last.
    """
    salaries = (posts.join(persons.select(F.col("idpersona").alias("idpersonal")).distinct(), "idpersonal")
                .select("idpersonal", F.coalesce(F.trim("area"), F.lit(STAFF_DEFAULTS["AREA"])).alias("area"),
                        F.inline_outer("sueldos")))
    names = salaries.groupBy(F.lower("area").alias("_area")).agg(F.min("area").alias("area"))
    from_month = (salaries.where("desde is not null and sueldo is not null")
                  .groupBy("idpersonal", F.lower("area").alias("_area"), F.trunc("desde", "month").alias("month"))
                  .agg(F.max(F.struct("desde", "sueldo"))["sueldo"].alias("_pay")))
    before = F.lag("_pay").over(Window.partitionBy("idpersonal").orderBy("month"))
    changes = (from_month.withColumn("_before", before).groupBy("_area", "month")
               .agg(F.count_if(F.col("_before").isNull()).alias("_people"),
                    F.sum(F.col("_pay") - F.coalesce("_before", F.lit(0))).alias("_pay")))
    span = changes.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(*[F.lit(day).cast("date") for day in span], F.expr("interval 1 month"))
    so_far = Window.partitionBy("_area").orderBy("month")
    paid = (names.withColumn("month", F.explode(months)).join(changes, ["_area", "month"], "left")
            .select("area", "month", F.sum("_people").over(so_far).alias("people"),
                    F.sum("_pay").over(so_far).cast(SUM_MONEY).alias("payroll")))
    return paid.where("people > 0").select(F.year("month").alias("anio"), F.month("month").alias("mes"),
                                           "area", "people", "payroll")
