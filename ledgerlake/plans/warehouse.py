"""Star-schema warehouse: six dimensions and three facts rebuilt from sources.

Dimensions are loaded before the facts that reference them. Generated keys are
numbered 1..n in natural-key order (see :mod:`ledgerlake.operators.keys`), so a
rerun on the same input gives identical tables.

Join strategy: the calendar (one row per observed day, bounded by the date
span) and the activity catalogue (a fixed list) are broadcast explicitly. Lookups
derived from the data (supplier spellings, bank matches, staff ids) are stored
first, so that Spark knows their size and broadcasts them only where they fit. Other
joins follow Spark's size estimates and adaptive execution, which splits
skewed partitions (one supplier holding a large share of invoices, for
example).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (bank_tax_id, calendar_month, date_key, date_key_from_parts,
                         english_month_name, fact_month, filing_status, full_name,
                         month_start, supplier_name_key, transaction_tax, zero_if_null)
from ..operators import (add_row_if_key_free, stored_lookup, insert_new_keys,
                         keep_first_by_key, materialize, spread_by_key, stack_branches,
                         with_sequence_ids)
from ..schemas import FISCAL, MONEY

# Activity shown for a company without a catalogued or free-text activity.
NO_ACTIVITY = "Sin Actividad Registrada"
# Placeholder person that unassigned records point to.
PLACEHOLDER_PERSON = {"id_personal": 1, "nombre_completo": "Sin Responsable Asignado",
                      "ci": "0", "cargo": "Sin Cargo", "AREA": "Sin Área",
                      "relacion_laboral": "Indefinido", "nacionalidad": "Boliviano(a)"}
# Defaults for staff attributes without an assignment.
STAFF_DEFAULTS = {"cargo": "Sin Cargo", "AREA": "Sin Área", "relacion_laboral": "Indefinido",
                  "nacionalidad": "Boliviano(a)"}
FISCAL_AMOUNTS = ["total_ventas", "total_compras", "monto_iva", "monto_it", "saldo_iva",
                  "saldo_iue", "monto_comision", "monto_total"]
FISCAL_COLUMNS = ["id_registro_oltp", "id_fecha", "id_empresa", "id_personal",
                  *FISCAL_AMOUNTS, "estado_registro"]


# ---------------------------------------------------------------- dimensions

def observed_days(compra: DataFrame, bank_payments: DataFrame, sales: DataFrame,
                  tracking: DataFrame) -> DataFrame:
    """Distinct non-null days seen in purchases, payments, sales and tracking.

    A tracking record contributes day 1 of its month under the calendar rule,
    when both its year and month text are present.
    """
    branches = [
        compra.select(F.col("fechaProv").alias("d")),
        bank_payments.select(F.to_date("fecha").alias("d")),
        sales.select(F.col("fechaCliente").alias("d")),
        tracking.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
        .select(month_start("ano", calendar_month("mes")).alias("d")),
    ]
    return reduce(DataFrame.unionByName, branches).where(F.col("d").isNotNull()).distinct()


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes of each day in column ``d``."""
    d = F.col("d")
    return days.select(date_key(d).alias("id_fecha"), d.alias("fecha"),
                       F.year(d).alias("anio"), F.month(d).alias("mes"),
                       english_month_name(d).alias("nombre_mes"),
                       F.quarter(d).alias("trimestre"), F.weekofyear(d).alias("semana_anio"))


def new_calendar_rows(days: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows of the distinct days in ``d`` whose key ``existing`` lacks.

    Repeats are dropped while a row holds nothing but its day: with the month's name,
    a text, Spark would sort all days of the sources instead of hashing them.
    """
    keyed = days.select(date_key("d").alias("id_fecha"), "d")
    return calendar_rows(insert_new_keys(keyed, existing, "id_fecha"))


def dim_date(compra: DataFrame, bank_payments: DataFrame, sales: DataFrame,
             tracking: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar dimension; with ``existing``, only days whose key is new."""
    return new_calendar_rows(observed_days(compra, bank_payments, sales, tracking), existing)


def company_activity(links: DataFrame, activities: DataFrame) -> DataFrame:
    """Smallest (binary order) catalogued activity name per company.

    Links to unknown activities or to a null name do not count. The activity
    catalogue is a fixed list, so it is broadcast.
    """
    names = activities.where(F.col("nombre").isNotNull()).select(
        F.col("idActividad").alias("idactividad"), "nombre")
    return (links.join(F.broadcast(names), "idactividad")
            .groupBy("idempresa").agg(F.min("nombre").alias("_activity")))


def dim_company(empresa: DataFrame, links: DataFrame, activities: DataFrame) -> DataFrame:
    """One row per company id with one resolved economic activity."""
    companies = keep_first_by_key(empresa.where(F.col("idempresa").isNotNull())
                                  .select("idempresa", "razonSocial", "nit", "direccionFiscal",
                                          "actividad", "mesCierre"), "idempresa")
    return (companies.join(company_activity(links, activities), "idempresa", "left")
            .select(F.col("idempresa").alias("id_empresa"),
                    F.col("razonSocial").alias("razon_social"), "nit",
                    F.col("direccionFiscal").alias("direccion_fiscal"),
                    F.coalesce("_activity", "actividad", F.lit(NO_ACTIVITY))
                    .alias("actividad_economica"),
                    F.col("mesCierre").alias("mes_cierre")))


def supplier_pairs(compra: DataFrame, compraestandar: DataFrame) -> DataFrame:
    """Distinct (tax id, name) pairs of both purchase registers, both non-null."""
    cols = ["nitProv", "razonSocialProv"]
    return (compra.select(*cols).unionByName(compraestandar.select(*cols))
            .where(F.col("nitProv").isNotNull() & F.col("razonSocialProv").isNotNull())
            .distinct())


def dim_supplier_from_pairs(pairs: DataFrame) -> DataFrame:
    """Suppliers: a tax id with the names equal to it ignoring case and accents.

    Grouping under the collation runs only on the distinct pairs, which are
    few compared with the invoices. The shown name is the smallest spelling in
    binary order; keys number suppliers by (tax id, name).
    """
    suppliers = (pairs.groupBy("nitProv", supplier_name_key("razonSocialProv").alias("_k"))
                 .agg(F.min("razonSocialProv").alias("razon_social"))
                 .select(F.col("nitProv").alias("nit_proveedor"), "razon_social"))
    return with_sequence_ids(suppliers, ["nit_proveedor", "razon_social"], "id_proveedor")


def supplier_key_map(pairs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every raw (tax id, name) pair with its supplier key.

    Facts join this map on the raw strings, so the large join is a plain
    equi-join and only the small pair list is compared under the collation.
    """
    dims = suppliers.select("id_proveedor", F.col("nit_proveedor").alias("nitProv"),
                            supplier_name_key("razon_social").alias("_k"))
    return (pairs.withColumn("_k", supplier_name_key("razonSocialProv"))
            .join(dims, ["nitProv", "_k"])
            .select("nitProv", "razonSocialProv", "id_proveedor"))


def dim_account(accounts: DataFrame, asset_accounts: DataFrame | None = None) -> DataFrame:
    """Ledger accounts with useful life and depreciation rate by code (0 if absent)."""
    base = accounts.select(F.col("idcuenta").alias("id_cuenta"),
                           F.col("cod").alias("codigo_cuenta"),
                           F.col("nombre").alias("descripcion"))
    if asset_accounts is None:
        return base.select("*", F.lit(0.0).cast("float").alias("vida_util"),
                           F.lit(0.0).cast("float").alias("porcentaje_depreciacion"))
    assets = asset_accounts.select(F.col("codigo").alias("codigo_cuenta"), "vidautil", "pdep")
    return (base.join(assets, "codigo_cuenta", "left")
            .select("id_cuenta", "codigo_cuenta", "descripcion",
                    F.coalesce(F.col("vidautil").cast("float"), F.lit(0.0).cast("float"))
                    .alias("vida_util"),
                    F.coalesce(F.col("pdep").cast("float"), F.lit(0.0).cast("float"))
                    .alias("porcentaje_depreciacion")))


def dim_bank(banks: DataFrame) -> DataFrame:
    """Renamed copy of the financial-entity catalogue."""
    return banks.select(F.col("identidad").alias("id_entidad"), "nombre", "sigla", "nit")


def dim_staff(persons: DataFrame, assignments: dict[str, DataFrame] | None = None,
              placeholder_id: int = 1) -> DataFrame:
    """One row per person, plus the unassigned placeholder when its id is free.

    ``assignments`` may hold the staff tables ``af_personal``, ``af_cargo``,
    ``af_area``, ``af_laboral`` and ``af_nacionalidades``; without them every
    person gets the default role, area, contract and nationality.
    """
    people = persons.select(F.col("idpersona").alias("id_personal"),
                            full_name("fullname", "paterno", "materno", "nombre")
                            .alias("nombre_completo"), "ci")
    if assignments:
        a = assignments
        people = (people
                  .join(a["af_personal"].select(F.col("idpersonal").alias("id_personal"),
                                                "cargo", "area", "relacionlab", "nacionalidad"),
                        "id_personal", "left")
                  .join(a["af_cargo"].select(F.col("idcargo").alias("cargo"),
                                             F.col("descripcion").alias("_cargo")), "cargo", "left")
                  .join(a["af_area"].select(F.col("idarea").alias("area"),
                                            F.col("descripcion").alias("_area")), "area", "left")
                  .join(a["af_laboral"].select(F.col("idlaboral").alias("relacionlab"),
                                               F.col("laboral").alias("_lab")),
                        "relacionlab", "left")
                  .join(a["af_nacionalidades"].select(F.col("idnac").alias("nacionalidad"),
                                                      F.col("pais").alias("_nac")),
                        "nacionalidad", "left"))
        attrs = {"cargo": "_cargo", "AREA": "_area", "relacion_laboral": "_lab",
                 "nacionalidad": "_nac"}
        people = people.select("id_personal", "nombre_completo", "ci", *[
            F.coalesce(F.col(src), F.lit(STAFF_DEFAULTS[name])).alias(name)
            for name, src in attrs.items()])
    else:
        people = people.select("*", *[F.lit(v).alias(k) for k, v in STAFF_DEFAULTS.items()])
    placeholder = {**PLACEHOLDER_PERSON, "id_personal": placeholder_id}
    return add_row_if_key_free(people, placeholder, "id_personal")


# --------------------------------------------------------------------- facts

def purchase_rows(compra: DataFrame, points_of_sale: DataFrame,
                  supplier_map: DataFrame | None) -> DataFrame:
    """Invoices with a known point of sale and supplier, without generated key.

    The supplier map (distinct spellings) is stored, so Spark broadcasts it where it
    fits and the invoices are not shuffled for this join. Every invoice with a tax id
    and a name has a supplier; without a map the same rows come with supplier key 0.
    """
    if supplier_map is None:
        suppliers = compra.dropna(subset=["nitProv", "razonSocialProv"]).withColumn("id_proveedor", F.lit(0).cast("bigint"))
    else:
        suppliers = compra.join(stored_lookup(supplier_map), ["nitProv", "razonSocialProv"])
    owners = points_of_sale.select("idPuntoVenta", F.col("idEmpresa").alias("id_empresa"))
    return (suppliers.join(owners, "idPuntoVenta")
            .select(F.col("idcompra").alias("id_compra_oltp"),
                    date_key("fechaProv").alias("id_fecha"), "id_empresa", "id_proveedor",
                    F.col("idcuenta").alias("id_cuenta"),
                    F.col("totalFact").alias("total_factura"),
                    F.col("totalIce").alias("total_ice"),
                    F.col("importexecto").alias("importe_exento"),
                    F.col("importeNeto").alias("importe_neto"),
                    F.col("creditoFiscal").alias("credito_fiscal"), "descuentos"))


def fact_purchases(rows: DataFrame) -> DataFrame:
    """Purchase fact: ``id_fact_compra`` numbers invoices by source id."""
    return with_sequence_ids(rows, ["id_compra_oltp"], "id_fact_compra")


def bank_tax_id_matches(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Each distinct typed bank tax id with every catalogued bank it matches.

    Columns: nit_entidad_financiera, id_entidad (null when none), payments.
    The typed ids are pre-aggregated, so only distinct texts meet the
    collation. Spark plans a join on collated keys as a sort-merge join (a
    broadcast hint does not apply to them); both of its sides are small here,
    the distinct typed texts and the fixed catalogue.
    """
    typed = (payments.where(F.col("nit_entidad_financiera").isNotNull())
             .groupBy("nit_entidad_financiera").agg(F.count(F.lit(1)).alias("payments")))
    catalogue = banks.where(F.col("nit").isNotNull()).select(
        F.col("identidad").alias("id_entidad"), bank_tax_id("nit").alias("_k"))
    return (typed.join(catalogue, bank_tax_id("nit_entidad_financiera") == F.col("_k"), "left")
            .select("nit_entidad_financiera", F.col("id_entidad").cast("bigint"),
                    F.col("payments").cast("bigint")))


def bank_payment_rows(payments: DataFrame, matches: DataFrame) -> DataFrame:
    """Payments with the matched bank; a shared tax id gives one row per bank.

    The match list has one row per distinct typed tax id and bank; it is stored,
    so payments are not shuffled for it where it fits into memory.
    """
    pairs = stored_lookup(matches.select("nit_entidad_financiera", "id_entidad"))
    return (payments.join(pairs, "nit_entidad_financiera", "left")
            .select(F.col("iddetalle").alias("id_detalle_oltp"),
                    date_key("fecha").alias("id_fecha"),
                    F.col("idempresa").alias("id_empresa"), "id_entidad",
                    F.coalesce(F.col("monto_percibido"), F.lit(0).cast(MONEY))
                    .cast(MONEY).alias("monto_percibido"),
                    "tipo_transaccion", "forma_pago",
                    F.col("excluido").cast("int").alias("es_excluido")))


def fact_bank_payments(rows: DataFrame) -> DataFrame:
    """Bank-payment fact numbered by (source id, bank), nulls first."""
    return with_sequence_ids(rows, ["id_detalle_oltp", "id_entidad"], "id_fact_bancarizacion")


def staff_ids(staff: DataFrame) -> DataFrame:
    """Distinct staff ids as ``_staff``, stored for joins."""
    return stored_lookup(staff.select(F.col("id_personal").alias("_staff")).distinct())


def staff_or_placeholder(staff: DataFrame, placeholder_id: int = 1):
    """Join helper: the person id when it is a staff id, else the placeholder.

    ``staff`` is the staff dimension, or the result of :func:`staff_ids`.
    """
    ids = staff if staff.columns == ["_staff"] else staff_ids(staff)
    return ids, F.coalesce(F.col("_staff"), F.lit(placeholder_id).cast("bigint"))


def fiscal_monthly(tracking: DataFrame, calendar: DataFrame, staff: DataFrame) -> DataFrame:
    """Monthly tracking records dated to day 1 of their month (fact rule).

    A record is kept only if that day is in the calendar, which drops null
    years, impossible months and digit months on days no source observed.
    The calendar is bounded by the date span and is broadcast.
    """
    keyed = tracking.withColumn("_k", date_key_from_parts("ano", fact_month("mes")))
    days = calendar.select(F.col("id_fecha").cast("bigint").alias("_k"))
    ids, person = staff_or_placeholder(staff)
    kept = (keyed.join(F.broadcast(days), "_k", "left_semi")
            .join(ids, F.col("idresponsable") == F.col("_staff"), "left"))
    amounts = {"total_ventas": "ventas", "total_compras": "compras", "monto_iva": "iva",
               "monto_it": "it", "saldo_iva": "saldoiva", "saldo_iue": "saldoiue",
               "monto_comision": "comision", "monto_total": "total"}
    return kept.select(
        F.col("idsgto").alias("id_registro_oltp"), F.col("_k").cast("int").alias("id_fecha"),
        F.coalesce(F.col("idempresa"), F.lit(1).cast("bigint")).alias("id_empresa"),
        person.alias("id_personal"),
        *[zero_if_null(src, "decimal(18,2)").cast(FISCAL).alias(dst)
          for dst, src in amounts.items()],
        filing_status("cancelado", "pago").alias("estado_registro"))


def sales_daily(sales: DataFrame, points_of_sale: DataFrame, staff: DataFrame) -> DataFrame:
    """Dated sales summed per (day, company, person), status 'aprobado'.

    The company is grouped before defaulting to 1, so an unknown point of sale
    and company 1 give two rows that both show company 1. Most sales are a group
    of their own, so each task takes a bounded number of them.
    """
    owners = points_of_sale.select("idPuntoVenta", F.col("idEmpresa").alias("_c"))
    ids, person = staff_or_placeholder(staff)
    amount = zero_if_null("importeTotal", "decimal(18,2)")
    rows = (sales.where(F.col("fechaCliente").isNotNull())
            .join(owners, "idPuntoVenta", "left")
            .join(ids, F.col("idresponsable") == F.col("_staff"), "left")
            .select("idventa", "fechaCliente", "_c", person.alias("_p"),
                    amount.alias("_amount"),
                    zero_if_null("debitofiscal", "decimal(18,2)").alias("_debit"),
                    transaction_tax(amount).alias("_it")))
    zero = F.lit(0).cast(FISCAL)
    return (spread_by_key(rows, sales.count(), "fechaCliente", "_c", "_p")
            .groupBy("fechaCliente", "_c", "_p")
            .agg(F.max("idventa").alias("id_registro_oltp"), F.sum("_amount").alias("_sales"),
                 F.sum("_debit").alias("_vat"), F.sum("_it").alias("_it"))
            .select("id_registro_oltp", date_key("fechaCliente").alias("id_fecha"),
                    F.coalesce(F.col("_c"), F.lit(1).cast("bigint")).alias("id_empresa"),
                    F.col("_p").alias("id_personal"),
                    F.col("_sales").cast(FISCAL).alias("total_ventas"),
                    zero.alias("total_compras"), F.col("_vat").cast(FISCAL).alias("monto_iva"),
                    F.col("_it").cast(FISCAL).alias("monto_it"), zero.alias("saldo_iva"),
                    zero.alias("saldo_iue"), zero.alias("monto_comision"),
                    F.col("_sales").cast(FISCAL).alias("monto_total"),
                    F.lit("aprobado").alias("estado_registro")))


def fact_fiscal(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Monthly rows then daily sales rows, numbered in that order by source id."""
    tagged = stack_branches([monthly.select(*FISCAL_COLUMNS).withColumn("_branch", F.lit(0)),
                             daily.select(*FISCAL_COLUMNS).withColumn("_branch", F.lit(1))])
    return with_sequence_ids(tagged, ["_branch", "id_registro_oltp"],
                             "id_fact_control").drop("_branch")


# ------------------------------------------------------------------ assembly

class Warehouse:
    """Lazily built warehouse tables over one set of operational tables.

    ``tables`` maps source names to DataFrames (for example a
    :class:`~ledgerlake.sources.SourceTables`). Each property is built once
    and reused by the tables and reports that depend on it.
    """

    def __init__(self, tables):
        self.t = tables

    @cached_property
    def dim_date(self) -> DataFrame:
        # Small and used by most facts and reports: the sources are scanned once.
        t = self.t
        return stored_lookup(dim_date(t["compra"], t["bancarizacion_detalle"],
                                      t["ventaestandar"], t["seguimiento"]), "calendar")

    @cached_property
    def dim_company(self) -> DataFrame:
        t = self.t
        return dim_company(t["empresa"], t["empresaactividad"], t["actividad"])

    @cached_property
    def supplier_pairs(self) -> DataFrame:
        # Small and used twice (dimension and key map): computed once.
        return materialize(supplier_pairs(self.t["compra"], self.t["compraestandar"]))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dim_supplier_from_pairs(self.supplier_pairs)

    @cached_property
    def supplier_map(self) -> DataFrame:
        return supplier_key_map(self.supplier_pairs, self.dim_supplier)

    @cached_property
    def dim_bank(self) -> DataFrame:
        return dim_bank(self.t["bancarizacion_entidades_financieras"])

    @cached_property
    def dim_account(self) -> DataFrame:
        return dim_account(self.t["cuenta"], self.t["af_cuentas"])

    @cached_property
    def dim_staff(self) -> DataFrame:
        return dim_staff(self.t["persona"])

    @cached_property
    def staff_ids(self) -> DataFrame:
        return staff_ids(self.dim_staff)

    @cached_property
    def purchase_rows(self) -> DataFrame:
        return purchase_rows(self.t["compra"], self.t["puntoventa"], self.supplier_map)

    @cached_property
    def unkeyed_purchase_rows(self) -> DataFrame:
        """Purchase rows for checks and totals that need no supplier keys."""
        return purchase_rows(self.t["compra"], self.t["puntoventa"], None)

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return fact_purchases(self.purchase_rows)

    @cached_property
    def bank_matches(self) -> DataFrame:
        return bank_tax_id_matches(self.t["bancarizacion_detalle"],
                                   self.t["bancarizacion_entidades_financieras"])

    @cached_property
    def bank_payment_rows(self) -> DataFrame:
        return bank_payment_rows(self.t["bancarizacion_detalle"], self.bank_matches)

    @cached_property
    def fact_bank_payments(self) -> DataFrame:
        return fact_bank_payments(self.bank_payment_rows)

    @cached_property
    def fiscal_monthly(self) -> DataFrame:
        return fiscal_monthly(self.t["seguimiento"], self.dim_date, self.staff_ids)

    @cached_property
    def sales_daily(self) -> DataFrame:
        return sales_daily(self.t["ventaestandar"], self.t["puntoventa"], self.staff_ids)

    @cached_property
    def fact_fiscal(self) -> DataFrame:
        return fact_fiscal(self.fiscal_monthly, self.sales_daily)
