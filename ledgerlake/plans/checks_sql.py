"""Reference SQL (DuckDB dialect) for the data-quality checks and reconciliations."""

from .warehouse_sql import WAREHOUSE_CTES, calendar_month_sql, fact_month_sql

_KEYS = [("compra", "idcompra"), ("ventaestandar", "idventa"),
         ("bancarizacion_detalle", "iddetalle"), ("seguimiento", "idsgto"),
         ("empresa", "idempresa"), ("persona", "idpersona"), ("puntoventa", "idPuntoVenta"),
         ("actividad", "idActividad"), ("bancarizacion_entidades_financieras", "identidad")]

DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, "
    f"CAST(sum(n) AS BIGINT) AS occurrences, count(*) = 1 AS identical "
    f"FROM (SELECT *, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) "
    f"GROUP BY {k} HAVING sum(n) > 1" for t, k in _KEYS)

_FISCAL_ROWS = "(SELECT * FROM fiscal_monthly UNION ALL SELECT * FROM sales_daily)"
_ORPHANS = [("fact_compras", "purchase_rows", "id_fecha", "dim_date", "id_fecha"),
            ("fact_compras", "purchase_rows", "id_empresa", "dim_company", "id_empresa"),
            ("fact_compras", "purchase_rows", "id_proveedor", "dim_supplier", "id_proveedor"),
            ("fact_bancarizacion", "bank_payment_rows", "id_fecha", "dim_date", "id_fecha"),
            ("fact_bancarizacion", "bank_payment_rows", "id_empresa", "dim_company", "id_empresa"),
            ("fact_bancarizacion", "bank_payment_rows", "id_entidad", "dim_bank", "id_entidad"),
            ("fact_control_fiscal_ventas", _FISCAL_ROWS, "id_fecha", "dim_date", "id_fecha"),
            ("fact_control_fiscal_ventas", _FISCAL_ROWS, "id_empresa", "dim_company",
             "id_empresa"),
            ("fact_control_fiscal_ventas", _FISCAL_ROWS, "id_personal", "dim_staff",
             "id_personal")]

DQ_ORPHAN_KEYS_SQL = f"WITH {WAREHOUSE_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{fact}' AS fact_name, '{key}' AS key_column, CAST({key} AS BIGINT) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {rows} f WHERE {key} IS NOT NULL "
    f"AND {key} NOT IN (SELECT {dkey} FROM {dim} WHERE {dkey} IS NOT NULL) GROUP BY {key}"
    for fact, rows, key, dim, dkey in _ORPHANS)

_NOT_NULL = {
    "d_empresa": ("dim_company", ["razon_social", "nit"]),
    "d_proveedor": ("dim_supplier", ["nit_proveedor", "razon_social"]),
    "d_entidad_financiera": ("dim_bank", ["nombre"]),
    "d_personal": ("dim_staff", ["nombre_completo"]),
    "fact_compras": ("purchase_rows", ["id_compra_oltp", "id_fecha", "id_empresa",
                                       "id_proveedor", "total_factura", "importe_neto",
                                       "credito_fiscal"]),
    "fact_bancarizacion": ("bank_payment_rows", ["id_detalle_oltp", "id_fecha", "id_empresa"]),
    "fact_control_fiscal_ventas": (_FISCAL_ROWS, ["id_registro_oltp", "id_fecha", "id_empresa"]),
}
_MAX_LENGTH = {
    "d_empresa": ("dim_company", {"razon_social": 200, "direccion_fiscal": 150,
                                  "actividad_economica": 255, "mes_cierre": 45}),
    "d_proveedor": ("dim_supplier", {"razon_social": 200}),
    "d_entidad_financiera": ("dim_bank", {"nombre": 200, "sigla": 20, "nit": 20}),
    "d_personal": ("dim_staff", {"nombre_completo": 200, "ci": 45}),
    "fact_bancarizacion": ("bank_payment_rows", {"tipo_transaccion": 10, "forma_pago": 10}),
}

DQ_REQUIRED_FIELDS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {src}"
     for t, (src, cols) in _NOT_NULL.items() for c in cols]
    + [f"SELECT '{t}', '{c}', 'max_length', "
       f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM {src}"
       for t, (src, cols) in _MAX_LENGTH.items() for c, n in cols.items()]) + "\n) WHERE violations > 0"

DQ_DROPPED_TRACKING_RECORDS_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT idsgto, ano, mes, fact_month, TRY_CAST(k AS INTEGER) AS id_fecha
FROM (SELECT idsgto, ano, mes, {fact_month_sql('mes')} AS fact_month,
             CAST(ano AS BIGINT) * 10000 + {fact_month_sql('mes')} * 100 + 1 AS k
      FROM seguimiento) s
WHERE k IS NULL OR k NOT IN (SELECT id_fecha FROM dim_date)"""

DQ_DROPPED_PURCHASES_SQL = """SELECT idcompra, idPuntoVenta, nitProv, razonSocialProv, totalFact,
  CASE WHEN idPuntoVenta IS NULL OR idPuntoVenta NOT IN (SELECT idPuntoVenta FROM puntoventa)
       THEN 'unknown point of sale' ELSE 'no supplier' END AS reason
FROM compra
WHERE idPuntoVenta IS NULL OR idPuntoVenta NOT IN (SELECT idPuntoVenta FROM puntoventa)
   OR nitProv IS NULL OR razonSocialProv IS NULL"""

_BANK_KEY = ("rtrim(lower(strip_accents(replace(replace({x}, 'ñ', '\x01'), 'Ñ', '\x01'))))")

DQ_SHARED_BANK_TAX_IDS_SQL = f"""SELECT min(nit) AS nit, CAST(count(*) AS BIGINT) AS bank_count,
       list(CAST(identidad AS BIGINT) ORDER BY identidad) AS bank_ids
FROM bancarizacion_entidades_financieras WHERE nit IS NOT NULL
GROUP BY {_BANK_KEY.format(x='nit')} HAVING count(*) > 1"""

DQ_UNMATCHED_BANK_PAYMENTS_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT nit_entidad_financiera, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(coalesce(monto_percibido, 0)) AS DECIMAL(28,2)) AS amount
FROM bancarizacion_detalle d
WHERE nit_entidad_financiera IS NULL OR nit_entidad_financiera NOT IN (
  SELECT nit_entidad_financiera FROM bank_matches WHERE id_entidad IS NOT NULL)
GROUP BY nit_entidad_financiera"""

DQ_SUPPLIER_SPELLING_VARIANTS_SQL = """SELECT nitProv, CAST(count(DISTINCT razonSocialProv) AS BIGINT) AS spellings,
       CAST(count(DISTINCT lower(strip_accents(razonSocialProv))) AS BIGINT) AS folded_names,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT nitProv, razonSocialProv FROM compra
      UNION ALL SELECT nitProv, razonSocialProv FROM compraestandar)
WHERE nitProv IS NOT NULL AND razonSocialProv IS NOT NULL
GROUP BY nitProv HAVING count(DISTINCT razonSocialProv) > 1"""

DQ_COMPANIES_SHARING_NAME_SQL = """SELECT razonSocial, CAST(count(DISTINCT idempresa) AS BIGINT) AS companies,
       min(idempresa) AS first_id, max(idempresa) AS last_id
FROM empresa WHERE razonSocial IS NOT NULL AND idempresa IS NOT NULL
GROUP BY razonSocial HAVING count(DISTINCT idempresa) > 1"""

DQ_VAT_CREDIT_MISMATCH_SQL = """SELECT idcompra, importeNeto, creditoFiscal, expected,
       CAST(creditoFiscal - expected AS DECIMAL(18,2)) AS difference
FROM (SELECT idcompra, importeNeto, creditoFiscal,
             CAST(round(importeNeto * 0.13, 2) AS DECIMAL(18,2)) AS expected
      FROM compra WHERE importeNeto IS NOT NULL AND creditoFiscal IS NOT NULL)
WHERE abs(creditoFiscal - expected) > 0.01"""

DQ_UNKNOWN_POINTS_OF_SALE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, idPuntoVenta, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE idPuntoVenta IS NOT NULL AND idPuntoVenta NOT IN (SELECT idPuntoVenta FROM puntoventa) "
    f"GROUP BY idPuntoVenta" for t in ("compra", "ventaestandar"))

RECONCILE_FACTS_TO_SOURCES_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT 'fact_compras' AS fact_name, (SELECT CAST(count(*) AS BIGINT) FROM compra) AS source_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM purchase_rows) AS loaded_rows,
       (SELECT CAST(coalesce(sum(totalFact), 0) AS DECIMAL(28,2)) FROM compra) AS source_amount,
       (SELECT CAST(coalesce(sum(total_factura), 0) AS DECIMAL(28,2)) FROM purchase_rows)
         AS loaded_amount
UNION ALL
SELECT 'fact_bancarizacion', (SELECT count(*) FROM bancarizacion_detalle),
       (SELECT count(*) FROM bank_payment_rows),
       (SELECT CAST(coalesce(sum(monto_percibido), 0) AS DECIMAL(28,2)) FROM bancarizacion_detalle),
       (SELECT CAST(coalesce(sum(monto_percibido), 0) AS DECIMAL(28,2)) FROM bank_payment_rows)
UNION ALL
SELECT 'fiscal_monthly', (SELECT count(*) FROM seguimiento), (SELECT count(*) FROM fiscal_monthly),
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM seguimiento),
       (SELECT CAST(coalesce(sum(monto_total), 0) AS DECIMAL(28,2)) FROM fiscal_monthly)"""


def _declared_vs_recorded(declared_col: str, records: str, date_col: str, amount_col: str,
                          names: tuple[str, str]) -> str:
    d, r = names
    m = fact_month_sql("mes")
    return f"""WITH declared AS (
  SELECT idempresa, ano AS anio, {m} AS mes, sum(coalesce({declared_col}, 0)) AS v
  FROM (SELECT DISTINCT * FROM seguimiento)
  WHERE idempresa IS NOT NULL AND ano IS NOT NULL AND {m} BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
), recorded AS (
  SELECT pv.idEmpresa AS idempresa, CAST(year(x.{date_col}) AS INTEGER) AS anio,
         CAST(month(x.{date_col}) AS INTEGER) AS mes, sum(coalesce(x.{amount_col}, 0)) AS v
  FROM (SELECT DISTINCT * FROM {records}) x
  JOIN puntoventa pv ON x.idPuntoVenta = pv.idPuntoVenta
  WHERE x.{date_col} IS NOT NULL AND pv.idEmpresa IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT coalesce(d.idempresa, r.idempresa) AS idempresa,
       CAST(coalesce(d.anio, r.anio) AS INTEGER) AS anio,
       CAST(coalesce(d.mes, r.mes) AS INTEGER) AS mes,
       CAST(coalesce(d.v, 0) AS DECIMAL(28,2)) AS {d},
       CAST(coalesce(r.v, 0) AS DECIMAL(28,2)) AS {r},
       CAST(coalesce(d.v, 0) - coalesce(r.v, 0) AS DECIMAL(28,2)) AS difference
FROM declared d FULL OUTER JOIN recorded r
  ON d.idempresa = r.idempresa AND d.anio = r.anio AND d.mes = r.mes"""


TRACKING_VS_SALES_RECONCILIATION_SQL = _declared_vs_recorded(
    "ventas", "ventaestandar", "fechaCliente", "importeTotal", ("declared_sales", "recorded_sales"))
TRACKING_VS_PURCHASES_RECONCILIATION_SQL = _declared_vs_recorded(
    "compras", "compra", "fechaProv", "totalFact", ("declared_purchases", "recorded_purchases"))

TRACKING_MONTH_PARSE_SQL = f"""SELECT mes, CAST(count(*) AS BIGINT) AS rows,
  {calendar_month_sql('mes')} AS calendar_month, {fact_month_sql('mes')} AS fact_month,
  coalesce(mes IN ('Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto',
                   'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'), false) AS canonical
FROM seguimiento GROUP BY mes"""

FILING_STATUS_SQL = """SELECT idsgto, cancelado, pago,
  CASE WHEN cancelado = 1 THEN 'aprobado' WHEN pago > 0 THEN 'enviado' ELSE 'borrador' END
    AS estado_registro
FROM seguimiento"""

DQ_REPEATED_SUPPLIER_INVOICES_SQL = """SELECT nitProv, numfact,
  CAST(count(DISTINCT idcompra) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(coalesce(totalFact, 0)) AS DECIMAL(28,2)) AS total_factura,
  CAST(sum(coalesce(creditoFiscal, 0)) AS DECIMAL(28,2)) AS credito_fiscal
FROM compra WHERE nitProv IS NOT NULL AND numfact IS NOT NULL
GROUP BY nitProv, numfact HAVING count(DISTINCT idcompra) > 1"""
