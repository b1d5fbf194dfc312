"""Reference SQL (DuckDB dialect) for the analyses with an exact answer."""

from .reports_sql import REPORT_CTES
from .warehouse_sql import fact_month_sql

_M = "DECIMAL(28,2)"
_F = "DECIMAL(28,5)"

_DATED = """dated AS (
  SELECT p.*, t.anio, t.mes FROM purchase_rows p JOIN dim_date t ON p.id_fecha = t.id_fecha
)"""


def _with(select: str, *extra: str) -> str:
    ctes = ",\n".join([REPORT_CTES, *extra])
    return f"WITH {ctes}\n{select}"


def _sums(cols: list[str], dtype: str = _M) -> str:
    return ", ".join(f"CAST(sum(coalesce({c}, 0)) AS {dtype}) AS {c}" for c in cols)


_ROLLUP_COLS = ["total_factura", "credito_fiscal", "importe_exento", "total_ice"]
_LEVELS = [(0, "id_empresa, id_proveedor, anio, mes", "id_empresa, id_proveedor, anio, mes"),
           (1, "id_empresa, id_proveedor, anio, CAST(NULL AS INTEGER)",
            "id_empresa, id_proveedor, anio"),
           (2, "id_empresa, id_proveedor, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)",
            "id_empresa, id_proveedor"),
           (3, "id_empresa, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)",
            "id_empresa"),
           (4, "CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), "
               "CAST(NULL AS INTEGER)", None)]

PURCHASES_ROLLUP_BY_PERIOD_SQL = _with("\nUNION ALL\n".join(
    f"SELECT {lvl} AS grouping_level, {cols}, {_sums(_ROLLUP_COLS)}, "
    f"CAST(count(*) AS BIGINT) AS invoices FROM dated" + (f" GROUP BY {grp}" if grp else "")
    for lvl, cols, grp in _LEVELS), _DATED)

CUMULATIVE_VAT_CREDIT_SQL = _with(f"""SELECT id_empresa, anio, mes, credito_mes,
  CAST(sum(credito_mes) OVER (PARTITION BY id_empresa ORDER BY anio, mes
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {_M}) AS credito_acumulado
FROM (SELECT id_empresa, anio, mes, CAST(sum(coalesce(credito_fiscal, 0)) AS {_M}) AS credito_mes
      FROM dated GROUP BY 1, 2, 3)""", _DATED)

SALES_BY_COMPANY_MONTH_SQL = _with(f"""SELECT id_empresa, CAST(id_fecha // 10000 AS INTEGER) AS anio,
  CAST((id_fecha // 100) % 100 AS INTEGER) AS mes, CAST(sum(total_ventas) AS {_F}) AS total_ventas,
  CAST(sum(monto_iva) AS {_F}) AS monto_iva, CAST(sum(monto_it) AS {_F}) AS monto_it,
  CAST(count(DISTINCT id_fecha) AS BIGINT) AS days
FROM sales_daily GROUP BY 1, 2, 3""")

MONTHLY_VAT_POSITION_SQL = _with(f"""SELECT id_empresa, anio, mes,
  CAST(sum(d) AS {_F}) AS iva_debito, CAST(sum(c) AS {_F}) AS iva_credito,
  CAST(sum(d) - sum(c) AS {_F}) AS iva_neto
FROM (SELECT id_empresa, CAST(id_fecha // 10000 AS INTEGER) AS anio,
             CAST((id_fecha // 100) % 100 AS INTEGER) AS mes, monto_iva AS d, 0 AS c
      FROM sales_daily
      UNION ALL
      SELECT id_empresa, CAST(id_fecha // 10000 AS INTEGER), CAST((id_fecha // 100) % 100 AS INTEGER),
             0, coalesce(credito_fiscal, 0)
      FROM purchase_rows WHERE id_fecha IS NOT NULL)
GROUP BY 1, 2, 3""")

BANK_THRESHOLD_COMPLIANCE_SQL = _with(f"""SELECT banco_entidad, tipo_transaccion, forma_pago, es_excluido,
  CAST(count(*) AS BIGINT) AS payments, CAST(sum(monto_percibido) AS {_M}) AS amount
FROM report_bank_payments WHERE monto_percibido >= 50000.00 GROUP BY 1, 2, 3, 4""")

PAYMENTS_BY_BANK_MONTH_SQL = _with(f"""SELECT banco_entidad, sigla_banco, anio,
  CAST(month(fecha) AS INTEGER) AS mes, CAST(count(*) AS BIGINT) AS payments,
  CAST(sum(monto_percibido) AS {_M}) AS amount,
  CAST(coalesce(sum(monto_percibido) FILTER (WHERE es_excluido = 1), 0) AS {_M}) AS excluded_amount
FROM report_bank_payments GROUP BY 1, 2, 3, 4""")

EXCLUDED_PAYMENTS_BY_BANK_SQL = _with("""SELECT banco_entidad, CAST(count(*) AS BIGINT) AS payments,
  CAST(count(*) FILTER (WHERE es_excluido = 1) AS BIGINT) AS excluded,
  CAST(count(*) FILTER (WHERE es_excluido = 1) AS DOUBLE) / count(*) AS excluded_share
FROM report_bank_payments GROUP BY 1""")

TOP_SUPPLIERS_BY_COMPANY_SQL = _with(f"""SELECT r.id_empresa, CAST(r.rank AS INTEGER) AS rank,
  r.id_proveedor, s.nit_proveedor, s.razon_social, r.credito_fiscal, r.invoices
FROM (SELECT *, row_number() OVER (PARTITION BY id_empresa ORDER BY credito_fiscal DESC,
             id_proveedor) AS rank
      FROM (SELECT id_empresa, id_proveedor,
                   CAST(sum(coalesce(credito_fiscal, 0)) AS {_M}) AS credito_fiscal,
                   CAST(count(*) AS BIGINT) AS invoices
            FROM purchase_rows GROUP BY 1, 2)) r
LEFT JOIN dim_supplier s ON r.id_proveedor = s.id_proveedor
WHERE r.rank <= 5""")

PURCHASE_EXCISE_EXEMPT_BY_SUPPLIER_SQL = _with(f"""SELECT p.id_proveedor, s.nit_proveedor, s.razon_social,
  {_sums(['total_ice', 'importe_exento', 'descuentos'])},
  CAST(count(*) AS BIGINT) AS invoices,
  CAST(count(*) FILTER (WHERE total_ice > 0) AS BIGINT) AS with_ice
FROM purchase_rows p LEFT JOIN dim_supplier s ON p.id_proveedor = s.id_proveedor
GROUP BY 1, 2, 3""")

FISCAL_LEDGER_BY_COMPANY_MONTH_SQL = _with(f"""SELECT empresa, anio, nombre_mes,
  CAST(count(*) AS BIGINT) AS rows,
  {_sums(['total_ventas', 'total_compras', 'monto_iva', 'monto_it', 'total_impuestos_apagar'], _F)}
FROM report_fiscal_ledger GROUP BY 1, 2, 3""")

STAFF_FILING_LOAD_SQL = _with(f"""SELECT f.id_personal, s.nombre_completo, f.estado_registro,
  CAST(count(*) AS BIGINT) AS records, CAST(sum(f.total_ventas) AS {_F}) AS total_ventas
FROM (SELECT * FROM fiscal_monthly UNION ALL SELECT * FROM sales_daily) f
LEFT JOIN dim_staff s ON f.id_personal = s.id_personal
GROUP BY 1, 2, 3""")

FILING_STATUS_SUMMARY_SQL = _with(f"""SELECT CAST(id_fecha // 10000 AS INTEGER) AS anio,
  CAST((id_fecha // 100) % 100 AS INTEGER) AS mes, estado_registro,
  CAST(count(*) AS BIGINT) AS filings, CAST(sum(monto_total) AS {_F}) AS monto_total
FROM fiscal_monthly GROUP BY 1, 2, 3""")

COMPANY_ACTIVITY_MIX_SQL = _with("""SELECT actividad_economica, CAST(count(*) AS BIGINT) AS companies
FROM dim_company GROUP BY 1""")

LARGE_PURCHASE_BANK_COVERAGE_SQL = _with(f"""SELECT id_empresa, CAST(anio AS INTEGER) AS anio,
  CAST(mes AS INTEGER) AS mes, CAST(sum(li) AS BIGINT) AS large_invoices,
  CAST(sum(la) AS {_M}) AS large_invoice_amount, CAST(sum(bp) AS BIGINT) AS banked_payments,
  CAST(sum(ba) AS {_M}) AS banked_amount,
  CAST(greatest(sum(la) - sum(ba), 0) AS {_M}) AS unbanked_amount
FROM (SELECT id_empresa, anio, mes, 1 AS li, total_factura AS la, 0 AS bp, 0 AS ba
      FROM dated WHERE total_factura >= 50000
      UNION ALL
      SELECT idempresa, year(fecha), month(fecha), 0, 0, 1, monto_percibido
      FROM bancarizacion_detalle
      WHERE upper(trim(tipo_transaccion)) = 'COMPRA' AND monto_percibido >= 50000
        AND fecha IS NOT NULL)
GROUP BY 1, 2, 3""", _DATED)

TRACKING_FILING_GAPS_SQL = f"""WITH seen AS (
  SELECT DISTINCT idempresa, CAST(ano AS BIGINT) * 12 + {fact_month_sql('mes')} - 1 AS ym
  FROM seguimiento
  WHERE idempresa IS NOT NULL AND ano IS NOT NULL AND {fact_month_sql('mes')} BETWEEN 1 AND 12
), months AS (
  SELECT year(fechaProv) * 12 + month(fechaProv) - 1 AS ym FROM compra WHERE fechaProv IS NOT NULL
  UNION SELECT year(fechaCliente) * 12 + month(fechaCliente) - 1 FROM ventaestandar
  WHERE fechaCliente IS NOT NULL
), expected AS (
  SELECT idempresa, ym FROM months, (SELECT idempresa, min(ym) AS lo, max(ym) AS hi FROM seen GROUP BY 1)
  WHERE ym BETWEEN lo AND hi
)
SELECT idempresa, CAST(floor(ym / 12) AS INTEGER) AS anio, CAST(ym % 12 + 1 AS INTEGER) AS mes
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.idempresa = e.idempresa AND s.ym = e.ym)"""

VAT_CREDIT_BY_ACCOUNT_SQL = _with(f"""SELECT id_cuenta, anio, mes, CAST(count(*) AS BIGINT) AS invoices,
  {_sums(['total_factura', 'credito_fiscal'])}
FROM dated GROUP BY 1, 2, 3""", _DATED)

ACCOUNT_TREE_TOTALS_SQL = """WITH RECURSIVE booked AS (
  SELECT cod, count(*) AS n, coalesce(sum(totalFact), 0) AS t, coalesce(sum(creditoFiscal), 0) AS c
  FROM (SELECT DISTINCT * FROM compra) LEFT JOIN cuenta USING (idcuenta) GROUP BY cod
), up AS (
  SELECT cod AS code, n, t, c FROM booked
  UNION ALL SELECT regexp_replace(code, '\\.[^.]*$', ''), n, t, c FROM up WHERE contains(code, '.')
)
SELECT code AS codigo,
  CASE WHEN contains(code, '.') THEN regexp_replace(code, '\\.[^.]*$', '') END AS codigo_padre,
  CAST(coalesce(len(code) - len(replace(code, '.', '')) + 1, 0) AS INTEGER) AS nivel,
  CAST(sum(n) AS BIGINT) AS facturas, CAST(sum(t) AS DECIMAL(28, 2)) AS total_factura,
  CAST(sum(c) AS DECIMAL(28, 2)) AS credito_fiscal FROM up GROUP BY code"""

PAYROLL_BY_MONTH_SQL = """WITH entries AS (
  SELECT idpersonal, coalesce(trim(area), 'Sin Área') AS area, unnest(sueldos) AS e
  FROM af_personal WHERE idpersonal IN (SELECT idpersona FROM persona)
), paid AS (
  SELECT idpersonal, area, e.desde AS d, e.sueldo AS s FROM entries WHERE e.desde IS NOT NULL AND e.sueldo IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS m
  FROM paid
), current AS (
  SELECT m, idpersonal, area, s, row_number() OVER (PARTITION BY m, idpersonal ORDER BY d DESC, s DESC) AS rn
  FROM months JOIN paid ON d <= last_day(m)
)
SELECT CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes, min(area) AS area,
  count(*) AS people, CAST(sum(s) AS DECIMAL(28, 2)) AS payroll FROM current WHERE rn = 1 GROUP BY m, lower(area)"""
