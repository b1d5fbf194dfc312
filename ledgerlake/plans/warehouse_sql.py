"""Reference SQL (DuckDB dialect) for the warehouse tables.

Each constant states, over views named like the operational tables, what the
matching job in :mod:`ledgerlake.plans.warehouse` returns. The test-suite runs
both and compares the results row for row. Fragments are shared so that the
facts and reports reuse one definition of each dimension.
"""

# Spanish month name (case and accents ignored) to number, else NULL.
_SPANISH_MONTH = """CASE lower(strip_accents({x}))
    WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4
    WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8
    WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11
    WHEN 'diciembre' THEN 12 END"""


def calendar_month_sql(x: str) -> str:
    """Calendar rule: month name, else 1."""
    return f"CAST(coalesce({_SPANISH_MONTH.format(x=x)}, 1) AS INTEGER)"


def fact_month_sql(x: str) -> str:
    """Fact rule: month name, else the integer of an all-digit text, else 1."""
    return (f"CAST(coalesce({_SPANISH_MONTH.format(x=x)}, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN coalesce(TRY_CAST({x} AS INTEGER), 2147483647) END, 1)"
            " AS INTEGER)")


def date_key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


DIM_DATE_CTE = f"""dim_date AS (
  SELECT {date_key_sql('d')} AS id_fecha, d AS fecha, CAST(year(d) AS INTEGER) AS anio,
         CAST(month(d) AS INTEGER) AS mes, monthname(d) AS nombre_mes,
         CAST(quarter(d) AS INTEGER) AS trimestre, CAST(weekofyear(d) AS INTEGER) AS semana_anio
  FROM (
    SELECT fechaProv AS d FROM compra WHERE fechaProv IS NOT NULL
    UNION SELECT CAST(fecha AS DATE) FROM bancarizacion_detalle WHERE fecha IS NOT NULL
    UNION SELECT fechaCliente FROM ventaestandar WHERE fechaCliente IS NOT NULL
    UNION SELECT make_date(ano, {calendar_month_sql('mes')}, 1) FROM seguimiento
          WHERE ano IS NOT NULL AND mes IS NOT NULL
  ) days
)"""

DIM_COMPANY_CTE = """dim_company AS (
  SELECT c.idempresa AS id_empresa, c.razonSocial AS razon_social, c.nit,
         c.direccionFiscal AS direccion_fiscal,
         coalesce(a.nombre, c.actividad, 'Sin Actividad Registrada') AS actividad_economica,
         c.mesCierre AS mes_cierre
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY idempresa ORDER BY razonSocial NULLS FIRST,
                 nit NULLS FIRST, direccionFiscal NULLS FIRST, actividad NULLS FIRST,
                 mesCierre NULLS FIRST) AS rn
          FROM empresa WHERE idempresa IS NOT NULL) WHERE rn = 1) c
  LEFT JOIN (SELECT ea.idempresa, min(ac.nombre) AS nombre
             FROM empresaactividad ea JOIN actividad ac ON ea.idactividad = ac.idActividad
             WHERE ac.nombre IS NOT NULL GROUP BY ea.idempresa) a
    ON c.idempresa = a.idempresa
)"""

SUPPLIER_CTES = """supplier_pairs AS (
  SELECT DISTINCT nitProv, razonSocialProv FROM (
    SELECT nitProv, razonSocialProv FROM compra
    UNION ALL SELECT nitProv, razonSocialProv FROM compraestandar)
  WHERE nitProv IS NOT NULL AND razonSocialProv IS NOT NULL
),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY nit_proveedor, razon_social) AS BIGINT) AS id_proveedor,
         nit_proveedor, razon_social
  FROM (SELECT nitProv AS nit_proveedor, min(razonSocialProv) AS razon_social
        FROM supplier_pairs GROUP BY nitProv, lower(strip_accents(razonSocialProv)))
),
supplier_map AS (
  SELECT p.nitProv, p.razonSocialProv, s.id_proveedor
  FROM supplier_pairs p JOIN dim_supplier s
    ON p.nitProv = s.nit_proveedor
   AND lower(strip_accents(p.razonSocialProv)) = lower(strip_accents(s.razon_social))
)"""

PURCHASE_ROWS_CTE = f"""purchase_rows AS (
  SELECT c.idcompra AS id_compra_oltp, {date_key_sql('c.fechaProv')} AS id_fecha,
         pv.idEmpresa AS id_empresa, m.id_proveedor, c.idcuenta AS id_cuenta,
         c.totalFact AS total_factura, c.totalIce AS total_ice, c.importexecto AS importe_exento,
         c.importeNeto AS importe_neto, c.creditoFiscal AS credito_fiscal, c.descuentos
  FROM compra c
  JOIN puntoventa pv ON c.idPuntoVenta = pv.idPuntoVenta
  JOIN supplier_map m ON c.nitProv = m.nitProv AND c.razonSocialProv = m.razonSocialProv
)"""

FACT_PURCHASES_CTE = """fact_purchases AS (
  SELECT CAST(row_number() OVER (ORDER BY id_compra_oltp NULLS FIRST, id_fecha NULLS FIRST,
           id_empresa NULLS FIRST, id_proveedor NULLS FIRST, id_cuenta NULLS FIRST,
           total_factura NULLS FIRST, total_ice NULLS FIRST, importe_exento NULLS FIRST,
           importe_neto NULLS FIRST, credito_fiscal NULLS FIRST, descuentos NULLS FIRST)
         AS BIGINT) AS id_fact_compra, *
  FROM purchase_rows
)"""

BANK_CTES = f"""bank_matches AS (
  SELECT t.nit_entidad_financiera, b.identidad AS id_entidad, t.payments
  FROM (SELECT nit_entidad_financiera, count(*) AS payments FROM bancarizacion_detalle
        WHERE nit_entidad_financiera IS NOT NULL GROUP BY 1) t
  LEFT JOIN bancarizacion_entidades_financieras b
    ON b.nit IS NOT NULL
   AND rtrim(lower(strip_accents(replace(replace(t.nit_entidad_financiera, 'ñ', '\x01'), 'Ñ', '\x01'))))
     = rtrim(lower(strip_accents(replace(replace(b.nit, 'ñ', '\x01'), 'Ñ', '\x01'))))
),
bank_payment_rows AS (
  SELECT d.iddetalle AS id_detalle_oltp, {date_key_sql('d.fecha')} AS id_fecha,
         d.idempresa AS id_empresa, m.id_entidad,
         CAST(coalesce(d.monto_percibido, 0) AS DECIMAL(18,2)) AS monto_percibido,
         d.tipo_transaccion, d.forma_pago, CAST(d.excluido AS INTEGER) AS es_excluido
  FROM bancarizacion_detalle d
  LEFT JOIN (SELECT nit_entidad_financiera, id_entidad FROM bank_matches) m
    ON d.nit_entidad_financiera = m.nit_entidad_financiera
),
fact_bank_payments AS (
  SELECT CAST(row_number() OVER (ORDER BY id_detalle_oltp NULLS FIRST, id_entidad NULLS FIRST,
           id_fecha NULLS FIRST, id_empresa NULLS FIRST, monto_percibido NULLS FIRST,
           tipo_transaccion NULLS FIRST, forma_pago NULLS FIRST, es_excluido NULLS FIRST)
         AS BIGINT) AS id_fact_bancarizacion, *
  FROM bank_payment_rows
)"""

DIM_BANK_CTE = """dim_bank AS (
  SELECT identidad AS id_entidad, nombre, sigla, nit FROM bancarizacion_entidades_financieras
)"""

DIM_STAFF_CTE = """dim_staff AS (
  SELECT idpersona AS id_personal,
         coalesce(fullname, paterno || ' ' || coalesce(materno, '') || ' ' || nombre)
           AS nombre_completo,
         ci, 'Sin Cargo' AS cargo, 'Sin Área' AS AREA, 'Indefinido' AS relacion_laboral,
         'Boliviano(a)' AS nacionalidad
  FROM persona
  UNION ALL
  SELECT 1, 'Sin Responsable Asignado', '0', 'Sin Cargo', 'Sin Área', 'Indefinido',
         'Boliviano(a)'
  WHERE NOT EXISTS (SELECT 1 FROM persona WHERE idpersona = 1)
)"""

_FISCAL_TYPES = "DECIMAL(18,5)"

FISCAL_MONTHLY_CTE = f"""fiscal_monthly AS (
  SELECT s.idsgto AS id_registro_oltp, CAST(s.k AS INTEGER) AS id_fecha,
         coalesce(s.idempresa, 1) AS id_empresa,
         CAST(coalesce(st.id_personal, 1) AS BIGINT) AS id_personal,
         CAST(coalesce(s.ventas, 0) AS {_FISCAL_TYPES}) AS total_ventas,
         CAST(coalesce(s.compras, 0) AS {_FISCAL_TYPES}) AS total_compras,
         CAST(coalesce(s.iva, 0) AS {_FISCAL_TYPES}) AS monto_iva,
         CAST(coalesce(s.it, 0) AS {_FISCAL_TYPES}) AS monto_it,
         CAST(coalesce(s.saldoiva, 0) AS {_FISCAL_TYPES}) AS saldo_iva,
         CAST(coalesce(s.saldoiue, 0) AS {_FISCAL_TYPES}) AS saldo_iue,
         CAST(coalesce(s.comision, 0) AS {_FISCAL_TYPES}) AS monto_comision,
         CAST(coalesce(s.total, 0) AS {_FISCAL_TYPES}) AS monto_total,
         CASE WHEN s.cancelado = 1 THEN 'aprobado' WHEN s.pago > 0 THEN 'enviado'
              ELSE 'borrador' END AS estado_registro
  FROM (SELECT *, CAST(ano AS BIGINT) * 10000 + {fact_month_sql('mes')} * 100 + 1 AS k
        FROM seguimiento) s
  LEFT JOIN (SELECT DISTINCT id_personal FROM dim_staff) st ON s.idresponsable = st.id_personal
  WHERE s.k IN (SELECT id_fecha FROM dim_date)
)"""

SALES_DAILY_CTE = f"""sales_daily AS (
  SELECT max(v.idventa) AS id_registro_oltp, {date_key_sql('v.fechaCliente')} AS id_fecha,
         coalesce(pv.idEmpresa, 1) AS id_empresa,
         CAST(coalesce(st.id_personal, 1) AS BIGINT) AS id_personal,
         CAST(sum(coalesce(v.importeTotal, 0)) AS {_FISCAL_TYPES}) AS total_ventas,
         CAST(0 AS {_FISCAL_TYPES}) AS total_compras,
         CAST(sum(coalesce(v.debitofiscal, 0)) AS {_FISCAL_TYPES}) AS monto_iva,
         CAST(sum(coalesce(v.importeTotal, 0) * 0.03) AS {_FISCAL_TYPES}) AS monto_it,
         CAST(0 AS {_FISCAL_TYPES}) AS saldo_iva, CAST(0 AS {_FISCAL_TYPES}) AS saldo_iue,
         CAST(0 AS {_FISCAL_TYPES}) AS monto_comision,
         CAST(sum(coalesce(v.importeTotal, 0)) AS {_FISCAL_TYPES}) AS monto_total,
         'aprobado' AS estado_registro
  FROM ventaestandar v
  LEFT JOIN puntoventa pv ON v.idPuntoVenta = pv.idPuntoVenta
  LEFT JOIN (SELECT DISTINCT id_personal FROM dim_staff) st ON v.idresponsable = st.id_personal
  WHERE v.fechaCliente IS NOT NULL
  GROUP BY v.fechaCliente, pv.idEmpresa, coalesce(st.id_personal, 1)
)"""

FACT_FISCAL_CTE = """fact_fiscal AS (
  SELECT CAST(row_number() OVER (ORDER BY branch, id_registro_oltp NULLS FIRST,
           id_fecha NULLS FIRST, id_empresa NULLS FIRST, id_personal NULLS FIRST,
           total_ventas NULLS FIRST, total_compras NULLS FIRST, monto_iva NULLS FIRST,
           monto_it NULLS FIRST, saldo_iva NULLS FIRST, saldo_iue NULLS FIRST,
           monto_comision NULLS FIRST, monto_total NULLS FIRST, estado_registro NULLS FIRST)
         AS BIGINT) AS id_fact_control,
         id_registro_oltp, id_fecha, id_empresa, id_personal, total_ventas, total_compras,
         monto_iva, monto_it, saldo_iva, saldo_iue, monto_comision, monto_total, estado_registro
  FROM (SELECT 0 AS branch, * FROM fiscal_monthly UNION ALL SELECT 1, * FROM sales_daily)
)"""

WAREHOUSE_CTES = ",\n".join([DIM_DATE_CTE, DIM_COMPANY_CTE, SUPPLIER_CTES, PURCHASE_ROWS_CTE,
                             FACT_PURCHASES_CTE, BANK_CTES, DIM_BANK_CTE, DIM_STAFF_CTE,
                             FISCAL_MONTHLY_CTE, SALES_DAILY_CTE, FACT_FISCAL_CTE])


def with_warehouse(select: str) -> str:
    """A statement over the warehouse tables, all defined as CTEs."""
    return f"WITH {WAREHOUSE_CTES}\n{select}"


DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")
DIM_COMPANY_SQL = with_warehouse("SELECT * FROM dim_company")
DIM_SUPPLIER_SQL = with_warehouse("SELECT * FROM dim_supplier")
DIM_ACCOUNT_SQL = """SELECT c.idcuenta AS id_cuenta, c.cod AS codigo_cuenta, c.nombre AS descripcion,
  CAST(coalesce(a.vidautil, 0) AS FLOAT) AS vida_util,
  CAST(coalesce(a.pdep, 0) AS FLOAT) AS porcentaje_depreciacion
FROM cuenta c LEFT JOIN af_cuentas a ON c.cod = a.codigo"""
DIM_BANK_SQL = with_warehouse("SELECT * FROM dim_bank")
DIM_STAFF_SQL = with_warehouse("SELECT * FROM dim_staff")
BANK_TAX_ID_MATCH_SQL = with_warehouse(
    "SELECT nit_entidad_financiera, CAST(id_entidad AS BIGINT) AS id_entidad, "
    "CAST(payments AS BIGINT) AS payments FROM bank_matches")
FACT_PURCHASES_SQL = with_warehouse("SELECT * FROM fact_purchases")
FACT_BANK_PAYMENTS_SQL = with_warehouse("SELECT * FROM fact_bank_payments")
FISCAL_MONTHLY_SQL = with_warehouse("SELECT * FROM fiscal_monthly")
SALES_DAILY_SQL = with_warehouse("SELECT * FROM sales_daily")
FACT_FISCAL_SQL = with_warehouse("SELECT * FROM fact_fiscal")
