"""Reference SQL (DuckDB dialect) for fiscal years and purchase books."""

_ACTIVITY = """SELECT idEmpresa, fechaCliente AS d, importeTotal AS v, debitofiscal AS dv, 0 AS c, 0 AS dc
  FROM (SELECT DISTINCT * FROM ventaestandar) JOIN puntoventa USING (idPuntoVenta)
  UNION ALL SELECT idEmpresa, fechaProv, 0, 0, totalFact, creditoFiscal
  FROM (SELECT DISTINCT * FROM compra) JOIN puntoventa USING (idPuntoVenta)"""

FISCAL_YEAR_TOTALS_SQL = f"""WITH names AS (
  SELECT unnest(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                 'octubre', 'noviembre', 'diciembre']) AS name, unnest(range(1, 13)) AS m
), closing AS (
  SELECT idempresa, max(CASE WHEN m IS NOT NULL THEN m
      WHEN regexp_full_match(trim(mesCierre), '0*([1-9]|1[0-2])') THEN CAST(trim(mesCierre) AS INTEGER) END) AS m
  FROM empresa LEFT JOIN names ON lower(trim(mesCierre)) = name GROUP BY 1
), rows AS (
  SELECT a.*, coalesce(m, 12) AS m, year(d) + CASE WHEN month(d) > coalesce(m, 12) THEN 1 ELSE 0 END AS y
  FROM ({_ACTIVITY}) a LEFT JOIN closing ON a.idEmpresa = closing.idempresa
  WHERE a.idEmpresa IS NOT NULL AND d IS NOT NULL
)
SELECT idEmpresa AS id_empresa, CAST(y AS INTEGER) AS gestion,
  CAST(make_date(y - 1, m, 1) + INTERVAL 1 MONTH AS DATE) AS fecha_inicio,
  last_day(make_date(y, m, 1)) AS fecha_fin,
  CAST(coalesce(sum(v), 0) AS DECIMAL(28, 2)) AS total_ventas,
  CAST(coalesce(sum(dv), 0) AS DECIMAL(28, 2)) AS debito_fiscal,
  CAST(coalesce(sum(c), 0) AS DECIMAL(28, 2)) AS total_compras,
  CAST(coalesce(sum(dc), 0) AS DECIMAL(28, 2)) AS credito_fiscal
FROM rows GROUP BY idEmpresa, y, m"""

MONTHLY_PURCHASE_BOOKS_SQL = """WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idcompra ORDER BY idPuntoVenta NULLS FIRST,
      nitProv NULLS FIRST, razonSocialProv NULLS FIRST, numfact NULLS FIRST, fechaProv NULLS FIRST,
      idcuenta NULLS FIRST, totalFact NULLS FIRST, totalIce NULLS FIRST, importexecto NULLS FIRST,
      importeNeto NULLS FIRST, creditoFiscal NULLS FIRST, descuentos NULLS FIRST) AS rn
    FROM compra WHERE idcompra IS NOT NULL) WHERE rn = 1
)
SELECT idEmpresa AS id_empresa, CAST(year(fechaProv) AS INTEGER) AS gestion,
  CAST(month(fechaProv) AS INTEGER) AS periodo,
  row_number() OVER (PARTITION BY idEmpresa, year(fechaProv), month(fechaProv)
                     ORDER BY fechaProv, idcompra) AS linea,
  idcompra, fechaProv AS fecha, nitProv AS nit_proveedor, razonSocialProv AS razon_social, numfact,
  coalesce(totalFact, 0) AS total_factura, coalesce(totalIce, 0) AS total_ice,
  coalesce(importexecto, 0) AS importe_exento, coalesce(descuentos, 0) AS descuentos,
  coalesce(importeNeto, 0) AS importe_neto, coalesce(creditoFiscal, 0) AS credito_fiscal
FROM first JOIN puntoventa USING (idPuntoVenta) WHERE idEmpresa IS NOT NULL AND fechaProv IS NOT NULL"""
