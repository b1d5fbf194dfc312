"""Reference SQL (DuckDB dialect) for the lakehouse layers."""

from .warehouse_sql import WAREHOUSE_CTES

# Source columns in table order, for the deterministic winner of each key.
COLUMNS = {
    "compra": ["idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "numfact", "fechaProv",
               "idcuenta", "totalFact", "totalIce", "importexecto", "importeNeto",
               "creditoFiscal", "descuentos"],
    "bancarizacion_detalle": ["iddetalle", "fecha", "idempresa", "nit_entidad_financiera",
                              "tipo_transaccion", "forma_pago", "excluido", "monto_percibido"],
    "seguimiento": ["idsgto", "idempresa", "idresponsable", "ano", "mes", "cancelado", "ventas",
                    "compras", "iva", "it", "saldoiva", "saldoiue", "comision", "total", "pago"],
    "empresa": ["idempresa", "razonSocial", "nit", "direccionFiscal", "actividad", "mesCierre"],
}


def first_by_key(table: str, converted: dict[str, str]) -> str:
    """One row per key (first column): the smallest by the other columns."""
    cols = COLUMNS[table]
    key, rest = cols[0], cols[1:]
    order = ", ".join(f"{c} NULLS FIRST" for c in rest)
    select = ", ".join(converted.get(c, c) for c in cols)
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1")


def _double0(c: str) -> str:
    return f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}"


SILVER_CTES = f"""silver_compras AS (
  {first_by_key('compra', {c: _double0(c) for c in ['totalFact', 'importeNeto', 'creditoFiscal']})}
),
silver_bancarizacion AS (
  {first_by_key('bancarizacion_detalle', {'monto_percibido': _double0('monto_percibido'),
                                          'excluido': 'CAST(coalesce(excluido, 0) AS INTEGER) AS excluido'})}
),
silver_control_registros AS (
  {first_by_key('seguimiento', {c: _double0(c) for c in ['ventas', 'compras', 'iva', 'it', 'total']})}
),
silver_empresa AS (
  {first_by_key('empresa', {})}
)"""


def _xsum(c: str, alias: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE) AS {alias}"


GOLD_CTES = f"""gold_compras_por_proveedor AS (
  SELECT nitProv, razonSocialProv, {_xsum('totalFact', 'total_compras_facturadas')},
         {_xsum('importeNeto', 'total_importe_neto')},
         {_xsum('creditoFiscal', 'total_credito_fiscal')}, count(idcompra) AS cantidad_facturas
  FROM silver_compras GROUP BY nitProv, razonSocialProv
),
gold_bancarizacion_por_banco AS (
  SELECT nit_entidad_financiera, {_xsum('monto_percibido', 'total_monto_bancarizado')},
         count(iddetalle) AS total_operaciones
  FROM silver_bancarizacion GROUP BY nit_entidad_financiera
),
gold_control_por_empresa AS (
  SELECT e.razonSocial AS empresa, s.ano, s.mes, {_xsum('s.ventas', 'total_ventas')},
         {_xsum('s.compras', 'total_compras')}, {_xsum('s.iva', 'total_iva')},
         {_xsum('s.it', 'total_it')}, {_xsum('s.total', 'monto_total_impuestos')}
  FROM silver_control_registros s LEFT JOIN silver_empresa e ON s.idempresa = e.idempresa
  GROUP BY e.razonSocial, s.ano, s.mes
)"""

LAKE_CTES = SILVER_CTES + ",\n" + GOLD_CTES

SILVER_PURCHASES_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM silver_compras"
SILVER_BANK_PAYMENTS_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM silver_bancarizacion"
SILVER_TRACKING_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM silver_control_registros"
SILVER_COMPANIES_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM silver_empresa"
GOLD_PURCHASES_BY_SUPPLIER_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM gold_compras_por_proveedor"
GOLD_PAYMENTS_BY_BANK_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM gold_bancarizacion_por_banco"
GOLD_FISCAL_BY_COMPANY_MONTH_SQL = f"WITH {LAKE_CTES}\nSELECT * FROM gold_control_por_empresa"

_LAYER_COUNTS = [("bronze", "compra", "compra"),
                 ("bronze", "bancarizacion_detalle", "bancarizacion_detalle"),
                 ("bronze", "seguimiento", "seguimiento"), ("bronze", "empresa", "empresa"),
                 ("bronze", "persona", "persona"),
                 ("silver", "compras", "silver_compras"),
                 ("silver", "bancarizacion", "silver_bancarizacion"),
                 ("silver", "control_registros", "silver_control_registros"),
                 ("silver", "empresa", "silver_empresa"),
                 ("gold", "compras_por_proveedor", "gold_compras_por_proveedor"),
                 ("gold", "bancarizacion_por_banco", "gold_bancarizacion_por_banco"),
                 ("gold", "control_por_empresa", "gold_control_por_empresa")]

LAKEHOUSE_REFRESH_SQL = f"WITH {LAKE_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {source}" for layer, name, source in _LAYER_COUNTS)

_MEASURES = [
    ("totalFact", "silver_compras", "totalFact", "gold_compras_por_proveedor",
     "total_compras_facturadas"),
    ("importeNeto", "silver_compras", "importeNeto", "gold_compras_por_proveedor",
     "total_importe_neto"),
    ("creditoFiscal", "silver_compras", "creditoFiscal", "gold_compras_por_proveedor",
     "total_credito_fiscal"),
    ("monto_percibido", "silver_bancarizacion", "monto_percibido",
     "gold_bancarizacion_por_banco", "total_monto_bancarizado"),
    ("ventas", "silver_control_registros", "ventas", "gold_control_por_empresa", "total_ventas"),
    ("compras", "silver_control_registros", "compras", "gold_control_por_empresa",
     "total_compras"),
    ("iva", "silver_control_registros", "iva", "gold_control_por_empresa", "total_iva"),
    ("it", "silver_control_registros", "it", "gold_control_por_empresa", "total_it"),
    ("total", "silver_control_registros", "total", "gold_control_por_empresa",
     "monto_total_impuestos"),
]
_COUNTS = [("idcompra_count", "silver_compras", "idcompra", "gold_compras_por_proveedor",
            "cantidad_facturas"),
           ("iddetalle_count", "silver_bancarizacion", "iddetalle", "gold_bancarizacion_por_banco",
            "total_operaciones")]

RECONCILE_GOLD_TO_SILVER_SQL = f"WITH {LAKE_CTES},\ntotals AS (\n" + "\nUNION ALL ".join(
    [f"SELECT '{m}' AS measure, "
     f"coalesce((SELECT CAST(sum(CAST({sc} AS DECIMAL(18,2))) AS DOUBLE) FROM {st}), 0.0) AS s, "
     f"coalesce((SELECT CAST(sum(CAST({gc} AS DECIMAL(28,2))) AS DOUBLE) FROM {gt}), 0.0) AS g"
     for m, st, sc, gt, gc in _MEASURES]
    + [f"SELECT '{m}', CAST((SELECT count({sc}) FROM {st}) AS DOUBLE), "
       f"coalesce(CAST((SELECT sum({gc}) FROM {gt}) AS DOUBLE), 0.0)"
       for m, st, sc, gt, gc in _COUNTS]) + """
)
SELECT measure, s AS silver_total, g AS gold_total,
       abs(s - g) <= greatest(abs(s), abs(g), 1e-300) * 1e-9 AS matches
FROM totals"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["WAREHOUSE_CTES"]
