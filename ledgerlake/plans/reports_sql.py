"""Reference SQL (DuckDB dialect) for the reporting views."""

from .warehouse_sql import WAREHOUSE_CTES

_F = "DECIMAL(18,5)"

REPORT_CTES = WAREHOUSE_CTES + f""",
report_purchases AS (
  SELECT f.id_fact_compra, t.fecha, t.anio, t.nombre_mes, e.razon_social AS empresa_cliente,
         s.nit_proveedor, s.razon_social AS proveedor, c.cod AS codigo_cuenta,
         c.nombre AS cuenta_contable, f.total_factura, f.importe_neto,
         f.credito_fiscal, f.descuentos
  FROM fact_purchases f
  JOIN dim_date t ON f.id_fecha = t.id_fecha
  JOIN dim_company e ON f.id_empresa = e.id_empresa
  JOIN dim_supplier s ON f.id_proveedor = s.id_proveedor
  LEFT JOIN cuenta c ON f.id_cuenta = c.idcuenta
),
report_bank_payments AS (
  SELECT f.id_fact_bancarizacion, t.fecha, t.anio, t.nombre_mes, e.razon_social AS empresa,
         coalesce(b.nombre, 'Sin Banco Registrado') AS banco_entidad,
         coalesce(b.sigla, 'S/B') AS sigla_banco, f.monto_percibido, f.tipo_transaccion,
         f.forma_pago, f.es_excluido
  FROM fact_bank_payments f
  JOIN dim_date t ON f.id_fecha = t.id_fecha
  JOIN dim_company e ON f.id_empresa = e.id_empresa
  LEFT JOIN dim_bank b ON f.id_entidad = b.id_entidad
),
report_fiscal_ledger AS (
  SELECT f.id_fact_control AS id_transaccion, t.fecha, t.anio, t.nombre_mes,
         e.razon_social AS empresa, coalesce(e.actividad_economica, 'General') AS actividad_economica,
         coalesce(p.nombre_completo, 'Sin Asignar') AS responsable,
         CAST(f.total_ventas AS {_F}) AS total_ventas, CAST(0 AS {_F}) AS total_compras,
         CAST(f.monto_iva AS {_F}) AS monto_iva, CAST(f.monto_it AS {_F}) AS monto_it,
         CAST(f.saldo_iva AS {_F}) AS saldo_iva, CAST(f.saldo_iue AS {_F}) AS saldo_iue,
         CAST(f.monto_comision AS {_F}) AS monto_comision,
         CAST(f.monto_total AS {_F}) AS total_impuestos_apagar, f.estado_registro
  FROM fact_fiscal f
  LEFT JOIN dim_date t ON f.id_fecha = t.id_fecha
  LEFT JOIN dim_company e ON f.id_empresa = e.id_empresa
  LEFT JOIN dim_staff p ON f.id_personal = p.id_personal
  UNION ALL
  SELECT c.id_fact_compra, t.fecha, t.anio, t.nombre_mes, e.razon_social,
         coalesce(e.actividad_economica, 'General'), 'Sin Asignar', CAST(0 AS {_F}),
         CAST(c.total_factura AS {_F}), CAST(c.credito_fiscal AS {_F}), CAST(0 AS {_F}),
         CAST(0 AS {_F}), CAST(0 AS {_F}), CAST(0 AS {_F}), CAST(c.total_factura AS {_F}), 'VALIDO'
  FROM fact_purchases c
  LEFT JOIN dim_date t ON c.id_fecha = t.id_fecha
  LEFT JOIN dim_company e ON c.id_empresa = e.id_empresa
)"""


def with_reports(select: str) -> str:
    return f"WITH {REPORT_CTES}\n{select}"


REPORT_PURCHASES_SQL = with_reports("SELECT * FROM report_purchases")
REPORT_BANK_PAYMENTS_SQL = with_reports("SELECT * FROM report_bank_payments")
REPORT_FISCAL_LEDGER_SQL = with_reports("SELECT * FROM report_fiscal_ledger")
