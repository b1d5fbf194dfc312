"""Data definitions: operational source columns, warehouse tables, event schema.

Only the columns the jobs use are declared for the operational tables; any other
column passes through untouched. Money is ``decimal(18,2)`` at the source and
``decimal(18,5)`` for fiscal amounts in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
FISCAL = T.DecimalType(18, 5)
SUM_MONEY = T.DecimalType(28, 2)
SUM_FISCAL = T.DecimalType(28, 5)

L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType()

# Column types the jobs rely on, per operational table (all nullable).
SOURCE_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "compra": {"idcompra": L, "idPuntoVenta": L, "nitProv": L, "razonSocialProv": S,
               "numfact": L, "fechaProv": D, "idcuenta": L, "totalFact": MONEY,
               "totalIce": MONEY, "importexecto": MONEY, "importeNeto": MONEY,
               "creditoFiscal": MONEY, "descuentos": MONEY},
    "compraestandar": {"nitProv": L, "razonSocialProv": S},
    "ventaestandar": {"idventa": L, "fechaCliente": D, "idPuntoVenta": L,
                      "idresponsable": L, "importeTotal": MONEY, "debitofiscal": MONEY},
    "puntoventa": {"idPuntoVenta": L, "idEmpresa": L},
    "empresa": {"idempresa": L, "razonSocial": S, "nit": L, "direccionFiscal": S,
                "actividad": S, "mesCierre": S},
    "empresaactividad": {"idempresa": L, "idactividad": L},
    "actividad": {"idActividad": L, "nombre": S},
    "persona": {"idpersona": L, "fullname": S, "paterno": S, "materno": S, "nombre": S, "ci": S},
    "bancarizacion_detalle": {"iddetalle": L, "fecha": TS, "idempresa": L,
                              "nit_entidad_financiera": S, "tipo_transaccion": S,
                              "forma_pago": S, "excluido": I, "monto_percibido": MONEY},
    "bancarizacion_entidades_financieras": {"identidad": L, "nombre": S, "sigla": S, "nit": S},
    "seguimiento": {"idsgto": L, "idempresa": L, "idresponsable": L, "ano": I, "mes": S,
                    "cancelado": I, "ventas": MONEY, "compras": MONEY, "iva": MONEY,
                    "it": MONEY, "saldoiva": MONEY, "saldoiue": MONEY, "comision": MONEY,
                    "total": MONEY, "pago": MONEY},
    "compra_eventos": {"key": T.BinaryType(), "value": T.BinaryType(), "topic": S,
                       "partition": I, "offset": L, "timestamp": TS, "timestampType": I},
    # Optional catalogues used by the account and staff dimensions when present.
    "cuenta": {"idcuenta": L, "cod": S, "nombre": S},
    "af_cuentas": {"codigo": S, "vidautil": T.FloatType(), "pdep": T.FloatType()},
    # Posts name their role, area and contract, or hold the id of a catalogue entry.
    "af_personal": {"idpersonal": L, "cargo": S, "area": S, "relacionlab": S, "nacionalidad": S},
    "af_cargo": {"idcargo": L, "descripcion": S},
    "af_area": {"idarea": L, "descripcion": S},
    "af_laboral": {"idlaboral": L, "laboral": S},
    "af_nacionalidades": {"idnac": L, "pais": S},
}

# Primary key of each operational table, for the duplicate-key check.
SOURCE_KEYS = {
    "compra": "idcompra",
    "ventaestandar": "idventa",
    "bancarizacion_detalle": "iddetalle",
    "seguimiento": "idsgto",
    "empresa": "idempresa",
    "persona": "idpersona",
    "puntoventa": "idPuntoVenta",
    "actividad": "idActividad",
    "bancarizacion_entidades_financieras": "identidad",
}

# Purchase message carried as JSON text on the purchase topic.
PURCHASE_EVENT = T.StructType([
    T.StructField("idcompra", L), T.StructField("idPuntoVenta", L),
    T.StructField("nitProv", L), T.StructField("razonSocialProv", S),
    T.StructField("numfact", L), T.StructField("fechaProv", S),
    T.StructField("totalFact", T.DoubleType()), T.StructField("importeNeto", T.DoubleType()),
    T.StructField("creditoFiscal", T.DoubleType()),
])


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Warehouse tables: (column, type, nullable). The first column is the key.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "d_tiempo": _schema(("id_fecha", I, False), ("fecha", D, False), ("anio", I, False),
                        ("mes", I, False), ("nombre_mes", S, False), ("trimestre", I, False),
                        ("semana_anio", I, False)),
    "d_empresa": _schema(("id_empresa", L, False), ("razon_social", S, False), ("nit", L, False),
                         ("direccion_fiscal", S, True), ("actividad_economica", S, True),
                         ("mes_cierre", S, True)),
    "d_proveedor": _schema(("id_proveedor", L, False), ("nit_proveedor", L, False),
                           ("razon_social", S, False)),
    "d_cuenta_contable": _schema(("id_cuenta", L, False), ("codigo_cuenta", S, True),
                                 ("descripcion", S, True), ("vida_util", T.FloatType(), True),
                                 ("porcentaje_depreciacion", T.FloatType(), True)),
    "d_entidad_financiera": _schema(("id_entidad", L, False), ("nombre", S, False),
                                    ("sigla", S, True), ("nit", S, True)),
    "d_personal": _schema(("id_personal", L, False), ("nombre_completo", S, False),
                          ("ci", S, True), ("cargo", S, True), ("AREA", S, True),
                          ("relacion_laboral", S, True), ("nacionalidad", S, True)),
    "fact_compras": _schema(("id_fact_compra", L, False), ("id_compra_oltp", L, False),
                            ("id_fecha", I, False), ("id_empresa", L, False),
                            ("id_proveedor", L, False), ("id_cuenta", L, True),
                            ("total_factura", MONEY, False), ("total_ice", MONEY, True),
                            ("importe_exento", MONEY, True), ("importe_neto", MONEY, False),
                            ("credito_fiscal", MONEY, False), ("descuentos", MONEY, True)),
    "fact_bancarizacion": _schema(("id_fact_bancarizacion", L, False),
                                  ("id_detalle_oltp", L, False), ("id_fecha", I, False),
                                  ("id_empresa", L, False), ("id_entidad", L, True),
                                  ("monto_percibido", MONEY, True), ("tipo_transaccion", S, True),
                                  ("forma_pago", S, True), ("es_excluido", I, True)),
    "fact_control_fiscal_ventas": _schema(
        ("id_fact_control", L, False), ("id_registro_oltp", L, False), ("id_fecha", I, False),
        ("id_empresa", L, False), ("id_personal", L, True), ("total_ventas", FISCAL, True),
        ("total_compras", FISCAL, True), ("monto_iva", FISCAL, True), ("monto_it", FISCAL, True),
        ("saldo_iva", FISCAL, True), ("saldo_iue", FISCAL, True),
        ("monto_comision", FISCAL, True), ("monto_total", FISCAL, True),
        ("estado_registro", S, True)),
}

# Character limits of the warehouse text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "d_tiempo": {"nombre_mes": 20},
    "d_empresa": {"razon_social": 200, "direccion_fiscal": 150, "actividad_economica": 255,
                  "mes_cierre": 45},
    "d_proveedor": {"razon_social": 200},
    "d_cuenta_contable": {"codigo_cuenta": 30, "descripcion": 250},
    "d_entidad_financiera": {"nombre": 200, "sigla": 20, "nit": 20},
    "d_personal": {"nombre_completo": 200, "ci": 45, "cargo": 100, "AREA": 100,
                   "relacion_laboral": 50, "nacionalidad": 50},
    "fact_bancarizacion": {"tipo_transaccion": 10, "forma_pago": 10},
    "fact_control_fiscal_ventas": {"estado_registro": 50},
}

# The bank tax id is compared ignoring case, accents and trailing blanks.
BANK_TAX_ID_COLLATION = "es_CI_AI_RTRIM"
# Supplier names and month names are compared ignoring case and accents.
NAME_COLLATION = "UNICODE_CI_AI"
