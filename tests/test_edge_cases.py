"""Hand-built inputs for the business rules of each table and report."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.checks import required_field_violations

from .builders import Tables, table


def test_calendar_day_attributes(spark):
    pays = table(spark, "bancarizacion_detalle", [
        {"iddetalle": 1, "fecha": dt.datetime(2021, 1, 1, 8, 30)},
        {"iddetalle": 2, "fecha": dt.datetime(2021, 1, 1, 23, 59)},
        {"iddetalle": 3, "fecha": None}])
    t = Tables(spark)
    rows = W.dim_date(t["compra"], pays, t["ventaestandar"], t["seguimiento"]).collect()
    assert [tuple(r) for r in rows] == [(20210101, dt.date(2021, 1, 1), 2021, 1, "January", 1, 53)]


def _monthly_keys(spark, tracking_rows, purchase_days=()):
    t = Tables(spark, seguimiento=tracking_rows,
               compra=[{"idcompra": i, "fechaProv": d} for i, d in enumerate(purchase_days)])
    wh = W.Warehouse(t)
    return sorted(r.id_fecha for r in wh.fiscal_monthly.collect()), wh


def test_month_text_rules(spark):
    keys, _ = _monthly_keys(spark, [{"idsgto": 1, "ano": 2024, "mes": "Marzo"},
                                    {"idsgto": 2, "ano": 2024, "mes": "marzo"},
                                    {"idsgto": 3, "ano": 2024, "mes": "Setiembre"}])
    assert keys == [20240101, 20240301, 20240301]


def test_digit_month_needs_a_calendar_day(spark):
    keys, wh = _monthly_keys(spark, [{"idsgto": 1, "ano": 2024, "mes": "3"}])
    assert keys == []
    assert [r.id_fecha for r in wh.dim_date.collect()] == [20240101]
    keys, _ = _monthly_keys(spark, [{"idsgto": 1, "ano": 2024, "mes": "3"}],
                            purchase_days=[dt.date(2024, 3, 1)])
    assert keys == [20240301]


def test_impossible_month_and_missing_year_are_dropped(spark):
    keys, _ = _monthly_keys(spark, [{"idsgto": 1, "ano": 2024, "mes": "13"},
                                    {"idsgto": 2, "ano": None, "mes": "Enero"},
                                    {"idsgto": 3, "ano": 2024, "mes": "Enero"}])
    assert keys == [20240101]


def test_filing_status(spark):
    t = Tables(spark, seguimiento=[
        {"idsgto": 1, "ano": 2024, "mes": "Enero", "cancelado": 1, "pago": D("0.00")},
        {"idsgto": 2, "ano": 2024, "mes": "Enero", "cancelado": 0, "pago": D("5.00")},
        {"idsgto": 3, "ano": 2024, "mes": "Enero", "cancelado": None, "pago": None}])
    got = {r.id_registro_oltp: r.estado_registro for r in W.Warehouse(t).fiscal_monthly.collect()}
    assert got == {1: "aprobado", 2: "enviado", 3: "borrador"}


def test_company_activity_resolution(spark):
    t = Tables(spark,
               empresa=[{"idempresa": 1, "razonSocial": "A"},
                        {"idempresa": 2, "razonSocial": "B", "actividad": "X"},
                        {"idempresa": 3, "razonSocial": "C"}],
               empresaactividad=[{"idempresa": 1, "idactividad": 10},
                                 {"idempresa": 1, "idactividad": 11},
                                 {"idempresa": 3, "idactividad": 99}],
               actividad=[{"idActividad": 10, "nombre": "B"}, {"idActividad": 11, "nombre": "A"}])
    got = {r.id_empresa: r.actividad_economica for r in W.Warehouse(t).dim_company.collect()}
    assert got == {1: "A", 2: "X", 3: "Sin Actividad Registrada"}


def test_accents_and_enye_fold_for_suppliers(spark):
    t = Tables(spark, compra=[{"nitProv": 7, "razonSocialProv": "ÑANDÚ S.A."},
                              {"nitProv": 7, "razonSocialProv": "nandu s.a."},
                              {"nitProv": 7, "razonSocialProv": "NANDU SA"}])
    rows = sorted(r.razon_social for r in W.Warehouse(t).dim_supplier.collect())
    assert rows == ["NANDU SA", "nandu s.a."]


def test_staff_names_and_placeholder(spark):
    persons = [{"idpersona": 2, "paterno": "Paz", "materno": None, "nombre": "Ana"},
               {"idpersona": 3, "paterno": None, "nombre": "Luis"}]
    staff = {r.id_personal: r for r in W.Warehouse(Tables(spark, persona=persons))
             .dim_staff.collect()}
    assert staff[2].nombre_completo == "Paz  Ana"
    assert staff[3].nombre_completo is None
    assert staff[1].nombre_completo == "Sin Responsable Asignado" and staff[1].ci == "0"
    with_one = persons + [{"idpersona": 1, "fullname": "Real Person"}]
    staff = {r.id_personal: r for r in W.Warehouse(Tables(spark, persona=with_one))
             .dim_staff.collect()}
    assert staff[1].nombre_completo == "Real Person" and len(staff) == 3


def test_daily_sales_amounts_and_unknown_company(spark):
    day = dt.date(2024, 5, 6)
    t = Tables(spark,
               ventaestandar=[
                   {"idventa": 7, "fechaCliente": day, "idPuntoVenta": 1, "idresponsable": 5,
                    "importeTotal": D("100.00")},
                   {"idventa": 9, "fechaCliente": day, "idPuntoVenta": 1, "idresponsable": 5,
                    "importeTotal": D("0.55")},
                   {"idventa": 11, "fechaCliente": day, "idPuntoVenta": 404, "idresponsable": 5,
                    "importeTotal": D("1.00")}],
               puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 1}],
               persona=[{"idpersona": 5, "fullname": "X"}])
    rows = sorted(W.Warehouse(t).sales_daily.collect(), key=lambda r: r.id_registro_oltp)
    assert [(r.id_registro_oltp, r.id_empresa, r.id_personal) for r in rows] == [
        (9, 1, 5), (11, 1, 5)]
    assert rows[0].total_ventas == D("100.55000") and rows[0].monto_it == D("3.01650")


def test_purchase_fact_keeps_null_amounts_and_reports_them(spark):
    t = Tables(spark,
               compra=[{"idcompra": 1, "idPuntoVenta": 1, "nitProv": 7, "razonSocialProv": "A",
                        "fechaProv": dt.date(2024, 1, 2), "totalFact": None,
                        "importeNeto": D("1.00"), "creditoFiscal": D("0.13")},
                       {"idcompra": 2, "idPuntoVenta": 404, "nitProv": 7,
                        "razonSocialProv": "A"}],
               puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 1}])
    wh = W.Warehouse(t)
    facts = wh.fact_purchases.collect()
    assert len(facts) == 1 and facts[0].total_factura is None and facts[0].total_ice is None
    violations = required_field_violations(
        {"fact_compras": wh.fact_purchases}).collect()
    assert ("total_factura", "not_null", 1) in [(v.column_name, v.rule, v.violations)
                                                 for v in violations]


def test_calendar_insert_skips_existing_keys(spark):
    t = Tables(spark, compra=[{"fechaProv": dt.date(2024, 1, 2)},
                              {"fechaProv": dt.date(2024, 1, 3)}])
    existing = W.dim_date(t["compra"].where(F.col("fechaProv") == dt.date(2024, 1, 2)),
                          t["bancarizacion_detalle"], t["ventaestandar"], t["seguimiento"])
    new = W.dim_date(t["compra"], t["bancarizacion_detalle"], t["ventaestandar"],
                     t["seguimiento"], existing=existing)
    assert [r.id_fecha for r in new.collect()] == [20240103]


def test_staff_assignments_fill_role_area_contract_and_nationality(spark):
    persons = table(spark, "persona", [{"idpersona": 2, "fullname": "Ana Paz"},
                                       {"idpersona": 3, "fullname": "Luis Rojas"}])
    assignments = {
        "af_personal": table(spark, "af_personal", [
            {"idpersonal": 2, "cargo": 10, "area": 20, "relacionlab": 30, "nacionalidad": 40},
            {"idpersonal": 3, "cargo": 99}]),
        "af_cargo": table(spark, "af_cargo", [{"idcargo": 10, "descripcion": "Contador"}]),
        "af_area": table(spark, "af_area", [{"idarea": 20, "descripcion": "Impuestos"}]),
        "af_laboral": table(spark, "af_laboral", [{"idlaboral": 30, "laboral": "Eventual"}]),
        "af_nacionalidades": table(spark, "af_nacionalidades", [{"idnac": 40, "pais": "Peruano"}]),
    }
    staff = {r.id_personal: r for r in W.dim_staff(persons, assignments).collect()}
    assert (staff[2].cargo, staff[2].AREA, staff[2].relacion_laboral,
            staff[2].nacionalidad) == ("Contador", "Impuestos", "Eventual", "Peruano")
    assert (staff[3].cargo, staff[3].AREA, staff[3].relacion_laboral,
            staff[3].nacionalidad) == ("Sin Cargo", "Sin Área", "Indefinido", "Boliviano(a)")
    assert staff[1].nombre_completo == "Sin Responsable Asignado"


def test_account_dimension_defaults_to_zero(spark):
    accounts = table(spark, "cuenta", [{"idcuenta": 1, "cod": "1.2.1", "nombre": "Equipos"},
                                       {"idcuenta": 2, "cod": "5.1", "nombre": "Gastos"}])
    assets = table(spark, "af_cuentas", [{"codigo": "1.2.1", "vidautil": 4.0, "pdep": 25.0}])
    got = {r.id_cuenta: (r.vida_util, r.porcentaje_depreciacion)
           for r in W.dim_account(accounts, assets).collect()}
    assert got == {1: (4.0, 25.0), 2: (0.0, 0.0)}


def test_suppliers_differ_in_more_than_case_and_accents(spark):
    same = ["Ñandú S.A.", "ÑANDU S.A.", "nandu s.a.", "ñandu S.A."]
    apart = ["nandu SA", "nandu s.a. ", "A'B", "A’B", "x2", "x²", "a b", "a b", "ab", "a­b",
             "strasse", "straße"]
    pairs = spark.createDataFrame([(7, n) for n in same + apart], "nitProv long, razonSocialProv string")
    rows = W.dim_supplier_from_pairs(pairs).collect()
    assert sorted(r.razon_social for r in rows) == sorted([min(same), *apart])
    keys = {r.razonSocialProv: r.id_proveedor
            for r in W.supplier_key_map(pairs, W.dim_supplier_from_pairs(pairs)).collect()}
    assert len(keys) == len(same + apart) and len({keys[n] for n in same}) == 1
