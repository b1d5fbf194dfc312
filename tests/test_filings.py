"""Fiscal years, VAT returns, purchase books, account tree and payroll on made-up rows."""

import datetime as dt
from decimal import Decimal as D

from ledgerlake import jobs
from ledgerlake.plans import analysis, filings
from ledgerlake.plans.filings import closing_month
from ledgerlake.sources import SourceTables

from .builders import Tables, table


def sale(day, total, vat=0, pos=1, **more):
    return {"fechaCliente": day, "idPuntoVenta": pos, "importeTotal": D(total), "debitofiscal": D(vat), **more}


def test_fiscal_years_end_with_the_closing_month(spark):
    day = dt.date
    t = Tables(spark, puntoventa=[{"idPuntoVenta": i, "idEmpresa": i} for i in (1, 2, 3)] + [{"idPuntoVenta": 4}],
               empresa=[{"idempresa": 1, "mesCierre": " febrero "}, {"idempresa": 1, "mesCierre": "01"},
                        {"idempresa": 1, "mesCierre": "13"}, {"idempresa": 2, "mesCierre": "Marso"}],
               ventaestandar=[sale(day(2024, 2, 29), 5, idventa=1), sale(day(2024, 2, 29), 5, idventa=1),
                              sale(day(2024, 3, 1), 7), sale(day(2023, 12, 31), 9, pos=2),
                              sale(day(2023, 12, 31), 9, pos=4), sale(None, 9)],
               compra=[{"fechaProv": day(2024, 1, 1), "idPuntoVenta": 3, "totalFact": D(4)}])
    rows = filings.fiscal_year_totals(t["ventaestandar"], t["compra"], t["puntoventa"], t["empresa"]).collect()
    assert sorted(tuple(r)[:5] + (r.total_compras,) for r in rows) == [
        (1, 2024, day(2023, 3, 1), day(2024, 2, 29), D(5), D(0)), (1, 2025, day(2024, 3, 1), day(2025, 2, 28), D(7), D(0)),
        (2, 2023, day(2023, 1, 1), day(2023, 12, 31), D(9), D(0)), (3, 2024, day(2024, 1, 1), day(2024, 12, 31), D(0), D(4))]


def test_closing_month_texts(spark):
    texts = {"Enero": 1, "DICIEMBRE": 12, " junio ": 6, "7": 7, "007": 7, "0": None, "13": None, "99999999999": None,
             "٣": None, "marz": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", closing_month("t").alias("m")).collect()
    assert {r.t: r.m for r in rows} == texts


def test_vat_credit_is_carried_until_used(spark, sf_dir):
    rows = jobs.monthly_vat_returns(spark, sf_dir).orderBy("id_empresa", "anio", "mes").collect()
    company = carried = None
    for r in rows:
        carried = carried if r.id_empresa == company else D(0)
        company = r.id_empresa
        balance = carried + r.credito_fiscal - r.debito_fiscal
        assert (r.saldo_anterior, r.saldo_siguiente, r.impuesto_a_pagar) == (carried, max(balance, 0), max(-balance, 0))
        carried = r.saldo_siguiente
    totals = jobs.fiscal_year_totals(spark, sf_dir).selectExpr("sum(debito_fiscal)", "sum(credito_fiscal)").first()
    assert tuple(totals) == (sum(r.debito_fiscal for r in rows), sum(r.credito_fiscal for r in rows))


def test_books_set_invoices_aside_with_a_reason(spark, scratch):
    day = dt.date(2024, 5, 2)
    bought = lambda i, **more: {"idcompra": i, "idPuntoVenta": 1, "fechaProv": day, **more}
    t = Tables(spark, puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 9}, {"idPuntoVenta": 2}],
               compra=[bought(3), bought(3), bought(2), bought(7, fechaProv=dt.date(2024, 5, 1)), bought(None),
                       bought(4, idPuntoVenta=2), bought(5, idPuntoVenta=None), bought(6, fechaProv=None)])
    filings.write_purchase_books(t["compra"], t["puntoventa"], scratch + "/books", scratch + "/aside")
    books = spark.read.parquet(scratch + "/books").orderBy("linea").collect()
    assert [(r.id_empresa, r.gestion, r.periodo, r.linea, r.idcompra) for r in books] == [
        (9, 2024, 5, 1, 7), (9, 2024, 5, 2, 2), (9, 2024, 5, 3, 3)]
    aside = {r.idcompra: r.reason for r in spark.read.parquet(scratch + "/aside").collect()}
    assert aside == {4: "no company owns the point of sale", 5: "no company owns the point of sale", 6: "no invoice date"}


def test_every_account_level_equals_its_children(spark, sf_dir):
    rows = {r.codigo: r for r in jobs.account_tree_totals(spark, sf_dir).collect()}
    t = SourceTables(spark, sf_dir)
    codes = {r.idcuenta: r.cod for r in t["cuenta"].collect()}
    own = {}
    for r in t["compra"].distinct().select("idcuenta", "totalFact").collect():
        code = codes.get(r.idcuenta)
        own[code] = own.get(code, 0) + (r.totalFact or 0)
    for code, row in rows.items():
        assert row.total_factura == own.get(code, 0) + sum(
            r.total_factura for r in rows.values() if code is not None and r.codigo_padre == code)
    assert sum(r.total_factura for r in rows.values() if r.nivel < 2) == sum(own.values())


def test_payroll_follows_salary_changes(spark):
    day, pay = dt.date, lambda *s: [(d, None if a is None else D(a)) for d, a in s]
    posts = spark.createDataFrame(
        [(2, "Norte ", pay((day(2024, 1, 31), 10), (day(2024, 3, 1), 7), (day(2024, 3, 1), 8), (None, 99))),
         (3, "norte", pay((day(2024, 2, 1), 5), (day(2024, 2, 28), 6), (day(2024, 3, 1), None))),
         (4, None, pay((day(2024, 4, 5), 1))), (5, "Sur", []), (6, "Sur", None), (77, "Sur", pay((day(2020, 1, 1), 1)))],
        "idpersonal long, area string, sueldos array<struct<desde date, sueldo decimal(18,2)>>")
    persons = table(spark, "persona", [{"idpersona": i} for i in range(2, 7)])
    got = sorted(tuple(r) for r in analysis.payroll_by_month(persons, posts).collect())
    assert got == [(2024, 1, "Norte", 1, D(10)), (2024, 2, "Norte", 2, D(16)), (2024, 3, "Norte", 2, D(14)),
                   (2024, 4, "Norte", 2, D(14)), (2024, 4, "Sin Área", 1, D(1))]
    assert analysis.payroll_by_month(persons, posts.limit(0)).count() == 0
