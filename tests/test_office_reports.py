"""Staff, filing-gap and calendar rules on hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlake.jobs import fixed_asset_depreciation
from ledgerlake.operators import insert_new_keys
from ledgerlake.plans.analysis import staff_headcount, tracking_filing_gaps
from ledgerlake.sources import SourceTables

from .builders import table


def test_payroll_takes_the_latest_salary(spark):
    staff = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "id_personal long")
    day = dt.date
    posts = spark.createDataFrame(
        [(2, "Auditor", "Norte", "Fijo", [(day(2023, 1, 1), D("10.00")), (day(2024, 1, 1), D("7.00")),
                                          (day(2024, 1, 1), D("8.00")), (None, D("99.00"))]),
         (3, "auditor ", "Norte", "Fijo", []), (4, "Auditor", "Norte", "Fijo", None)],
        "idpersonal long, cargo string, area string, relacionlab string, "
        "sueldos array<struct<desde date, sueldo decimal(18,2)>>")
    got = {tuple(r) for r in staff_headcount(staff, posts).collect()}
    assert got == {("Norte", "Fijo", "Auditor", 3, D("8.00")), ("Sin Área", "Indefinido", "Sin Cargo", 1, None)}


def test_a_mistyped_year_adds_no_filing_gaps(spark):
    tracking = table(spark, "seguimiento", [
        {"idempresa": 1, "ano": 2024, "mes": "Enero"}, {"idempresa": 1, "ano": 2024, "mes": "04"},
        {"idempresa": 1, "ano": 2030, "mes": "Mayo"}, {"idempresa": 2, "ano": 2024, "mes": "Marzo"},
        {"idempresa": 3, "ano": None, "mes": "Marzo"}])
    activity = spark.createDataFrame([(dt.date(2024, m, 5),) for m in (1, 2, 3, 4, 5)] + [(None,)], "d date")
    got = sorted(tuple(r) for r in tracking_filing_gaps(tracking, [activity, activity]).collect())
    assert got == [(1, 2024, 2), (1, 2024, 3), (1, 2024, 5)]


def test_new_keys_are_inserted_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    assert [r.k for r in insert_new_keys(rows, target, "k").collect()] == [2]


def test_assets_keep_their_account_code(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    rows = fixed_asset_depreciation(spark, sf_dir).collect()
    keys = [(r.unidad, r.codigo_cuenta, r.estado) for r in rows]
    assets = t["af_activos"].distinct()
    assert len(keys) == len(set(keys)) and sum(r.activos for r in rows) == assets.count()
    assert sum(r.activos for r in rows if r.codigo_cuenta is None) == assets.where("codigo is null").count()
    names = {r.cod: r.nombre for r in t["cuenta"].orderBy(F.desc("nombre")).collect()}
    assert {r.codigo_cuenta: r.cuenta for r in rows if r.codigo_cuenta} == {
        r.codigo_cuenta: names.get(r.codigo_cuenta) for r in rows if r.codigo_cuenta}
