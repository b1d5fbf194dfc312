"""Plan shapes that matter at scale: no shuffle of the large side of lookups,
map-side combining, pushed filters and pruned columns."""

import contextlib
import datetime as dt
import io
from decimal import Decimal as D

from ledgerlake import jobs
from ledgerlake.operators import keep_first_by_key
from ledgerlake.plans.analysis import fixed_asset_depreciation
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources import SourceTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_invoices_are_not_shuffled_for_lookups(spark, sf_dir):
    plan = _plan(Warehouse(SourceTables(spark, sf_dir)).purchase_rows)
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 2


def test_dedup_combines_on_the_map_side(spark, sf_dir):
    plan = _plan(keep_first_by_key(SourceTables(spark, sf_dir)["compra"], "idcompra"))
    assert "partial_min" in plan


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(jobs.dq_vat_credit_mismatch(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(importeNeto), IsNotNull(creditoFiscal)]" in plan
    assert "ReadSchema: struct<idcompra:bigint,importeNeto:decimal(18,2)," \
           "creditoFiscal:decimal(18,2)>" in plan


def test_reports_broadcast_the_calendar(spark, sf_dir):
    plan = _plan(jobs.report_bank_payments(spark, sf_dir))
    assert "BroadcastHashJoin" in plan


def test_straight_line_depreciation(spark):
    assets = spark.createDataFrame(
        [(1, "A", 10, "bueno", D("1200.00"), dt.date(2022, 1, 1)),
         (2, "A", 10, "bueno", D("1200.00"), dt.date(2024, 1, 1)),
         (3, "B", 20, "malo", D("500.00"), dt.date(2010, 1, 1)),
         (4, "B", 30, "malo", D("100.00"), dt.date(2023, 1, 1))],
        "id_activo int, unidad string, id_cuenta bigint, estado string, "
        "costo decimal(18,2), fecha_alta date")
    accounts = spark.createDataFrame(
        [(10, "A10", 4.0, 0.0), (20, "A20", 0.0, 20.0), (30, "A30", 0.0, 0.0)],
        "id_cuenta bigint, codigo_cuenta string, vida_util float, "
        "porcentaje_depreciacion float")
    got = {(r.unidad, r.id_cuenta): (r.activos, r.valor_total, r.depreciacion_acumulada,
                                     r.costo_neto)
           for r in fixed_asset_depreciation(assets, accounts, dt.date(2025, 1, 1)).collect()}
    assert got[("A", 10)] == (2, D("2400.00"), D("1200.00"), D("1200.00"))
    assert got[("B", 20)] == (1, D("500.00"), D("500.00"), D("0.00"))
    assert got[("B", 30)] == (1, D("100.00"), D("0.00"), D("100.00"))
