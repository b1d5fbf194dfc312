"""Approximate dashboard metrics against brute-force answers."""

import math

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.analysis import dated_purchases
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources import SourceTables


def test_distinct_suppliers_within_tolerance(spark, sf_dir):
    approx = {(r.id_empresa, r.anio, r.mes): r.distinct_suppliers for r in
              jobs.approx_distinct_suppliers_by_company_month(spark, sf_dir).collect()}
    exact = {(r.id_empresa, r.anio, r.mes): r.n for r in
             dated_purchases(Warehouse(SourceTables(spark, sf_dir)))
             .groupBy("id_empresa", "anio", "mes")
             .agg(F.countDistinct("id_proveedor").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 10:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_invoice_quantiles_rank_within_one_percent(spark, sf_dir):
    got = {r.id_empresa: r for r in jobs.approx_invoice_amount_quantiles(spark, sf_dir).collect()}
    totals = {}
    rows = (Warehouse(SourceTables(spark, sf_dir)).purchase_rows
            .where("total_factura IS NOT NULL").select("id_empresa", "total_factura").collect())
    for r in rows:
        totals.setdefault(r.id_empresa, []).append(float(r.total_factura))
    assert got.keys() == totals.keys()
    for company, values in totals.items():
        values.sort()
        n = len(values)
        assert got[company].invoices == n
        for q, v in ((0.5, got[company].p50), (0.9, got[company].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (company, q)
