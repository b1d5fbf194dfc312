"""Aggregations with many groups keep few of them in one task."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import spread, spread_by_key
from ledgerlake.plans import analysis
from ledgerlake.plans.warehouse import Warehouse, new_calendar_rows

from .builders import Tables


def test_partitions_hold_whole_groups_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).select((F.col("id") % 1000).alias("k"), "id")
    placed = spread_by_key(rows, 5000, "k").select("k", F.spark_partition_id().alias("p"))
    assert placed.groupBy("p").count().agg(F.max("count")).first()[0] < 300
    assert placed.distinct().count() == 1000


def test_rollup_spreads_its_invoices(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2)
    day = dt.date(2024, 5, 6)
    tables = Tables(spark, puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 7}],
                    compra=[{"idcompra": k, "idPuntoVenta": 1, "nitProv": k % 3, "razonSocialProv": "A",
                             "fechaProv": day, "totalFact": Decimal(k)} for k in range(9)])
    rollup = analysis.purchases_rollup_by_period(Warehouse(tables))
    rollup.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    rows = {(r.grouping_level, r.id_proveedor): (r.total_factura, r.invoices) for r in rollup.collect()}
    assert len(rows) == 11 and rows[4, None] == (36, 9) and rows[0, 1] == rows[2, 1] == (9, 3)


def test_calendar_hashes_days_instead_of_sorting_them(spark, capsys):
    days = spark.createDataFrame([(dt.date(2024, 5, 6),)] * 3 + [(dt.date(2024, 5, 7),)], "d date")
    calendar = new_calendar_rows(days.distinct())
    calendar.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert sorted((r.id_fecha, r.nombre_mes) for r in calendar.collect()) == [(20240506, "May"), (20240507, "May")]


def test_ledger_totals_and_daily_sales_spread_their_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2)
    day = dt.date(2024, 5, 6)
    wh = Warehouse(Tables(spark, ventaestandar=[{"idventa": k, "fechaCliente": day, "importeTotal": Decimal(k)}
                                                for k in range(9)]))
    wh.sales_daily.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [r.total_ventas for r in wh.sales_daily.collect()] == [36]
    amounts = ["total_ventas", "total_compras", "monto_iva", "monto_it", "total_impuestos_apagar"]
    ledger = spark.range(9).select(F.lit("A").alias("empresa"), F.lit(2024).alias("anio"), F.lit("May").alias("nombre_mes"),
                                   *[F.col("id").cast("decimal(18,5)").alias(c) for c in amounts])
    totals = analysis.fiscal_ledger_by_company_month(ledger, 9)
    totals.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [(r.rows, r.monto_it) for r in totals.collect()] == [(9, 36)]
