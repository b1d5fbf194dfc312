"""Merging purchase messages into stored tables, on made-up invoices and messages."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.incremental import PurchaseWarehouse
from ledgerlake.sources import KeyedTable
from ledgerlake.streaming import merge_into_silver, message_register

from .builders import Tables, table


def messages(spark, *sent):
    """One message per (minute of arrival, fields)."""
    return table(spark, "compra_eventos", [
        {"value": json.dumps(fields).encode(), "topic": "t", "partition": 0, "offset": minute,
         "timestamp": dt.datetime(2024, 5, 1, 0, minute)} for minute, fields in sent])


def invoice(idcompra, name="ACME S.A.", day="2024-03-01", total=10.0, pos=1, nit=5):
    return {"idcompra": idcompra, "idPuntoVenta": pos, "nitProv": nit, "razonSocialProv": name,
            "numfact": 1, "fechaProv": day, "totalFact": total, "importeNeto": total, "creditoFiscal": 1.305}


@pytest.fixture()
def numbers(spark, scratch):
    stored = spark.range(40).select("id", F.lit("old").alias("text")).union(
        spark.createDataFrame([(None, "none"), (3, "again")], "id long, text string"))
    keyed = KeyedTable(spark, scratch + "/numbers", "id", stored.schema, width=10)
    keyed.create(stored)
    return keyed


def replace(stored, new):
    return stored.join(new.select("id"), "id", "left_anti").unionByName(new)


def test_merge_rewrites_only_touched_ranges(spark, numbers):
    before = {r.f for r in numbers.spark.read.parquet(numbers.path).select(F.input_file_name().alias("f")).collect()}
    added = numbers.merge(spark.createDataFrame([(3, "new"), (45, "new")], "id long, text string"), replace)
    after = {r.f for r in numbers.spark.read.parquet(numbers.path).select(F.input_file_name().alias("f")).collect()}
    assert {f for f in before if "key_range=0" not in f} <= after
    rows = [tuple(r) for r in numbers.read().collect()]
    assert added == 0 and numbers.row_count() == len(rows) == 42  # two rows of id 3 became one
    assert {r for r in rows if r[1] != "old"} == {(3, "new"), (45, "new"), (None, "none")}


def test_merge_interrupted_after_staging_is_finished_by_the_next(spark, numbers, monkeypatch):
    change = lambda *ids: spark.createDataFrame([(i, "new") for i in ids], "id long, text string")
    recover = KeyedTable.recover
    calls = []

    def stop(self):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        recover(self)
    monkeypatch.setattr(KeyedTable, "recover", stop)
    with pytest.raises(RuntimeError):
        numbers.merge(change(1, 50), replace)
    monkeypatch.setattr(KeyedTable, "recover", recover)
    numbers.merge(change(2), replace)
    assert sorted(r.id for r in numbers.read().where("text = 'new'").collect()) == [1, 2, 50]
    assert numbers.row_count() == numbers.read().count() == 43


def test_silver_takes_the_latest_message_whatever_the_batch(spark, scratch):
    silver = table(spark, "compra", [{"idcompra": 1, "razonSocialProv": "old", "totalFact": D("1.00")},
                                     {"idcompra": 2, "razonSocialProv": "keep"}, {"razonSocialProv": "no id"}])
    silver = silver.selectExpr("idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "numfact", "fechaProv",
                               *[f"CAST({c} AS DOUBLE) AS {c}" for c in ("totalFact", "importeNeto", "creditoFiscal")])
    stored = KeyedTable(spark, scratch + "/silver", "idcompra", silver.schema)
    stored.create(silver)
    register = message_register(spark, scratch + "/seen")
    register.clear()
    first = messages(spark, (5, {"idcompra": 1, "razonSocialProv": "latest", "fechaProv": "02/01/2024"}),
                     (4, {"idcompra": 1, "razonSocialProv": "early"}),
                     (6, {"idcompra": 3, "fechaProv": "2024-01-05"}), (7, {"razonSocialProv": "no id"}))
    read = lambda: sorted((tuple(r) for r in stored.read().collect()), key=str)
    merge_into_silver(stored, register, first)
    rows = {r[0]: r for r in read()}
    assert rows[1][3:] == ("latest", None, None, 0.0, 0.0, 0.0)
    assert rows[2][3] == "keep" and rows[3][5] == dt.date(2024, 1, 5) and rows[None][3] == "no id"
    done = read()
    merge_into_silver(stored, register, first)
    merge_into_silver(stored, register, messages(spark, (3, {"idcompra": 1, "razonSocialProv": "late"})))
    assert read() == done


@pytest.fixture()
def loaded(spark, scratch):
    bought = lambda i, **more: {"idcompra": i, "idPuntoVenta": 1, "nitProv": 5, "razonSocialProv": "Acme S.A.",
                                "fechaProv": dt.date(2024, 3, 1), "idcuenta": 7, "totalFact": D("3.00"),
                                "totalIce": D("0.50"), **more}
    tables = Tables(spark, puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 10}, {"idPuntoVenta": 2, "idEmpresa": 20}],
                    compra=[bought(1), bought(1), bought(2), bought(None)])
    warehouse = PurchaseWarehouse(spark, scratch + "/warehouse")
    warehouse.load(tables)
    apply = lambda *sent: {r.table_name: tuple(r)[1:] for r in
                           warehouse.apply(messages(spark, *sent), tables["puntoventa"]).collect()}
    return warehouse, apply


def test_messages_add_and_correct_invoices(loaded):
    warehouse, apply = loaded
    result = apply((1, invoice(1, total=99.996, pos=2)), (2, invoice(8, "Ácme s.a.")),
                   (3, invoice(9, "Nueva", "2024-04-02", nit=6)), (4, invoice(2, pos=77, day="1/1/2024")),
                   (5, invoice(12, "Solo", "2024-04-03", pos=77)), (6, {"idcompra": 13, "fechaProv": "2024-02-30"}))
    assert result == {"d_tiempo": (1, 2, 0, 3, None), "d_proveedor": (1, 2, 0, 3, None),
                      "fact_compras": (4, 2, 2, 6, D("226.00"))}
    fact = {}
    for r in warehouse.read("fact_compras").collect():
        fact.setdefault(r.id_compra_oltp, []).append(r)
    assert [(r.id_empresa, r.total_factura, r.credito_fiscal, r.id_cuenta, r.total_ice) for r in fact[1]] == \
        [(20, D("100.00"), D("1.31"), 7, D("0.50"))] * 2
    assert fact[2][0].total_factura == D("3.00") and 12 not in fact and 13 not in fact
    assert fact[8][0].id_proveedor == 1 and fact[8][0].id_cuenta is None
    assert fact[9][0].id_fecha == 20240402
    assert sorted(r.id_fact_compra for rows in fact.values() for r in rows) == [1, 2, 3, 4, 5, 6]
    assert sorted(tuple(r) for r in warehouse.read("d_proveedor").collect()) == [
        (1, 5, "Acme S.A."), (2, 5, "Solo"), (3, 6, "Nueva")]


def test_repeated_and_late_batches_change_nothing(loaded):
    warehouse, apply = loaded
    sent = [(5, invoice(1, total=50.0)), (6, invoice(9, "Nueva", "2024-04-02", nit=6)), (7, invoice(2, pos=77))]
    apply(*sent)
    names = ["d_tiempo", "d_proveedor", "fact_compras"]
    read = lambda: [sorted((tuple(r) for r in warehouse.read(n).collect()), key=str) for n in names]
    done = read()
    again = apply(*sent)
    assert [again[n][1] for n in names] == [0, 0, 0] and read() == done
    # Older messages: one for an invoice corrected since, one for an invoice whose newest message fits no fact.
    apply((3, invoice(1, total=1.0)), (4, invoice(2, total=1.0)))
    assert read() == done
    assert PurchaseWarehouse(warehouse.spark, warehouse.location).read("fact_compras").count() == 5


def test_job_reads_all_messages(spark, sf_dir):
    rows = {r.table_name: r for r in jobs.incremental_warehouse_load(spark, sf_dir).collect()}
    assert rows["fact_compras"].rows_before == jobs.fact_purchases(spark, sf_dir).count()
    assert rows["fact_compras"].rows_added > 0 and rows["fact_compras"].rows_updated > 0
