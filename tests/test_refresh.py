"""Full refreshes: reruns replace everything and give identical tables."""

import os

import pytest

from ledgerlake import jobs
from ledgerlake.plans.refresh import DIMENSIONS, FACTS, create_warehouse_schema
from ledgerlake.session import scratch_root
from ledgerlake.sources import Releases

from .compare import rows_of_spark


def _snapshot(spark, root, names):
    return {n: sorted(rows_of_spark(spark.read.parquet(os.path.join(root, n))), key=repr)
            for n in names}


def test_warehouse_refresh_is_repeatable(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    location = str(tmp_path / "dw")
    counts = {r.table_name: r.row_count for r in
              jobs.warehouse_refresh(spark, folder, location).collect()}
    assert set(counts) == set(DIMENSIONS + FACTS)
    releases = Releases(spark, location)
    first_folder = releases.current()
    first = _snapshot(spark, first_folder, DIMENSIONS + FACTS)
    assert counts == {name: len(rows) for name, rows in first.items()}
    jobs.warehouse_refresh(spark, folder, location).collect()
    assert releases.current() != first_folder
    assert _snapshot(spark, releases.current(), DIMENSIONS + FACTS) == first
    assert spark.read.parquet(os.path.join(releases.current(), "_quality/orphan_keys")).count() == 0
    broken = spark.read.parquet(os.path.join(releases.current(), "_quality/required_fields"))
    assert sorted(map(tuple, broken.collect())) == sorted(map(tuple, jobs.dq_required_fields(spark, folder).collect()))
    jobs.warehouse_refresh(spark, folder, location).collect()
    assert releases.current() == first_folder and sorted(os.listdir(location)) == ["a", "b", "releases"]


def test_a_failed_refresh_leaves_the_warehouse_and_no_scratch(spark, data_root, tmp_path, monkeypatch):
    folder, location = os.path.join(data_root, "sf0.001"), str(tmp_path / "dw")
    before = set(os.listdir(scratch_root(spark)))
    jobs.warehouse_refresh(spark, folder, location)
    current = Releases(spark, location).current()
    days = spark.read.parquet(current + "/d_tiempo").count()

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr("ledgerlake.plans.warehouse.fact_fiscal", stop)
    with pytest.raises(RuntimeError):
        jobs.warehouse_refresh(spark, folder, location)
    assert Releases(spark, location).current() == current
    assert spark.read.parquet(current + "/d_tiempo").count() == days
    # Checkpoints lie in folders named by a UUID and are removed by Spark itself.
    assert {name for name in set(os.listdir(scratch_root(spark))) - before if name.count("-") != 4} == set()


def test_lakehouse_refresh_replaces_tables_and_schema(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "lake")
    # A leftover table with another schema is replaced, schema included.
    spark.range(3).write.parquet(os.path.join(root, "gold", "compras_por_proveedor"))
    first = {(r.layer, r.table_name): r.row_count
             for r in jobs.lakehouse_refresh(spark, folder, root).collect()}
    assert len(first) == 12
    gold = spark.read.parquet(os.path.join(root, "gold", "compras_por_proveedor"))
    assert "id" not in gold.columns and "cantidad_facturas" in gold.columns
    second = {(r.layer, r.table_name): r.row_count
              for r in jobs.lakehouse_refresh(spark, folder, root).collect()}
    assert first == second


def test_create_warehouse_schema(spark, tmp_path):
    created = create_warehouse_schema(spark, "dw_test", str(tmp_path / "db"))
    tables = {r.table_name for r in created.collect()}
    assert len(tables) == 9
    assert spark.table("dw_test.fact_compras").count() == 0


def test_insert_coerces_to_the_table_types(spark, tmp_path):
    from ledgerlake.sources import CatalogTables, insert_into_table
    create_warehouse_schema(spark, "dw_insert", str(tmp_path / "db"))
    rows = spark.createDataFrame([(5, "Banco", "B", " 1020 ")],
                                 "id_entidad int, nombre string, sigla string, nit string")
    insert_into_table(rows, "dw_insert.d_entidad_financiera")
    got = spark.table("dw_insert.d_entidad_financiera").collect()
    assert [(r.id_entidad, r.nombre, r.nit) for r in got] == [(5, "Banco", " 1020 ")]
    spark.sql("CREATE TABLE dw_insert.puntoventa (idPuntoVenta BIGINT, idEmpresa BIGINT) "
              "USING parquet")
    spark.sql("INSERT INTO dw_insert.puntoventa VALUES (1, 2)")
    assert CatalogTables(spark, "dw_insert")["puntoventa"].collect()[0].idEmpresa == 2
