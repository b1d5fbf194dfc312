"""Invariants of the warehouse and the lakehouse over a whole table set."""

import os

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources import SourceTables

from .compare import rows_of_spark


def test_dimension_keys_are_unique(spark, sf_dir):
    wh = Warehouse(SourceTables(spark, sf_dir))
    for df, key in [(wh.dim_date, "id_fecha"), (wh.dim_company, "id_empresa"),
                    (wh.dim_supplier, "id_proveedor"), (wh.dim_bank, "id_entidad"),
                    (wh.dim_staff, "id_personal")]:
        assert df.groupBy(key).count().where("count > 1").count() == 0, key
        assert df.where(F.col(key).isNull()).count() == 0, key


def test_facts_have_no_orphans_and_gold_reconciles(spark, sf_dir):
    assert jobs.dq_orphan_keys(spark, sf_dir).count() == 0
    assert all(r.matches for r in jobs.reconcile_gold_to_silver(spark, sf_dir).collect())


def test_ledger_holds_both_facts(spark, sf_dir):
    wh = Warehouse(SourceTables(spark, sf_dir))
    ledger = jobs.report_fiscal_ledger(spark, sf_dir)
    assert ledger.count() == wh.fact_fiscal.count() + wh.fact_purchases.count()


class _Repartitioned(SourceTables):
    """The same tables, split into many partitions in another order."""

    def __getitem__(self, table):
        return super().__getitem__(table).repartition(7)


def test_numbering_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    plain = Warehouse(SourceTables(spark, folder))
    shuffled = Warehouse(_Repartitioned(spark, folder))
    for name in ("dim_supplier", "fact_purchases", "fact_bank_payments", "fact_fiscal"):
        a = sorted(rows_of_spark(getattr(plain, name)), key=repr)
        b = sorted(rows_of_spark(getattr(shuffled, name)), key=repr)
        assert a == b, name
