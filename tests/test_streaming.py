"""Streaming ingest: stream equals batch decode; restarts never re-append."""

import os

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs
from ledgerlake.streaming import decode_purchase_events, purchase_events_by_hour
from ledgerlake.streaming import purchase_stream_to_bronze, read_streamed_bronze

from .compare import rows_of_spark


def _split_messages(src_folder, dest, parts):
    """Write the captured messages as ``parts`` files, in arrival order."""
    table = pq.read_table(os.path.join(src_folder, "compra_eventos.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
    return table.num_rows


def _stream(spark, folder, schema, per_trigger=None):
    reader = spark.readStream.schema(schema)
    if per_trigger:
        reader = reader.option("maxFilesPerTrigger", per_trigger)
    return reader.parquet(folder)


@pytest.fixture(scope="module")
def messages(spark, data_root):
    return jobs.purchase_messages(spark, os.path.join(data_root, "sf0.001"))


def test_stream_equals_batch_whatever_the_batch_size(spark, data_root, messages, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "inbox")
    _split_messages(src, inbox, 5)
    expected = sorted(rows_of_spark(decode_purchase_events(messages)), key=repr)
    for per_trigger in (1, 5):
        bronze = str(tmp_path / f"bronze-{per_trigger}")
        q = purchase_stream_to_bronze(_stream(spark, inbox, messages.schema, per_trigger),
                                      bronze, bronze + "-ck", available_now=True)
        q.awaitTermination()
        got = sorted(rows_of_spark(read_streamed_bronze(spark, bronze)), key=repr)
        assert got == expected


def test_restart_appends_only_new_messages(spark, data_root, messages, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    staging, inbox = str(tmp_path / "staging"), str(tmp_path / "inbox")
    total = _split_messages(src, staging, 2)
    os.makedirs(inbox)
    bronze, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    first = os.path.join(staging, "part-000.parquet")
    os.link(first, os.path.join(inbox, "part-000.parquet"))

    def run():
        purchase_stream_to_bronze(_stream(spark, inbox, messages.schema), bronze, ck,
                                  available_now=True).awaitTermination()
        return read_streamed_bronze(spark, bronze).count()

    n1 = run()
    assert n1 == pq.read_metadata(first).num_rows
    assert run() == n1
    os.link(os.path.join(staging, "part-001.parquet"), os.path.join(inbox, "part-001.parquet"))
    assert run() == total
    assert run() == total


def test_hourly_monitor_counts_every_message(spark, data_root, messages, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "inbox")
    total = _split_messages(src, inbox, 3)
    out = str(tmp_path / "hourly")
    purchase_events_by_hour(_stream(spark, inbox, messages.schema, 1), out,
                            out + "-ck").awaitTermination()
    hourly = spark.read.parquet(out)
    assert hourly.groupBy().sum("messages").collect()[0][0] == total
    decoded = decode_purchase_events(messages)
    assert hourly.groupBy().sum("invoices").collect()[0][0] == decoded.where(
        "idcompra IS NOT NULL").count()


def test_quarantine_stream_splits_good_and_bad(spark, data_root, messages, tmp_path):
    from ledgerlake.streaming import purchase_events_quarantine, purchase_stream_with_quarantine
    from ledgerlake.streaming.events import mark_bad_messages
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "inbox")
    _split_messages(src, inbox, 3)
    bronze, quarantine = str(tmp_path / "bronze"), str(tmp_path / "quarantine")
    for _ in range(2):
        for q in purchase_stream_with_quarantine(_stream(spark, inbox, messages.schema, 1),
                                                 bronze, quarantine, str(tmp_path / "ck"),
                                                 available_now=True):
            q.awaitTermination()
    expected_bad = sorted(rows_of_spark(purchase_events_quarantine(messages)), key=repr)
    assert sorted(rows_of_spark(spark.read.parquet(quarantine)), key=repr) == expected_bad
    good = decode_purchase_events(mark_bad_messages(messages).where("NOT _bad"))
    assert sorted(rows_of_spark(spark.read.parquet(bronze)), key=repr) == sorted(
        rows_of_spark(good), key=repr)


def test_hourly_monitor_equals_batch_whatever_the_batch_size(spark, data_root, messages,
                                                            tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "inbox")
    _split_messages(src, inbox, 4)
    expected = {}
    for row, dec in zip(messages.orderBy("topic", "partition", "offset").collect(),
                        decode_purchase_events(messages.orderBy("topic", "partition", "offset"))
                        .collect()):
        hour = row.timestamp.replace(minute=0, second=0, microsecond=0)
        m, i, t = expected.get(hour, (0, 0, 0.0))
        expected[hour] = (m + 1, i + (dec.idcompra is not None), t + (dec.totalFact or 0.0))
    for per_trigger in (1, 4):
        out = str(tmp_path / f"hourly-{per_trigger}")
        purchase_events_by_hour(_stream(spark, inbox, messages.schema, per_trigger), out,
                                out + "-ck").awaitTermination()
        got = {r.window_start: (r.messages, r.invoices, r.total_fact)
               for r in spark.read.parquet(out).collect()}
        assert got.keys() == expected.keys()
        for hour, (m, i, t) in expected.items():
            assert got[hour][:2] == (m, i) and abs(got[hour][2] - t) < 1e-6
