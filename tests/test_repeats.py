"""Repeated messages in the stream, on made-up messages and the captured ones."""

import datetime as dt
from collections import Counter

import pytest

from ledgerlake import jobs
from ledgerlake.streaming import decode_purchase_events, purchase_stream_without_repeats

from .builders import table

START = dt.datetime(2024, 5, 1)


def sent(spark, *messages):
    """One message per (seconds after the start, invoice id or None for a null value)."""
    return table(spark, "compra_eventos", [
        {"value": None if i is None else b'{"idcompra":%d}' % i, "topic": "t", "partition": 0, "offset": n,
         "timestamp": START + dt.timedelta(seconds=s)} for n, (s, i) in enumerate(messages)])


def run(spark, folder, *batches):
    """Invoice ids let through when each batch arrives in a run of its own."""
    for n, batch in enumerate(batches):
        sent(spark, *batch).coalesce(1).write.mode("append").parquet(folder + "/topic")
        stream = spark.readStream.schema(sent(spark).schema).parquet(folder + "/topic")
        purchase_stream_without_repeats(stream, folder + "/once", folder + "/checkpoint",
                                        available_now=True).awaitTermination()
    return Counter(r.idcompra for r in spark.read.parquet(folder + "/once").collect())


SENT = [(0, 1), (30, 2), (60, None), (60, None), (480, 1), (600, 1), (601, 1), (700, 2), (1201, 1), (1202, 1)]
ONCE = Counter({1: 3, 2: 2, None: 2})


@pytest.mark.parametrize("cuts", [[0, 10], [0, 4, 6, 10]])
def test_a_repeat_goes_through_once_also_across_restarts(spark, scratch, cuts):
    assert run(spark, scratch, *[SENT[a:b] for a, b in zip(cuts, cuts[1:])]) == ONCE


def test_messages_out_of_order_are_not_lost(spark, scratch):
    # An early 1 comes late; so does a 3 whose first copy is forgotten a day later: better twice than never.
    first, second = [(90_000, 1), (0, 3), (90_000, 3)], [(10, 1), (20, 3), (90_010, 3)]
    assert run(spark, scratch, first, second) == Counter({1: 2, 3: 3})


def test_captured_messages(spark, sf_dir):
    messages = jobs.purchase_messages(spark, sf_dir)
    last, kept = {}, []
    for r in messages.orderBy("timestamp", "partition", "offset").collect():
        value = None if r.value is None else bytes(r.value)
        if value is None or value not in last or r.timestamp - last[value] > dt.timedelta(minutes=10):
            last[value] = r.timestamp
            kept.append((r.value,))
    expected = decode_purchase_events(spark.createDataFrame(kept, "value binary"))
    count = lambda df: Counter(tuple(r) for r in df.collect())
    assert len(kept) < messages.count()
    assert count(jobs.purchase_stream_without_repeats(spark, sf_dir)) == count(expected)
