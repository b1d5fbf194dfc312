"""Decoding rules for purchase messages, on made-up messages."""

import datetime as dt
from decimal import Decimal as D

from ledgerlake.streaming import (decode_purchase_events, purchase_event_values,
                                  purchase_events_quarantine)

from .builders import table

# Made-up messages for the test: valid, quoted number, extra field, wrong case,
# cut-off text, number where text is expected, null value and a trailing tail.
RAW = [
    '{"idcompra": 1, "nitProv": 5, "razonSocialProv": "Ñandú", "fechaProv": "2024-01-02", '
    '"totalFact": 10, "importeNeto": 8.7, "creditoFiscal": 1.13}',
    '{"idcompra": 2, "totalFact": "6414.70"}',
    '{"idcompra": 3, "moneda": "BOB", "razonSocialProv": "A\\u00d1"}',
    '{"IDCOMPRA": 4, "numfact": 9}',
    '{"idcompra": 5, "nitProv": 1',
    '{"idcompra": 6, "razonSocialProv": 123}',
    None,
    '{"idcompra": 8} tail',
]


def _messages(spark):
    rows = [{"value": None if r is None else r.encode("utf-8"), "topic": "t", "partition": 0,
             "offset": i, "timestamp": dt.datetime(2024, 1, 1, 0, i)} for i, r in enumerate(RAW)]
    return table(spark, "compra_eventos", rows)


def test_permissive_decoding(spark):
    rows = decode_purchase_events(_messages(spark)).collect()
    assert rows[0].razonSocialProv == "Ñandú" and rows[0].totalFact == 10.0
    assert rows[1].idcompra == 2 and rows[1].totalFact is None
    assert rows[2].idcompra == 3 and rows[2].razonSocialProv == "AÑ"
    assert rows[3].idcompra is None and rows[3].numfact == 9
    for i in (4, 6, 7):
        assert all(v is None for v in rows[i]), i
    assert rows[5].idcompra == 6 and rows[5].razonSocialProv is None


def test_quarantine_sets_aside_bad_messages_only(spark):
    bad = sorted(r.offset for r in purchase_events_quarantine(_messages(spark)).collect())
    assert bad == [1, 4, 5, 6, 7]


def test_only_strict_json_objects_are_decoded(spark):
    # Made-up messages: two objects, stray text, single quotes, numbers as names,
    # an array, and text that closes the surrounding object itself.
    raw = ['{"idcompra":2}{"idcompra":3}', '{"idcompra":4} x }', "{'idcompra': 1}", '{"idcompra":NaN}',
           '{"idcompra":1},"x":2', '{"idcompra":9},"_message":{"idcompra":10}', '{"idcompra":1},"x":0} {',
           '[{"idcompra":5}]', '{"idcompra":6}} {"a":{"idcompra":7}', '5', 'null', '']
    rows = [{"value": r.encode(), "topic": "t", "partition": 0, "offset": i} for i, r in enumerate(raw)]
    messages = table(spark, "compra_eventos", rows)
    assert all(v is None for row in decode_purchase_events(messages).collect() for v in row)
    assert purchase_events_quarantine(messages).count() == len(raw)


def test_amounts_written_as_text_are_not_numbers(spark):
    rows = [{"value": f'{{"idcompra":1,"totalFact":"{v}"}}'.encode(), "offset": i}
            for i, v in enumerate(("NaN", "Infinity", "12.5"))]
    found = decode_purchase_events(table(spark, "compra_eventos", rows)).collect()
    assert [(r.idcompra, r.totalFact) for r in found] == [(1, None)] * 3


def test_published_values_decode_back_to_the_invoices(spark):
    compra = table(spark, "compra", [
        {"idcompra": 1, "idPuntoVenta": 2, "nitProv": 3, "razonSocialProv": "ÑANDÚ \"S.A.\"",
         "numfact": 4, "fechaProv": dt.date(2024, 2, 29), "totalFact": D("1500.00"),
         "importeNeto": D("0.10"), "creditoFiscal": D("195.05")},
        {"idcompra": None, "razonSocialProv": None, "totalFact": None},
        {"idcompra": 1, "idPuntoVenta": 2, "nitProv": 3, "razonSocialProv": "ÑANDÚ \"S.A.\"",
         "numfact": 4, "fechaProv": dt.date(2024, 2, 29), "totalFact": D("1500.00"),
         "importeNeto": D("0.10"), "creditoFiscal": D("195.05")}])
    values = purchase_event_values(compra)
    messages = values.selectExpr("CAST(value AS BINARY) AS value")
    decoded = [tuple(r) for r in decode_purchase_events(messages).collect()]
    expected = [(r.idcompra, r.idPuntoVenta, r.nitProv, r.razonSocialProv, r.numfact,
                 None if r.fechaProv is None else r.fechaProv.isoformat(),
                 *[None if v is None else float(v)
                   for v in (r.totalFact, r.importeNeto, r.creditoFiscal)])
                for r in compra.collect()]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)


def test_publish_round_trip_over_odd_rows(spark, data_root):
    import os
    from ledgerlake import jobs
    folder = os.path.join(data_root, "odd")
    published = jobs.publish_purchase_events(spark, folder)
    decoded = decode_purchase_events(published.selectExpr("CAST(value AS BINARY) AS value"))
    compra = jobs.SourceTables(spark, folder)["compra"].selectExpr(
        "idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "numfact",
        "date_format(fechaProv, 'yyyy-MM-dd') AS fechaProv", "CAST(totalFact AS DOUBLE)",
        "CAST(importeNeto AS DOUBLE)", "CAST(creditoFiscal AS DOUBLE)")
    assert decoded.exceptAll(compra).count() == 0 and compra.exceptAll(decoded).count() == 0
