"""Matching without a common key, against going through all pairs."""

import datetime as dt
import random
import unicodedata
from collections import Counter
from decimal import Decimal as D

from ledgerlake import jobs
from ledgerlake.plans.matching import invoice_payment_matches, supplier_name_groups
from ledgerlake.sources import SourceTables

from .builders import Tables


def expected_matches(purchases, owners, payments):
    fits = {}
    by_company = {}
    for p in payments:
        if None not in (p["iddetalle"], p["fecha"], p["idempresa"], p["monto_percibido"], p["tipo_transaccion"]) \
                and p["tipo_transaccion"].upper() == "COMPRA":
            by_company.setdefault(p["idempresa"], []).append(p)
    for i in purchases:
        if None in (i["idcompra"], i["fechaProv"], i["totalFact"]):
            continue
        for p in by_company.get(owners.get(i["idPuntoVenta"]), []):
            days, off = (p["fecha"].date() - i["fechaProv"]).days, abs(p["monto_percibido"] - i["totalFact"])
            if 0 <= days <= 30 and off <= i["totalFact"] / 100:
                pair = i["idcompra"], p["iddetalle"]
                fits[pair] = min(fits.get(pair, (off, days)), (off, days))
    taken, out = (set(), set()), set()
    for (off, days), (i, p) in sorted((v, k) for k, v in fits.items()):
        if i not in taken[0] and p not in taken[1]:
            taken[0].add(i)
            taken[1].add(p)
            out.add((i, p, off, days))
    return out


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_matches_equal_going_through_all_pairs(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    owners = {r.idPuntoVenta: r.idEmpresa for r in t["puntoventa"].collect()}
    got = [tuple(r) for r in jobs.invoice_payment_matches(spark, sf_dir).collect()]
    assert got and len(got) == len(set(got))
    assert set(got) == expected_matches(rows_of(t["compra"]), owners, rows_of(t["bancarizacion_detalle"]))


def test_matches_among_many_close_amounts(spark):
    draw, start = random.Random(3), dt.date(2023, 12, 20)
    purchases = [{"idcompra": draw.randint(1, 90), "idPuntoVenta": draw.choice([1, 1, 2]),
                  "fechaProv": start + dt.timedelta(draw.randint(0, 40)),
                  "totalFact": draw.choice([D(0), D("-5"), D("0.01"), D(100) + draw.randint(-2, 2), None])}
                 for _ in range(150)]
    payments = [{"iddetalle": draw.randint(1, 90), "idempresa": draw.choice([7, 7, 8, None]),
                 "tipo_transaccion": draw.choice(["COMPRA", "compra", "VENTA", None]),
                 "fecha": dt.datetime.combine(start, dt.time(23, 59)) + dt.timedelta(draw.randint(0, 60)),
                 "monto_percibido": draw.choice([D(0), D("0.01"), D("99.00"), D("101.00"), D(100), D("102.01")])}
                for _ in range(150)]
    t = Tables(spark, compra=purchases, bancarizacion_detalle=payments,
               puntoventa=[{"idPuntoVenta": 1, "idEmpresa": 7}, {"idPuntoVenta": 2, "idEmpresa": 8}])
    got = {tuple(r) for r in invoice_payment_matches(t["compra"], t["puntoventa"], t["bancarizacion_detalle"]).collect()}
    assert got == expected_matches(purchases, {1: 7, 2: 8}, rows_of(t["bancarizacion_detalle"])) and len(got) > 20


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected_groups(spellings):
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", s.lower()) if unicodedata.category(c) in
                             ("Ll", "Lu", "Lo", "Lm", "Lt", "Nd"))
    out = set()
    for nit in {n for n, _ in spellings}:
        names = [s for n, s in spellings if n == nit]
        group = {s: s for s in names}
        for a in names:
            for b in names:
                x, y = bare(a), bare(b)
                if a < b and (x == y or abs(len(x) - len(y)) <= max(len(x), len(y)) // 10
                              and distance(x, y) <= max(len(x), len(y)) // 10):
                    low, high = sorted((group[a], group[b]))
                    group = {s: low if g == high else g for s, g in group.items()}
        out |= {(nit, s, group[s], spellings[nit, s]) for s in names}
    return out


def test_name_groups_equal_comparing_all_names(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("abcdeñ 1.", k=draw.choice([3, 8, 10, 19, 20, 45, 210]))) for _ in range(12)]
    rows = [(5, "..."), (5, " -"), (5, "Ñandú S.A."), (5, "NANDU SA"), (6, "NANDU SA"), (None, "x"), (5, None)]
    for name in names:
        for _ in range(12):
            letters = list(name)
            for _ in range(draw.randint(0, len(name) // 8 + 1)):
                at = draw.randrange(len(letters) + 1)
                letters[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "É", " "])
            name = "".join(letters) if draw.random() < 0.5 else name
            rows.append((draw.choice([5, 5, 6]), "".join(letters)))
    registers = [spark.createDataFrame(part, "nitProv long, razonSocialProv string") for part in (rows, rows[:40])]
    counts = Counter(r for r in rows + rows[:40] if None not in r)
    got = [tuple(r) for r in supplier_name_groups(*registers).collect()]
    assert len(got) == len(counts) and set(got) == expected_groups(counts)


def test_given_suppliers_are_grouped(spark, sf_dir):
    got = [tuple(r) for r in jobs.supplier_name_groups(spark, sf_dir).collect()]
    counts = {(n, s): c for n, s, _, c in got}
    assert len(counts) == len(got) and set(got) == expected_groups(counts)
