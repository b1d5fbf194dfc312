"""Records that belong together without a common key: invoices with the bank payments
that settled them, and spellings of one supplier's name."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import materialize
from ..operators.groups import best_first_matches, connected_groups
from ..schemas import MONEY

# A payment may come this many days after the invoice and be off by this share.
PAYMENT_DAYS, PAYMENT_TOLERANCE = 30, "0.01"
# Characters of a name per typing slip allowed, and of a piece that slips leave whole.
NAME_LENGTH_PER_SLIP, PIECE = 10, 5


def _amount_step(amount: Column) -> Column:
    """Number of the 2% step that a positive amount lies in; one step of its own for 0."""
    return F.when(amount > 0, F.floor(F.ln(amount.cast("double")) / 0.02)).otherwise(F.lit(-(1 << 40)))


def payment_candidates(purchases: DataFrame, points_of_sale: DataFrame, payments: DataFrame) -> DataFrame:
    """``(idcompra, iddetalle, diferencia, dias)`` of all invoices and payments that fit.

    Both sides are cut into periods of days and steps of amounts, so that a payment is
    compared only with the company's invoices of about its day and amount.
    """
    tolerance = F.lit(PAYMENT_TOLERANCE).cast("decimal(3,2)")
    invoices = (purchases.select("idcompra", "idPuntoVenta", "fechaProv", "totalFact").dropna().distinct()
                .where("totalFact >= 0")
                .join(points_of_sale.select("idPuntoVenta", F.col("idEmpresa").alias("idempresa")), "idPuntoVenta")
                .withColumn("_off", F.col("totalFact") * tolerance))
    period = lambda day: F.floor(F.unix_date(day) / (PAYMENT_DAYS + 1))
    span = lambda a, b: F.explode(F.array_distinct(F.array(a, b)))
    low, high = (_amount_step(F.col("totalFact") + sign * F.col("_off")) for sign in (-1, 1))
    asked = (invoices.withColumn("_period", span(period(F.col("fechaProv")),
                                                 period(F.date_add("fechaProv", PAYMENT_DAYS))))
             .withColumn("_step", F.explode(F.sequence(low, high))))
    paid = (payments.where(F.upper("tipo_transaccion") == "COMPRA")
            .select("iddetalle", "idempresa", F.to_date("fecha").alias("_paid"), "monto_percibido").dropna().distinct()
            .withColumn("_period", period(F.col("_paid"))).withColumn("_step", _amount_step(F.col("monto_percibido"))))
    off, days = F.abs(F.col("monto_percibido") - F.col("totalFact")), F.datediff("_paid", "fechaProv")
    fits = (asked.join(paid, ["idempresa", "_period", "_step"])
            .where(days.between(0, PAYMENT_DAYS) & (off <= F.col("_off"))))
    closest = fits.groupBy("idcompra", "iddetalle").agg(
        F.min(F.struct(off.cast(MONEY).alias("diferencia"), days.alias("dias"))).alias("_best"))
    return closest.select("idcompra", "iddetalle", "_best.*")


def invoice_payment_matches(purchases: DataFrame, points_of_sale: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices matched one to one with payments, the closest amounts and days first."""
    return best_first_matches(payment_candidates(purchases, points_of_sale, payments),
                              "idcompra", "iddetalle", ["diferencia", "dias"])


@cache
def _accented() -> dict[str, str]:
    """Each lower-case letter that Unicode composes of a plain letter and marks, up to
    the end of its alphabetic blocks."""
    plain = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0x80, 0x2000)
             if unicodedata.category(chr(c)) == "Ll"}
    return {letter: bare for letter, bare in plain.items() if letter != bare}


def bare_name(name: Column | str) -> Column:
    """Letters and digits of a name, in lower case and without accents."""
    table = _accented()
    letters = F.translate(F.lower(name), "".join(table), "".join(table.values()))
    return F.regexp_replace(letters, r"[^\p{L}\p{Nd}]", "")


def _slips(longer: Column) -> Column:
    return F.floor(F.char_length(longer) / NAME_LENGTH_PER_SLIP).cast("int")


def alike_names(names: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between ``names(nit, bare, id)`` of one tax id that differ by at
    most one slip per ten characters of the longer name.

    k slips leave one of k + 1 equal parts of the longer name whole, at most k places
    from where it was. The start of every part is looked up among the pieces of that
    length of the other names, and only names that share one there are compared.
    """
    k = _slips(F.col("bare"))
    parts = names.where(k > 0).select("nit", "id", "bare", k.alias("k"), F.explode(F.transform(
        F.sequence(F.lit(0), k), lambda i: F.floor(i * F.char_length("bare") / (k + 1)))).alias("at"))
    parts = parts.withColumn("piece", F.substring("bare", F.col("at") + 1, F.lit(PIECE)))
    pieces = (names.where(F.char_length("bare") >= PIECE)
              .select("nit", F.col("id").alias("other"), F.col("bare").alias("shorter"), F.explode(F.sequence(
                  F.lit(0), F.char_length("bare") - PIECE)).alias("there"))
              .withColumn("piece", F.substring("shorter", F.col("there") + 1, F.lit(PIECE))))
    size = lambda c: F.char_length(c)
    near = (parts.join(pieces, ["nit", "piece"])
            .where((F.col("id") != F.col("other")) & (F.abs(F.col("at") - F.col("there")) <= F.col("k"))
                   & (size("shorter") <= size("bare")) & (size("bare") - size("shorter") <= F.col("k"))))
    return (near.select("id", "other", "bare", "shorter", "k").distinct()
            .where(F.levenshtein("bare", "shorter") <= F.col("k")).select(F.col("id").alias("a"), F.col("other").alias("b")))


def supplier_name_groups(*registers: DataFrame) -> DataFrame:
    """Each supplier tax id and spelling with the smallest spelling of the same name.

    Spellings with equal letters and digits are one name, as are names linked by typing
    slips. Rows are counted per spelling first, so a supplier with very many invoices
    is as cheap as any.
    """
    spellings = None
    for rows in registers:
        counted = rows.select("nitProv", "razonSocialProv").dropna().groupBy("nitProv", "razonSocialProv").count()
        spellings = counted if spellings is None else spellings.unionByName(counted)
    spellings = materialize(spellings.groupBy(F.col("nitProv").alias("nit"), F.col("razonSocialProv").alias("grafia"))
                            .agg(F.sum("count").alias("filas")).withColumn("bare", bare_name("grafia")))
    names = spellings.select("nit", "bare").distinct().withColumn("id", F.struct("nit", "bare"))
    groups = connected_groups(names, alike_names(names), "id").select("nit", "bare", "group")
    grouped = spellings.join(groups, ["nit", "bare"])
    shown = grouped.groupBy("group").agg(F.min("grafia").alias("razon_social"))
    return grouped.join(shown, "group").select(F.col("nit").alias("nit_proveedor"), "grafia", "razon_social", "filas")
