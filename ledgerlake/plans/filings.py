"""Filings of client companies: fiscal years, monthly VAT returns, purchase books.

Invoices and sales belong to the company that owns their point of sale. They are
summed per company and period before anything else happens, so a company with very
many invoices costs one row per map task and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SPANISH_MONTHS
from ..operators import keep_first_by_key, stored_lookup, with_sequence_ids
from ..schemas import MONEY, SUM_MONEY
from ..session import reclaimed_scratch

BOOK_AMOUNTS = {"totalFact": "total_factura", "totalIce": "total_ice", "importexecto": "importe_exento",
                "descuentos": "descuentos", "importeNeto": "importe_neto", "creditoFiscal": "credito_fiscal"}


def _owners(points_of_sale: DataFrame) -> DataFrame:
    return points_of_sale.where("idEmpresa is not null").select(
        "idPuntoVenta", F.col("idEmpresa").alias("id_empresa"))


def _monthly_activity(sales: DataFrame, purchases: DataFrame, points_of_sale: DataFrame) -> DataFrame:
    """Sales, VAT debit, purchases and VAT credit per company and month (``mes``, its
    first day). Rows that repeat exactly count once; undated ones don't count."""
    owners = _owners(points_of_sale)
    amount = lambda c: (F.lit(0) if c is None else F.coalesce(c, F.lit(0))).cast(MONEY)
    names = ["total_ventas", "debito_fiscal", "total_compras", "credito_fiscal"]
    sides = [(sales, "fechaCliente", ["importeTotal", "debitofiscal", None, None]),
             (purchases, "fechaProv", [None, None, "totalFact", "creditoFiscal"])]
    rows = [side.where(F.col(day).isNotNull()).distinct().join(owners, "idPuntoVenta").select(
        "id_empresa", F.trunc(day, "month").alias("mes"),
        *[amount(c and F.col(c)).alias(name) for c, name in zip(columns, names)])
        for side, day, columns in sides]
    return (rows[0].unionByName(rows[1]).groupBy("id_empresa", "mes")
            .agg(*[F.sum(name).cast(SUM_MONEY).alias(name) for name in names]))


def closing_month(text: Column | str) -> Column:
    """Month 1-12 of a year-end month written as a Spanish name in any case or as a
    number, outer blanks ignored; null for any other text."""
    bare = F.lower(F.trim(text))
    number = F.when(bare.rlike(r"^[0-9]+\z"), bare.try_cast("int"))
    named = F.array_position(F.array(*[F.lit(m.lower()) for m in SPANISH_MONTHS]), bare)
    return F.when(number.between(1, 12), number).when(named > 0, named).cast("int")


def fiscal_year_totals(sales: DataFrame, purchases: DataFrame, points_of_sale: DataFrame,
                       companies: DataFrame) -> DataFrame:
    """Sales, purchases and VAT per company and fiscal year.

    A year ends with the company's closing month and is named after the calendar year
    in which it does. Of several closing months on record the latest in the year
    counts; without one it is December.
    """
    closing = (companies.groupBy(F.col("idempresa").alias("id_empresa"))
               .agg(F.max(closing_month("mesCierre")).alias("_closing")))
    dated = (_monthly_activity(sales, purchases, points_of_sale).join(closing, "id_empresa", "left")
             .withColumn("_closing", F.coalesce("_closing", F.lit(12)))
             .withColumn("gestion", F.year("mes") + (F.month("mes") > F.col("_closing")).cast("int")))
    last = F.make_date("gestion", F.col("_closing"), F.lit(1))
    amounts = ["total_ventas", "debito_fiscal", "total_compras", "credito_fiscal"]
    return (dated.groupBy("id_empresa", "gestion", "_closing")
            .agg(*[F.sum(c).cast(SUM_MONEY).alias(c) for c in amounts])
            .select("id_empresa", "gestion", F.add_months(last, -11).alias("fecha_inicio"),
                    F.last_day(last).alias("fecha_fin"), *amounts))


def monthly_vat_returns(sales: DataFrame, purchases: DataFrame, points_of_sale: DataFrame) -> DataFrame:
    """VAT due per company and month, with unused credit carried to the next return.

    The credit left after a month is the running sum of credit less debit, raised by
    the lowest value below zero that it has had so far: that much was paid as tax.
    Windows run over one row per company and month.
    """
    months = Window.partitionBy("id_empresa").orderBy("mes")
    surplus = F.sum(F.col("credito_fiscal") - F.col("debito_fiscal")).over(months)
    balance = (_monthly_activity(sales, purchases, points_of_sale).withColumn("_surplus", surplus)
               .withColumn("saldo_siguiente", F.col("_surplus") - F.least(F.min("_surplus").over(months), F.lit(0)))
               .withColumn("saldo_anterior", F.coalesce(F.lag("saldo_siguiente").over(months), F.lit(0))))
    due = F.col("saldo_siguiente") - F.col("saldo_anterior") - F.col("credito_fiscal") + F.col("debito_fiscal")
    return balance.select("id_empresa", F.year("mes").alias("anio"), F.month("mes").alias("mes"),
                          *[F.col(c).cast(SUM_MONEY).alias(c) for c in
                            ("debito_fiscal", "credito_fiscal", "saldo_anterior", "saldo_siguiente")],
                          due.cast(SUM_MONEY).alias("impuesto_a_pagar"))


def write_purchase_books(purchases: DataFrame, points_of_sale: DataFrame, books: str, set_aside: str) -> None:
    """Write every company's monthly purchase book to ``books``, and the invoices that
    fit no book, with the reason, to ``set_aside``.

    A book has one line per invoice id, numbered by day and id. Lines are numbered
    through one sorted table of all books, less what comes before each book, so a
    large book is not gathered in one task.
    """
    with reclaimed_scratch(purchases.sparkSession):
        invoices = keep_first_by_key(purchases.where("idcompra is not null"), "idcompra")
        owned = stored_lookup(invoices.join(_owners(points_of_sale), "idPuntoVenta", "left"), "book-invoices")
        reason = (F.when(F.col("id_empresa").isNull(), F.lit("no company owns the point of sale"))
                  .when(F.col("fechaProv").isNull(), F.lit("no invoice date")))
        owned.withColumn("reason", reason).where("reason is not null").write.mode("overwrite").parquet(set_aside)
        book = ["id_empresa", "gestion", "periodo"]
        lines = owned.where("id_empresa is not null and fechaProv is not null").select(
            "id_empresa", F.year("fechaProv").alias("gestion"), F.month("fechaProv").alias("periodo"),
            "idcompra", F.col("fechaProv").alias("fecha"), F.col("nitProv").alias("nit_proveedor"),
            F.col("razonSocialProv").alias("razon_social"), "numfact",
            *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(name) for c, name in BOOK_AMOUNTS.items()])
        numbered = with_sequence_ids(lines, [*book, "fecha", "idcompra"], "_line", tie_break_all=False)
        before = numbered.groupBy(*book).agg((F.min("_line") - 1).alias("_before"))
        (numbered.join(before, book)
         .select(*book, (F.col("_line") - F.col("_before")).alias("linea"), *lines.columns[3:])
         .write.mode("overwrite").parquet(books))
