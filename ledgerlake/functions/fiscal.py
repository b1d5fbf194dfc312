"""Tax rules on amounts (Bolivian VAT and transaction tax)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction tax (IT) rate on gross sales.
TRANSACTION_TAX_RATE = Decimal("0.03")
# VAT rate embedded in a purchase invoice's net amount (credit = 13% of net).
VAT_RATE = Decimal("0.13")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal money value."""
    return _col(c).cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column | str, dtype: str | None = None) -> Column:
    """``coalesce(c, 0)`` with an optional cast first."""
    c = _col(c)
    if dtype:
        c = c.cast(dtype)
    return F.coalesce(c, F.lit(0).cast(dtype) if dtype else F.lit(0))


def transaction_tax(amount: Column | str) -> Column:
    """3% transaction tax, exact (no rounding per sale)."""
    return _col(amount) * F.lit(TRANSACTION_TAX_RATE)


def vat_credit_expected(net: Column | str) -> Column:
    """13% of the net amount, rounded to cents, halves away from zero."""
    return F.round(_col(net) * F.lit(VAT_RATE), 2).cast("decimal(18,2)")


def filing_status(cancelado: Column | str, pago: Column | str) -> Column:
    """'aprobado' when settled, else 'enviado' when something was paid,
    else 'borrador'. A null flag or amount fails its test."""
    return (F.when(_col(cancelado).cast("int") == 1, F.lit("aprobado"))
            .when(_col(pago) > 0, F.lit("enviado"))
            .otherwise(F.lit("borrador")))
