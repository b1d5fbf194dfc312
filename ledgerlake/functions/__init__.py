"""Column expressions for the accounting rules (dates, months, names, taxes).

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from .dates import (calendar_month, date_key, date_key_from_parts, english_month_name,
                    fact_month, is_canonical_month, month_start)
from .text import bank_tax_id, full_name, supplier_name_key
from .fiscal import filing_status, money, transaction_tax, vat_credit_expected, zero_if_null

__all__ = [
    "calendar_month", "date_key", "date_key_from_parts", "english_month_name", "fact_month",
    "is_canonical_month", "month_start", "bank_tax_id", "full_name", "supplier_name_key",
    "filing_status", "money", "transaction_tax", "vat_credit_expected", "zero_if_null",
]
