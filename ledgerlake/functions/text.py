"""Text rules: supplier and bank matching keys, staff names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import BANK_TAX_ID_COLLATION, NAME_COLLATION


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def supplier_name_key(name: Column | str) -> Column:
    """Supplier legal name under case- and accent-insensitive comparison.

    Two spellings are the same supplier when they differ only in case or
    accents (so "Ñ" equals "n"); blanks, dots and other characters count. The
    collation also takes some of those for each other (typographic and plain
    apostrophes, a raised 2 and a 2), so the name's characters other than letters
    are added in hexadecimal digits, which it compares exactly.
    """
    others = F.regexp_replace(_col(name), r"[\p{Lu}\p{Ll}\p{Lt}]\p{M}*", "a")
    return F.collate(F.concat(_col(name), F.lit(" "), F.hex(others)), NAME_COLLATION)


def bank_tax_id(text: Column | str) -> Column:
    """Bank tax id under the bank collation: case, accents and trailing blanks
    are ignored, "ñ" stays distinct from "n" and leading blanks count."""
    return F.collate(_col(text), BANK_TAX_ID_COLLATION)


def full_name(fullname: Column | str, paterno: Column | str, materno: Column | str,
              nombre: Column | str) -> Column:
    """Stored full name, else ``paterno materno nombre``.

    A missing maternal name reads as empty (leaving two blanks); a missing
    paternal or given name makes the built name null, as ``concat`` does.
    """
    built = F.concat(_col(paterno), F.lit(" "), F.coalesce(_col(materno), F.lit("")),
                     F.lit(" "), _col(nombre))
    return F.coalesce(_col(fullname), built)
