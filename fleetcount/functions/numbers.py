"""Parsing form text and JSON values into 32-bit integers, on the JVM side."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) beside its ASCII equivalent, built by rule."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 127 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


# A form integer: optional white space, optional sign, decimal digits of any script.
_FORM_INTEGER = r"(?U)^\s*[+-]?\d+\s*$"
# One trailing dot followed only by zeros and white space, which integer fields forgive ("12.0").
_TRAILING_ZERO_FRACTION = r"(?U)\.0*\s*$"


def form_int32(text) -> Column:
    """Read submitted form text as a 32-bit integer; null when it is not one.

    ``"12"``, ``" 012 "``, ``"12.0"``, ``"-1"`` and full-width ``"１２"`` are integers;
    ``"12.5"``, ``"1e3"``, ``"abc"``, ``""``, null and ``"2147483648"`` are not.
    """
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(t, _TRAILING_ZERO_FRACTION, "")
    src, dst = _unicode_digit_table()
    ascii_digits = F.trim(F.regexp_replace(F.translate(stripped, src, dst), r"(?U)\s+", ""))
    return F.when(stripped.rlike(_FORM_INTEGER), ascii_digits.try_cast("int"))


_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_int32(v, path: str) -> Column:
    """A JSON field as a 32-bit integer when it is a JSON integer or text of ASCII digits with
    an optional sign; null otherwise (fractions, exponents, booleans, out of range)."""
    field = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    as_text = F.try_variant_get(v, path, "string")
    return (
        F.when(kind.isin(*_INT_TYPES), F.try_variant_get(v, path, "int"))
        .when((kind == "STRING") & as_text.rlike(r"^[+-]?[0-9]+$"), as_text.try_cast("int"))
    )


def variant_has(v, path: str) -> Column:
    """True when the JSON object has the key, even if its value is null."""
    return F.variant_get(v, path, "variant").isNotNull()
