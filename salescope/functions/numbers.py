"""Numeric expressions: text measures, guarded division, rounding, tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal number text may contain: digits, sign, point, exponent
# mark and surrounding white space.
NUMBER_CHARS = "0123456789.+-eE \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_null_text(text: Column | str) -> Column:
    """Text read as a finite double; NULL for junk, empty or non-finite text.

    Accepted: optional sign, digits with an optional point, optional exponent,
    optionally padded by white space. Restricting the characters first keeps
    forms a plain cast would accept (``Infinity``, ``NaN``, ``1d``, hex) out,
    and is cheaper than a regular expression; the cast checks the structure.
    """
    t = _col(text)
    value = F.when(F.translate(t, NUMBER_CHARS, "") == "", t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def read_number(text: Column | str) -> Column:
    """Exported measure text as a number; unreadable text and NULL give 0."""
    return F.coalesce(number_or_null_text(text), F.lit(0.0))


def is_unreadable_number(text: Column | str) -> Column:
    """True for non-NULL text that is not a finite decimal number."""
    return _col(text).isNotNull() & number_or_null_text(text).isNull()


def nan_to_null(c: Column | str) -> Column:
    """Missing values written as NaN by pandas-style exporters become NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(a: Column | str, b: Column | str, mul: float = 1.0) -> Column:
    """``a / b * mul``; 0 when ``b`` is 0 or either side is NULL."""
    q = F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")), F.lit(0.0))
    return q * F.lit(mul) if mul != 1.0 else q


def safe_pct(a: Column | str, b: Column | str) -> Column:
    """``a / b * 100``; NULL when ``b`` is 0 or NULL (an undefined share)."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double")) * F.lit(100.0)


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with ties to the even digit (6.25 -> 6.2)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def tier(value: Column | str, bounds: Sequence[float], values: Sequence, otherwise) -> Column:
    """Strict ``>`` ladder: the first bound that ``value`` exceeds picks its value."""
    expr = None
    for bound, out in zip(bounds, values):
        cond = _col(value) > F.lit(bound)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr.otherwise(F.lit(otherwise))
