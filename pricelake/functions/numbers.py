"""Locale-aware reading of numbers written as text.

A cell becomes a number only when its whole text has the declared shape:
``try_cast`` alone would accept text such as ``12d`` or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thousands-group separators of each declared locale, as a regex character class.
_GROUPS = {
    "space": "[  ]",
    "comma": ",",
    "dot": r"\.",
    "none": None,
}
_DECIMALS = {"comma": ",", "dot": r"\."}


def number_shape(thousands: str, decimal: str, percent: bool = False) -> str:
    """Regex for: optional sign, plain or grouped digits, optional decimals, optional percent."""
    group = _GROUPS[thousands]
    dec = _DECIMALS[decimal]
    digits = r"\d+" if group is None else rf"(?:\d{{1,3}}(?:{group}\d{{3}})+|\d+)"
    tail = "%?" if percent else ""
    return rf"^[+-]?{digits}(?:{dec}\d+)?{tail}$"


def to_number(col: Column, thousands: str = "comma", decimal: str = "dot",
              percent: bool = False) -> Column:
    """Parse text under a locale; text of another shape gives null."""
    text = F.trim(col)
    plain = F.regexp_replace(text, "%$", "") if percent else text
    group = _GROUPS[thousands]
    if group is not None:
        plain = F.regexp_replace(plain, group, "")
    if decimal == "comma":
        plain = F.regexp_replace(plain, ",", ".")
    ok = text.rlike(number_shape(thousands, decimal, percent))
    return F.when(ok, F.regexp_replace(plain, r"^\+", "").try_cast("double"))


def number_ok(col: Column, thousands: str = "comma", decimal: str = "dot", percent: bool = False) -> Column:
    return F.coalesce(F.trim(col).rlike(number_shape(thousands, decimal, percent)), F.lit(False))


def loose_number(col: Column) -> Column:
    """Commas, white space, a leading '+' and a trailing '%' removed; then a plain decimal."""
    text = F.regexp_replace(F.regexp_replace(col, r"[,\s ]", ""), r"^\+|%$", "")
    return F.when(text.rlike(r"^-?\d+(?:\.\d+)?$"), text.try_cast("double"))
