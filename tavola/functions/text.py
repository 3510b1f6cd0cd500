"""Cleaning of dirty text columns.

All helpers return Columns made of built-in expressions, so they run inside
whole-stage generated code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that operational feeds use to mean "no value" (compared trimmed, case-insensitive).
MISSING_MARKERS = ("", "null", "nan")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker(c: Column | str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """True when the value is NULL or, trimmed and lower-cased, one of ``markers``."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(list(markers))


def null_if_marker(c: Column | str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """The trimmed text, or NULL when the value is a missing-value marker."""
    c = _col(c)
    return F.when(~is_marker(c, markers), F.trim(c))


def canonical_choice(c: Column | str, allowed: Iterable[str]) -> Column:
    """The allowed spelling matching the trimmed value ignoring case, else NULL."""
    c = _col(c)
    key = F.lower(F.trim(c))
    out = None
    for value in allowed:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def digits_to_int(c: Column | str) -> Column:
    """All ASCII digits of the text concatenated, as an int; NULL without digits."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits).try_cast("int")


def parse_number(c: Column | str, unit: str | None = None) -> Column:
    """A decimal number after removing ``unit`` and trimming; anything else is NULL.

    Texts such as 'NaN' or 'Infinity' are not numbers here.
    """
    text = _col(c)
    if unit:
        text = F.replace(text, F.lit(unit), F.lit(""))
    text = F.trim(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def is_number(c: Column | str, unit: str | None = None) -> Column:
    text = _col(c)
    if unit:
        text = F.replace(text, F.lit(unit), F.lit(""))
    return F.coalesce(F.trim(text).rlike(_NUMBER), F.lit(False))


def parse_timestamp(c: Column | str) -> Column:
    """The trimmed text read as 'yyyy-MM-dd HH:mm:ss' (no zone); NULL otherwise."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def int_list(c: Column | str, sep: str = ",") -> Column:
    """Split a packed list at ``sep``; trimmed integer parts as array<int>.

    Parts that are not integers are dropped; NULL input gives NULL.
    """
    parts = F.transform(F.split(_col(c), sep), lambda p: F.trim(p))
    kept = F.filter(parts, lambda p: p.rlike(_INTEGER))
    return F.transform(kept, lambda p: p.try_cast("int"))


def all_integers(c: Column | str, sep: str = ",") -> Column:
    """True when every part of the packed list is an integer."""
    parts = F.transform(F.split(_col(c), sep), lambda p: F.trim(p))
    return F.forall(parts, lambda p: p.rlike(_INTEGER))


def split_into(c: Column | str, sep: str, n: int) -> list[Column]:
    """Split at ``sep`` into at most ``n`` parts; the last part keeps the rest.

    Missing parts are NULL (no index error on short input).
    """
    parts = F.split(_col(c), sep, n)
    return [F.get(parts, i) for i in range(n)]


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")
