"""Lenient casts from staging text to typed values.

Staging tables hold every field as text exactly as it was received.  These
casts decide what counts as a valid value; a value that fails becomes NULL and
never raises, so one bad field does not stop a load.  All of them are built
from Spark expressions (``rlike`` guards around ``try_cast`` /
``try_to_date``), so they stay inside whole-stage code generation.

Rules, applied after trimming spaces:

* int: optional sign and digits, within the 32-bit range (``'07'`` is 7;
  ``'12.0'``, ``'1.5'`` and ``''`` fail).
* date: ``YYYY-MM-DD`` optionally followed by ``T`` or a space and a time;
  ``YYYYMMDD``; ``M/D/YYYY`` with one- or two-digit month and day.  Impossible
  dates such as ``2026-02-30`` fail.
* number: decimal or exponent notation with a finite value; ``NaN``,
  ``Infinity`` and hex fail.  The value passes through a double and is rounded
  to the target scale, failing when out of range.
* boolean: ``true`` / ``false`` in any case, or integer text (0 is false,
  any other integer true); ``yes`` fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
COMPACT_DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after trimming."""
    t = trimmed(c)
    return t.isNull() | (t == "")


def lenient_int(c: Column | str) -> Column:
    """Integer text to ``int``; NULL when it is not a plain 32-bit integer."""
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def lenient_long(c: Column | str) -> Column:
    """The lenient int rule, widened to ``bigint`` for keys."""
    return lenient_int(c).cast("bigint")


def lenient_date(c: Column | str) -> Column:
    """Date text in one of the accepted layouts to ``date``; NULL otherwise."""
    t = trimmed(c)

    def canonical(y: Column, m: Column, d: Column) -> Column:
        return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))

    iso = canonical(
        F.regexp_extract(t, ISO_DATE_PATTERN, 1),
        F.regexp_extract(t, ISO_DATE_PATTERN, 2),
        F.regexp_extract(t, ISO_DATE_PATTERN, 3),
    )
    compact = canonical(
        F.regexp_extract(t, COMPACT_DATE_PATTERN, 1),
        F.regexp_extract(t, COMPACT_DATE_PATTERN, 2),
        F.regexp_extract(t, COMPACT_DATE_PATTERN, 3),
    )
    us = canonical(
        F.regexp_extract(t, US_DATE_PATTERN, 3),
        F.regexp_extract(t, US_DATE_PATTERN, 1),
        F.regexp_extract(t, US_DATE_PATTERN, 2),
    )
    text = (
        F.when(t.rlike(ISO_DATE_PATTERN), iso)
        .when(t.rlike(COMPACT_DATE_PATTERN), compact)
        .when(t.rlike(US_DATE_PATTERN), us)
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def lenient_double(c: Column | str) -> Column:
    """Decimal or exponent text to a finite ``double``; NULL otherwise."""
    t = trimmed(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def lenient_decimal(c: Column | str, precision: int = 38, scale: int = 20) -> Column:
    """Number text through ``double`` to ``decimal(precision, scale)``.

    Rounds to the target scale; a value out of range gives NULL.
    """
    return lenient_double(c).try_cast(DecimalType(precision, scale))


def lenient_boolean(c: Column | str) -> Column:
    """``true``/``false`` in any case, or integer text (nonzero is true)."""
    t = trimmed(c)
    low = F.lower(t)
    return (
        F.when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(t.rlike(INT_PATTERN), ~t.rlike(r"^[+-]?0+$"))
    )


def lenient_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or ``T`` in place of the space) to ``timestamp_ntz``.

    Empty, NULL or unparsable text gives NULL.
    """
    t = trimmed(c)
    day = F.try_to_date(F.regexp_extract(t, TIMESTAMP_PATTERN, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(t, TIMESTAMP_PATTERN, 2).try_cast("int")
    mi = F.regexp_extract(t, TIMESTAMP_PATTERN, 3).try_cast("int")
    ss = F.regexp_extract(t, TIMESTAMP_PATTERN, 4).try_cast("int")
    ok = t.rlike(TIMESTAMP_PATTERN) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(
        ok,
        F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hh, mi, ss),
    )


def placeholder_to_null(c: Column | str, token: str = "-") -> Column:
    """NULL when the trimmed text equals ``token``; other values stay untrimmed."""
    col = _col(c)
    return F.when(trimmed(col) == token, F.lit(None).cast("string")).otherwise(col)


def account_key(c: Column | str) -> Column:
    """Account number compared ignoring case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(_col(c)))


def name_key(c: Column | str) -> Column:
    """Lookup names compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


CASTS = {
    "int": lenient_int,
    "bigint": lenient_long,
    "date": lenient_date,
    "double": lenient_double,
    "decimal": lenient_decimal,
    "boolean": lenient_boolean,
    "timestamp": lenient_timestamp,
}


def lenient_cast(c: Column | str, kind: str) -> Column:
    """Dispatch to the lenient cast named by ``kind`` (a key of :data:`CASTS`)."""
    return CASTS[kind](c)
