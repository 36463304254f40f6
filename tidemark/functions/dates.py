"""Parse and encode the date and time formats of the source systems.

Market sources send days as ``yyyyMMdd`` text. Fund sources pack days into
``yyyyMMdd`` integers and instants into ``yyyyMMddHHmmss`` integers. Every
parser returns NULL for a value that is not a real calendar date or time
instead of raising, so one bad row never stops a load (ANSI mode stays on).

All functions build JVM-side column expressions; none uses a Python UDF.
Timestamps are ``timestamp_ntz`` and are taken apart field by field, so no
session time zone or daylight-saving rule can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._util import as_col

DAY_TEXT = r"^[0-9]{8}$"


def parse_day_text(col: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything but eight digits of a real day gives NULL."""
    c = as_col(col)
    return F.when(c.rlike(DAY_TEXT), F.try_to_date(c, "yyyyMMdd")).cast("date")


def _digits(c: Column, div: int, mod: int) -> Column:
    """``(c div div) mod mod`` on a non-negative packed integer, as int."""
    return F.pmod((c / F.lit(div)).cast("long"), F.lit(mod)).cast("int")


def packed_day_to_date(col: Column | str) -> Column:
    """An eight-digit ``yyyyMMdd`` integer to a date; an impossible day gives NULL.

    The fields are taken apart arithmetically (no text round trip), and the
    date is built with ``try_make_timestamp_ntz``, which gives NULL for a day
    that does not exist.
    """
    c = as_col(col).cast("long")
    ok = c.between(10_000_101, 99_991_231)
    ts = F.try_make_timestamp_ntz(
        _digits(c, 10_000, 10_000), _digits(c, 100, 100), _digits(c, 1, 100), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(ok, ts).cast("date")


def packed_to_date(col: Column | str) -> Column:
    """The first eight digits of a packed day or instant, read as a ``yyyyMMdd`` date."""
    return parse_day_text(F.substring(as_col(col).cast("string"), 1, 8))


def packed_to_timestamp(col: Column | str) -> Column:
    """A ``yyyyMMddHHmmss`` integer to ``timestamp_ntz`` built from its digit groups.

    ``20220105093000`` becomes 2022-01-05 09:30:00. A value that is not fourteen
    digits, or whose fields do not form a real instant, becomes NULL. The
    fields are taken apart arithmetically, without a text round trip.
    """
    c = as_col(col).cast("long")
    seconds = _digits(c, 1, 100)
    # Spark reads a seconds field of 60 as the next minute; a packed 60 is not a real instant.
    ok = c.between(10_000_101_000_000, 99_991_231_235_959) & (seconds < 60)
    ts = F.try_make_timestamp_ntz(
        _digits(c, 10_000_000_000, 10_000),
        _digits(c, 100_000_000, 100),
        _digits(c, 1_000_000, 100),
        _digits(c, 10_000, 100),
        _digits(c, 100, 100),
        seconds,
    )
    return F.when(ok, ts)


def timestamp_to_packed(col: Column | str) -> Column:
    """A timestamp to a ``yyyyMMddHHmmss`` bigint; fractions of a second are dropped."""
    c = as_col(col)
    return (
        F.year(c).cast("long") * 10_000_000_000
        + F.month(c).cast("long") * 100_000_000
        + F.dayofmonth(c).cast("long") * 1_000_000
        + F.hour(c).cast("long") * 10_000
        + F.minute(c).cast("long") * 100
        + F.second(c).cast("long")
    )


def date_to_packed(col: Column | str) -> Column:
    """A date to an eight-digit ``yyyyMMdd`` bigint; NULL stays NULL."""
    c = as_col(col)
    return F.year(c).cast("long") * 10_000 + F.month(c).cast("long") * 100 + F.dayofmonth(c).cast("long")


def format_day(col: Column | str, pattern: str) -> Column:
    """Format a date with a datetime pattern such as ``yyyy/MM/dd``.

    Dates carry no time of day, so the session time zone cannot shift them.
    """
    return F.date_format(as_col(col).cast("date"), pattern)


def day_start(col: Column | str) -> Column:
    """Widen a packed ``yyyyMMdd`` day to the ``yyyyMMddHHmmss`` value at midnight."""
    return as_col(col).cast("long") * 1_000_000


def day_back(col: Column | str) -> Column:
    """Narrow a packed instant to ``yyyyMMdd`` text, NULL when its day is not real."""
    return format_day(packed_to_date(col), "yyyyMMdd")


def instant_text(col: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text, fractions of a second dropped.

    Casting a zone-less timestamp to text reads its own fields, so no session
    time zone can shift it.
    """
    return F.date_trunc("second", as_col(col).cast("timestamp_ntz")).cast("string")
