"""Date, time and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerforge.functions.text import col_


def date_key(c) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    c = col_(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(c) -> Column:
    """HHmmss integer key of a timestamp (fractions dropped)."""
    c = col_(c)
    return (F.hour(c) * 10000 + F.minute(c) * 100 + F.second(c)).cast("int")


def month_key(c) -> Column:
    """yyyyMM integer of a date or timestamp."""
    c = col_(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def parse_yyyymmdd(c) -> Column:
    """Date from exactly eight digits yyyyMMdd; NULL otherwise."""
    c = col_(c)
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike("^[0-9]{8}$"), iso.try_cast("date"))


def parse_pts(c) -> Column:
    """Timestamp without zone from yyyyMMdd-HHmmss; NULL when malformed."""
    c = col_(c)
    text = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
                    F.substring(c, 7, 2), F.lit(" "), F.substring(c, 10, 2), F.lit(":"),
                    F.substring(c, 12, 2), F.lit(":"), F.substring(c, 14, 2))
    return F.when(c.rlike("^[0-9]{8}-[0-9]{6}$"), text.try_cast("timestamp_ntz"))


def is_midnight(c) -> Column:
    c = col_(c)
    return c == F.to_date(c).cast("timestamp_ntz")


def end_of_time() -> Column:
    return F.lit("9999-12-31").cast("date")
