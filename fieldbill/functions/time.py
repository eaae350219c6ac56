"""Time parsing and calendar periods.

Sessions run in UTC (see ``fieldbill.session.prepare``), so a text without a
zone is a UTC instant and months, quarters and half-years are UTC calendars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An API time: date, optionally 'T' or one space and a clock time with an
# optional fraction and an optional 'Z' or +-HH:MM offset.
TICKET_TIME_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
                       r"([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z")
# A workbook cell time: ISO date with an optional clock time, or the report's
# US format with a 12-hour clock.
INVOICE_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
INVOICE_US_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2} (AM|PM)\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ticket_time(text: Column | str) -> Column:
    """Text of an API time field as a UTC timestamp; anything else is NULL.

    Fractions finer than a microsecond are truncated; impossible dates and
    clock times give NULL.
    """
    t = _col(text)
    micros = F.regexp_replace(t, r"(\.\d{6})\d+", "$1")
    return F.when(t.rlike(TICKET_TIME_PATTERN), micros.try_cast("timestamp"))


def parse_invoice_time(text: Column | str) -> Column:
    """Text of a workbook date cell as a UTC timestamp; anything else is NULL."""
    t = _col(text)
    return (F.when(t.rlike(INVOICE_ISO_PATTERN), t.try_cast("timestamp"))
            .when(t.rlike(INVOICE_US_PATTERN),
                  F.try_to_timestamp(t, F.lit("MM/dd/yyyy hh:mm a"))))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero.

    23:00 to 01:00 the next day is 0, unlike ``datediff``; negative when
    ``end`` is earlier.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.call_function("div", diff, F.lit(MICROS_PER_DAY))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_start(ts_or_date: Column | str) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(F.to_date(_col(ts_or_date)), "quarter")


def half_year_start(ts: Column | str) -> Column:
    """1 January for January to June, else 1 July, of the timestamp's year."""
    d = F.to_date(_col(ts))
    return F.make_date(F.year(d), F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(7)),
                       F.lit(1))
