"""Shop-time parsing and calendar helpers.

Invoice dates are wall-clock shop time without a zone, so they are parsed to
``timestamp_ntz`` from their parts.  That keeps the result independent of the
session time zone (no daylight-saving gaps) and lets one parser serve two
needs: a lenient parse that yields null for unreadable text, and a strict parse
that fails the job when a kept line carries an unreadable date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The export's date layout, ``yyyy-MM-dd HH:mm:ss``.
SHOP_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_shop_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null if it does not parse."""
    c = _col(c)
    shaped = (F.length(c) == 19) & c.rlike(SHOP_TIME_PATTERN)

    def part(pos: int, size: int) -> Column:
        return F.substring(c, pos, size).cast("int")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                  part(18, 2).cast("decimal(8,6)"))
    return F.when(shaped, ts)


def parse_shop_time_strict(c: Column | str) -> Column:
    """As :func:`parse_shop_time`, but text that does not parse fails the query."""
    c = _col(c)
    ts = parse_shop_time(c)
    return F.when(
        c.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit("unparseable invoicedate: "), c)).cast("timestamp_ntz"),
    ).otherwise(ts)


def shop_time(moment: dt.datetime) -> Column:
    """A zone-less literal; a Python datetime given to ``lit`` would be shifted by the session's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_as_utc(c: Column | str) -> Column:
    """Read a zone-less shop time as UTC, giving an instant (``timestamp``)."""
    c = _col(c)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c).cast("decimal(8,6)"), F.lit("UTC"),
    )


def period_label(year: Column | str, month: Column | str) -> Column:
    """Sortable ``YYYY-MM`` label; null when either part is null."""
    return F.concat(
        F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"),
        F.lpad(_col(month).cast("string"), 2, "0"),
    )


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, counting midnights crossed."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")
