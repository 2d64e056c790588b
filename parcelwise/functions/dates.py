"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.text import strip_space

# Accepted issue-date forms: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and yyyy/M/d (one- or
# two-digit month and day).
ISSUE_DATE_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-5][0-9]):([0-5][0-9]))?"
    r"|/([0-9]{1,2})/([0-9]{1,2}))$"
)


def parse_issue_date(c: Column | str) -> Column:
    """Issue-date text to TIMESTAMP_NTZ; other text, impossible dates and null give null.

    The form is checked with one pattern match. Accepted text holds only digits and the
    separators ``-``, ``/``, space and ``:``, so turning every separator into ``-`` and
    splitting on it yields year, month, day and the optional time parts in order. The
    parts go through ``try_make_timestamp_ntz``, so the result never depends on the
    session time zone and impossible dates such as ``2021-02-30`` come back null.
    """
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    parts = F.split(F.translate(text, "/ :", "---"), "-")

    def part(i: int, default: int | None = None) -> Column:
        value = F.try_element_at(parts, F.lit(i)).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    # Only the year waits on the pattern check; a null year makes the result null. The
    # other parts are unconditional (none can fail), so Spark evaluates the shared split
    # once per row instead of once per part.
    year = F.when(text.rlike(ISSUE_DATE_PATTERN), part(1))
    return F.try_make_timestamp_ntz(year, part(2), part(3), part(4, 0), part(5, 0), part(6, 0))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month as DATE; null when a part is null or the month is not 1..12."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    valid = y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    stamp = F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(valid, F.to_date(stamp))


def next_month_number(month: Column | str) -> Column:
    """Calendar month after ``month``; December is followed by January."""
    m = F.col(month) if isinstance(month, str) else month
    return (m % 12 + 1).cast("int")
