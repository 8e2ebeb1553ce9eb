"""Column rules shared by the jobs: month texts, due dates, the overdue rule.

All of these are plain Spark column expressions, so they stay inside
whole-stage code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A billing month is four digits, a dash and a month 01-12, e.g. '2025-03'.
# \z is the end of the text; $ would also match before a closing line break.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# The same, optionally followed by the baseline suffix, e.g. '2025-03-Base'.
MONTH_OR_BASELINE_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])(-Base)?\z"
# Suffix of the zero reading written when a connection is installed.
BASELINE_SUFFIX = "-Base"

PAID = "Paid"
UNPAID = "Unpaid"
OVERDUE = "Overdue"
ACTIVE = "Active"
INACTIVE = "Inactive"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_month(month: str | Column) -> Column:
    """True when the text is exactly a calendar month 'yyyy-MM'."""
    return F.coalesce(col_(month).rlike(MONTH_PATTERN), F.lit(False))


def is_month_or_baseline(month: str | Column) -> Column:
    return F.coalesce(col_(month).rlike(MONTH_OR_BASELINE_PATTERN), F.lit(False))


def is_baseline(month: str | Column) -> Column:
    """True for the install-month baseline rows ('yyyy-MM-Base')."""
    return F.coalesce(col_(month).endswith(BASELINE_SUFFIX), F.lit(False))


def month_start(month: str | Column) -> Column:
    """First day of a well-formed month text; null for anything else."""
    m = col_(month)
    return F.when(is_month(m), F.to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd"))


def due_next_15th(month: str | Column) -> Column:
    """Due date of a bill: the 15th of the month after its billing month.

    First day of the month, plus one calendar month, plus 14 days. Null when the
    month text is malformed.
    """
    return F.date_add(F.add_months(month_start(month), 1), 14)


def due_plus_days(generated_on: str | Column, days: int = 15) -> Column:
    """Alternative due-date policy: a fixed number of days after generation."""
    return F.date_add(col_(generated_on), days)


def as_date(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def overdue_status(status: str | Column, due_date: str | Column, as_of: dt.date | str) -> Column:
    """The overdue rule: exactly 'Unpaid' and due strictly before ``as_of``.

    Any other status (including ' Unpaid', 'paid' or 'Disputed') is kept, and
    'Overdue' is never turned back, so applying the rule twice changes nothing.
    """
    s = col_(status)
    return F.when((s == F.lit(UNPAID)) & (col_(due_date) < as_date(as_of)), F.lit(OVERDUE)).otherwise(s)


def date_text(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd")


def minute_text(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm")


def second_text(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss")


def short_stamp(c: str | Column) -> Column:
    """'Mar 05, 14:07' style stamp used in ticket threads."""
    return F.date_format(col_(c), "MMM dd, HH:mm")


def normalise_text(c: str | Column) -> Column:
    """Lower-case, trim and collapse runs of blanks to one space."""
    return F.trim(F.regexp_replace(F.lower(col_(c)), r"\s+", " "))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` of wall-clock timestamps, ignoring time zones.

    Timestamps here carry no zone; differences are taken on the wall clock,
    so no session zone or daylight-saving shift can move or reorder them.
    """
    return F.timestamp_diff("SECOND", col_(start), col_(end))


# Fixed origin for turning wall-clock timestamps into ordered numbers.
WALL_CLOCK_ORIGIN = "1970-01-01 00:00:00"


def wall_clock_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 on the wall clock (no time zone)."""
    return seconds_between(F.lit(WALL_CLOCK_ORIGIN).cast("timestamp_ntz"), c)


def wall_clock_literal(value: dt.datetime) -> Column:
    """A timestamp literal without time zone, built from its wall-clock text."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
