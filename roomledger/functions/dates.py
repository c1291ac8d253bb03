"""Date expressions: the calendar date written in a birthday text, and whole-year ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day: four-digit year, one- or two-digit month and day.
# \z anchors at the very end, where $ would also accept a final line break.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def as_date_literal(as_of) -> Column:
    """A DATE literal from a date, a datetime or an ISO year-month-day string; None means today."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)), "yyyy-MM-dd")


def date_before_t(text: Column) -> Column:
    """The date written before the first 'T' of a text, or null when it is no real date.

    Times and zone offsets after the 'T' never move the day, and nothing is trimmed, so
    '2004-01-07T23:30:00-08:00' is 7 January while '2004', '2004-02-30' and ' 2004-01-07'
    are null.
    """
    head = F.substring_index(text, "T", 1)
    return F.when(
        head.rlike(DATE_TEXT_PATTERN), F.try_to_date(head, "yyyy-M-d")
    ).otherwise(F.lit(None).cast("date"))


def age_years(birthday: Column, as_of) -> Column:
    """Completed years from birthday to as_of; negative, truncated toward zero, when born later.

    A 29 February birthday advances on 1 March in common years.
    """
    day = as_of if isinstance(as_of, Column) else as_date_literal(as_of)
    return F.timestamp_diff(
        "YEAR", birthday.cast("timestamp_ntz"), day.cast("timestamp_ntz")
    ).cast("int")
