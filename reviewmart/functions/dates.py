"""Date and time parsing that yields NULL instead of failing under ANSI mode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log dates are two-digit month, two-digit day and four-digit year.
LOG_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
LOG_DATE_FORMAT = "MM-dd-yyyy"

# Invoice times: month-first M/d/yyyy H:mm, or yyyy-MM-dd HH:mm:ss.
_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_log_date(text: Column) -> Column:
    """The date of an exact ``MM-dd-yyyy`` text naming a real day, else NULL."""
    return F.when(text.rlike(LOG_DATE_PATTERN), F.try_to_date(text, LOG_DATE_FORMAT))


def parse_invoice_time(text: Column) -> Column:
    """Timestamp without zone of a month-first or ISO invoice time; NULL when absent or invalid.

    The text is checked against each format once and split into its numeric
    fields once; building the timestamp from the fields yields NULL for times
    that do not exist (February 30th, 24:00) whatever the session time zone.
    """

    def build(parts: Column) -> Column:
        def num(i: int) -> Column:
            return F.get(parts, i).cast("int")

        month_first = F.try_make_timestamp_ntz(num(2), num(0), num(1), num(3), num(4), F.lit(0))
        iso = F.try_make_timestamp_ntz(num(0), num(1), num(2), num(3), num(4), num(5))
        return F.when(text.rlike(_MONTH_FIRST), month_first).when(text.rlike(_ISO) & (num(5) < 60), iso)

    # A lambda's argument is computed once; a plain expression would split the text anew for each field.
    return F.get(F.transform(F.array(F.split(text, "[^0-9]", -1)), build), 0)


def is_bad_invoice_time(text: Column) -> Column:
    """True for non-empty text that is not a valid invoice time."""
    return text.isNotNull() & (text != F.lit("")) & parse_invoice_time(text).isNull()


def date_parts(d: Column) -> dict[str, Column]:
    """Day of month, month, year and calendar quarter of a date, as bigint."""
    return {
        "day": F.dayofmonth(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "year": F.year(d).cast("bigint"),
        "season": F.quarter(d).cast("bigint"),
    }


def load_timestamp(as_of: dt.datetime | None = None) -> Column:
    """The load time stamped on every row of one write: ``as_of`` or the query's current time."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
