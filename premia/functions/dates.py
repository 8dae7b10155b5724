"""Date helpers: parsing filed report dates, periods and UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable report date starts with a real calendar date written yyyy-MM-dd;
# anything after those ten characters (a time part) is ignored.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"


def parse_report_date(text: Column) -> Column:
    """The report date of a filed text, or NULL when it is missing or malformed.

    Once the text is known to be ``dddd-dd-dd``, a date cast reads it exactly
    as the ``yyyy-MM-dd`` pattern would (an impossible day such as February
    30 gives NULL), at a fraction of a formatter's cost.  The expression is
    evaluated in every filter that tests the date, so its cost matters."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(ISO_DATE_PATTERN), head.try_cast("date"))


def report_date_problem(text: Column) -> Column:
    """Why a filed report date is unusable: 'missing_date', 'bad_date' or NULL if fine."""
    return (F.when(text.isNull(), F.lit(MISSING_DATE))
            .when(parse_report_date(text).isNull(), F.lit(BAD_DATE)))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def period(year: Column, month: Column) -> Column:
    """First day of the given month."""
    return F.make_date(year, month, F.lit(1))


def month_index(month_name: Column, names: list[str]) -> Column:
    """Position 1-12 of a month name in ``names``; an unknown name is an error."""
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), month_name)
    return F.when(pos > 0, pos.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unknown month name: "), F.coalesce(month_name, F.lit("NULL")))))
