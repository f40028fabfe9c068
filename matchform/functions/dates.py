"""Date expressions: day-first match dates and dates built from parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_SHORT_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date (year, month, day), or null when it does not exist.

    Unlike ``make_date`` under ANSI mode this never raises: 31/04, 29/02
    outside leap years and month 13 give null, as does any null part.
    """
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    ok = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_first(text: Column) -> Column:
    """Parse ``d/m/yyyy`` or ``d/m/yy`` (``yy`` means ``20yy``); null if malformed.

    The shape is checked first, so only one- or two-digit days and months and
    two- or four-digit years are read; impossible dates such as 31/04 give null.
    """
    return (
        F.when(text.rlike(_LONG_YEAR), F.try_to_date(text, "d/M/yyyy"))
        .when(text.rlike(_SHORT_YEAR), F.try_to_date(text, "d/M/yy"))
    )


def display_date(d: Column) -> Column:
    """A date written ``yyyy-MM-dd``, null for a null date."""
    return F.date_format(d, "yyyy-MM-dd")
