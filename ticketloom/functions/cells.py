"""Strict parsers for manually entered spreadsheet cells. Invalid values become null."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.numeric import as_column, finite_or_null

# Accepted formats: 2024-03-05, 2024-03-05 00:00:00 and 3/5/2024; 1200, -1200.00 and 1.2E+07.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_SLASH_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Day 0 for Excel serial dates.
_EXCEL_EPOCH = datetime.date(1899, 12, 30)


def parse_date(cell: Column | str) -> Column:
    """Parse a cell as a date, ignoring surrounding spaces and the time of day."""
    text = F.trim(cell)
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10))
        .when(
            text.rlike(_SLASH_DATE_PATTERN),
            F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def parse_amount(cell: Column | str) -> Column:
    """Parse a cell as a finite number. Currency symbols and thousands separators are invalid."""
    text = F.trim(cell)
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def date_from_excel_serial(serial: Column | str) -> Column:
    """Convert an Excel serial number to a date, or null if outside the years 1 to 9999."""
    serial = as_column(serial)
    min_serial, max_serial = (
        (day - _EXCEL_EPOCH).days for day in (datetime.date.min, datetime.date.max)
    )
    in_range = (serial >= min_serial) & (serial < max_serial + 1)
    return F.when(
        in_range, F.date_add(F.lit(_EXCEL_EPOCH), F.floor(serial).cast("int"))
    )
