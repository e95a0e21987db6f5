"""Column expressions for the month names used in the campaign logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.literals import index_in

# Recognized month names, in calendar order. Other spellings are treated as plain text.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def month_number(month_name: Column) -> Column:
    """Map a month name to its number, 1 to 12, and any other value to null."""
    return index_in(MONTH_NAMES, month_name) + 1


def recode_month(month_name: Column) -> Column:
    """Map a month name to a string from ``1`` to ``12``, leaving any other value unchanged."""
    return F.coalesce(month_number(month_name).cast("string"), month_name)


def days_before_campaign_end(day: Column, month: Column) -> Column:
    """Estimate the number of days from a call to the end of the campaign, given the call's day and month name.

    Assumes a campaign from December to November with 30-day months, where 30 November maps to 1.
    """
    months_left = 11 - month_number(month) % 12
    return 31 - day.cast("bigint") + 30 * months_left
