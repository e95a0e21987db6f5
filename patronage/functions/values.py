"""Strict parsers for numbers and timestamps in string columns.

Surrounding spaces are ignored. Any other deviation from the expected format yields null, so malformed
input never fails a job, and no result depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,3)"
PRICE_TYPE = "decimal(12,3)"

INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
PRICE_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]{1,3})?"
DATE_PART_PATTERNS = {"d": "[0-9]{1,2}", "m": "[0-9]{1,2}", "y": "(?:19|20)?[0-9]{2}"}
TIME_PATTERN = "[0-9]{1,2}:[0-9]{2}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check that ``text`` fully matches the regex ``pattern``, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and one to nine digits."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a number with up to three decimal places as an exact decimal."""
    return F.when(matches_pattern(text, PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_timestamp(text: Column, date_order: str = "dmy") -> Column:
    """A wall-clock time such as ``5/1/2011 8:07`` or ``05/01/11 08:07``; two year digits mean 20YY.

    ``order`` gives the places of day, month and year: ``dmy``, ``mdy`` or ``ymd``.
    """
    if sorted(date_order) != sorted(DATE_PART_PATTERNS):
        raise ValueError(f"A date order names d, m and y once each, not {date_order!r}")
    pattern = (
        "/".join(DATE_PART_PATTERNS[part] for part in date_order) + " " + TIME_PATTERN
    )
    trimmed = F.trim(text)
    date_str = F.substring_index(trimmed, " ", 1)
    time_str = F.substring_index(trimmed, " ", -1)
    parts = {
        part: F.substring_index(F.substring_index(date_str, "/", position), "/", -1)
        for position, part in enumerate(date_order, start=1)
    }
    iso_date = F.concat_ws("-", F.lpad(parts["y"], 4, "20"), parts["m"], parts["d"])
    return F.when(
        matches_pattern(text, pattern),
        F.concat_ws(" ", iso_date, time_str).try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, ignoring daylight saving time."""
    return (end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of ``amount`` over a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
