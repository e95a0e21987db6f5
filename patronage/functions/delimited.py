"""Strict parsing of single lines of delimited text.

Spark's CSV reader silently repairs stray quotes and skips blank lines. Exports that must be reconciled
line by line need those lines reported, so they are split with these expressions instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_well_formed(line: Column, separator: str) -> Column:
    """Check that ``line`` is not blank, has no line break, and each field is either fully quoted or unquoted."""
    escaped_sep = _escape_separator(separator)
    return _matches_line_pattern(
        line,
        f"{_field_pattern(escaped_sep)}(?:{escaped_sep}{_field_pattern(escaped_sep)})*+",
    )


def matches_field_patterns(
    line: Column, separator: str, patterns: Sequence[str | None]
) -> Column:
    """Check that ``line`` is well formed and has exactly one field per entry in ``patterns``.

    A field that has a regex pattern must be empty or match it, ignoring surrounding spaces.
    """
    escaped_sep = _escape_separator(separator)
    value_patterns = (pattern and f"(?: *+{pattern} *+)?+" for pattern in patterns)
    return _matches_line_pattern(
        line,
        escaped_sep.join(
            f'(?:"{regex}"|{regex})' if regex else _field_pattern(escaped_sep)
            for regex in value_patterns
        ),
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null for a malformed line."""
    escaped_sep = _escape_separator(separator)
    field_regex = rf'"?+((?<=")(?:[^"]++|"")*+|[^{escaped_sep}]*+)"?+{escaped_sep}'
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_regex), 1
    )
    return F.when(
        is_well_formed(line, separator),
        F.when(line.contains('"'), extracted_fields).otherwise(
            F.split(line, escaped_sep)
        ),
    )


def field_at(fields_col: str, index: int) -> Column:
    """Return the unescaped field at zero-based ``index`` in array column ``fields_col``; null if empty or missing."""
    field_sql = f"get({fields_col}, {index})"
    return F.expr(
        f"""CASE WHEN {field_sql} != '' THEN replace({field_sql}, '""', '"') END"""
    )


def _field_pattern(escaped_sep: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
    return rf'(?:"(?:[^"\r\n]++|"")*+"|[^"\r\n{escaped_sep}]*+)'


def _matches_line_pattern(line: Column, pattern: str) -> Column:
    return line.rlike(rf"\A(?! *+\z){pattern}\z")


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n +-.':
        raise ValueError(
            f"A separator is one character that is no quote, space or part of a value: {separator!r}"
        )
    return re.escape(separator)
