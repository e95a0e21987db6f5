"""Parsing, validation and schema inference for delimited exports with a header row.

Input is a DataFrame of numbered lines (see ``text_files``). Line 1 of a file is always treated as its
header. Any other line is *broken* if it is blank or has malformed quoting, and a *record* otherwise. Fields
map to columns by position, and a record with too few or too many fields is *ragged*.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.delimited import (
    field_at,
    matches_field_patterns,
    is_well_formed,
    split_fields,
)
from patronage.functions.values import INTEGER_PATTERN, matches_pattern, parse_integer
from patronage.operators.projection import with_columns_evaluated_once
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import CALL_NUMBERS, CALL_TYPES, INVOICE_COLUMNS

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")

# Ordered from narrowest to widest: a column gets the widest type that any of its values requires.
INFERRED_TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class ExportFormat:
    """The layout of a delimited export. ``integers`` lists the columns declared as integers."""

    separator: str
    columns: tuple[str, ...]
    integers: tuple[str, ...] = ()
    header: str | None = None


INVOICE_EXPORT = ExportFormat(
    separator=",",
    columns=INVOICE_COLUMNS,
    header="InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
)
CONTACT_EXPORT = ExportFormat(
    separator=";", columns=(*CALL_TYPES, "decision"), integers=CALL_NUMBERS
)


class ValidatedLines(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def split_lines(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Split each line into string columns and add ``field_count``, which is null for headers and broken lines."""
    fields = F.when(
        F.col("line_no") != 1, split_fields(F.col("line_text"), export.separator)
    )
    return with_columns_evaluated_once(lines, _fields=fields).select(
        *LINE_COLUMNS,
        F.array_size("_fields").alias("field_count"),
        *(
            field_at("_fields", index).alias(name)
            for index, name in enumerate(export.columns)
        ),
    )


def records(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Return ``line_id`` and the export's columns as strings for every record, including ragged ones."""
    return (
        split_lines(lines, export)
        .filter("field_count IS NOT NULL")
        .select("line_id", *export.columns)
    )


def parse_records(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Add the parsed columns and drop broken lines. No header is skipped, so line numbers are not required."""
    parsed = with_columns_evaluated_once(
        lines, _fields=split_fields(F.col("line_text"), export.separator)
    ).filter("_fields IS NOT NULL")
    fields = (
        field_at("_fields", index).alias(name)
        for index, name in enumerate(export.columns)
    )
    return parsed.select(*lines.columns, *fields)


def broken_lines(lines: DataFrame, export: ExportFormat) -> DataFrame:
    return lines.filter(
        (F.col("line_no") != 1) & ~is_well_formed(F.col("line_text"), export.separator)
    )


def cast_integer_columns(raw_records: DataFrame, export: ExportFormat) -> DataFrame:
    """Cast the declared integer columns. Unparseable values become null."""
    return raw_records.withColumns(
        {name: parse_integer(F.col(name)) for name in export.integers}
    )


def validate_lines(lines: DataFrame, export: ExportFormat) -> ValidatedLines:
    """Cast records that match the declared schema exactly, and quarantine other data lines with a ``reason``."""
    field_patterns = [
        INTEGER_PATTERN if name in export.integers else None for name in export.columns
    ]
    is_valid = matches_field_patterns(
        F.col("line_text"), export.separator, field_patterns
    )
    reason = F.when(F.isnull("field_count"), "broken").when(
        F.col("field_count") != len(export.columns), "ragged"
    )
    for name in export.integers:
        reason = reason.when(
            ~matches_pattern(F.col(name), INTEGER_PATTERN), f"bad_{name}"
        )
    integer_casts = {name: F.col(name).try_cast("int") for name in export.integers}
    return ValidatedLines(
        records(lines.filter(is_valid), export).withColumns(integer_casts),
        split_lines(lines.filter((F.col("line_no") != 1) & ~is_valid), export).select(
            *LINE_COLUMNS, reason.alias("reason")
        ),
    )


def audit_files(
    lines: DataFrame, export: ExportFormat, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Check each file's header and count its records, broken lines and ragged records.

    Each entry in ``error_conditions`` adds a count of matching records, evaluated on the raw string columns.
    """
    is_header = F.col("line_no") == 1
    is_record = F.isnotnull("field_count")
    # Java's (?i) ignores case for ASCII letters only, which is the intended behaviour here.
    header_matches = F.col("line_text").rlike(rf"(?i)\A\uFEFF?\Q{export.header}\E\z")
    return (
        split_lines(lines, export)
        .groupBy("file_name")
        .agg(
            F.bool_or(is_header & header_matches).alias("header_ok"),
            F.count("field_count").alias("records"),
            F.count_if(~is_header & ~is_record).alias("broken_lines"),
            F.count_if(F.col("field_count") != len(export.columns)).alias(
                "ragged_records"
            ),
            *(
                F.count_if(is_record & condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def infer_export_format(lines: DataFrame, separator: str) -> ExportFormat:
    """Infer an export's format, taking column names from its most common header.

    Empty, duplicate or reserved names become ``column_<position>``. If no header can be parsed, the most common
    field count determines the number of columns.
    """

    def get_most_common_names(df: DataFrame, names: Column) -> list[str]:
        counts = (
            df.select(names.alias("names"))
            .filter("names IS NOT NULL")
            .groupBy("names")
            .count()
        )
        return next(
            (row.names for row in counts.orderBy(F.desc("count"), "names").take(1)), []
        )

    fields = split_fields(F.regexp_replace("line_text", r"\A\uFEFF", ""), separator)
    empty_names = F.array_repeat(F.lit(""), F.array_size(fields))
    names = []
    used_names = {"", "_fields", "field_count", *LINE_COLUMNS}
    for position, name in enumerate(
        get_most_common_names(lines.filter("line_no = 1"), fields)
        or get_most_common_names(lines, empty_names),
        1,
    ):
        fallback_names = (
            f"column{'_' * length}{position}" for length in itertools.count(1)
        )
        candidates = itertools.chain([name.replace('""', '"')], fallback_names)
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(names[-1].lower())
    return ExportFormat(separator, tuple(names))


def infer_types(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Return each column's narrowest compatible type and non-empty value count across all files."""
    value = F.col("value")
    is_integer = value.rlike(r"\A[+-]?[0-9]++\z")
    type_rank = (
        F.when(
            ~matches_pattern(value, r"[+-]?[0-9]++(?:\.[0-9]++)?"),
            INFERRED_TYPES.index("string"),
        )
        .when(
            is_integer & F.isnotnull(value.try_cast("int")), INFERRED_TYPES.index("int")
        )
        .when(
            is_integer & F.isnotnull(value.try_cast("bigint")),
            INFERRED_TYPES.index("bigint"),
        )
        .otherwise(INFERRED_TYPES.index("double"))
    )
    fields = split_fields(F.col("line_text"), export.separator)
    column_stats = (
        lines.filter("line_no != 1")
        .select(
            F.posexplode(F.slice(fields, 1, len(export.columns))).alias(
                "place", "value"
            )
        )
        .filter(value != "")
        .groupBy((F.col("place") + 1).alias("position"))
        .agg(F.max(type_rank).alias("width"), F.count("*").alias("values"))
    )
    columns = create_local_dataframe(
        lines.sparkSession,
        enumerate(export.columns, 1),
        "position int, column_name string",
    )
    return columns.join(column_stats, "position", "left").select(
        "position",
        "column_name",
        F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), "width"), F.lit("string")).alias(
            "inferred_type"
        ),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )


def with_inferred_types(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Return ``line_id`` and the columns of every record, cast to the types from ``infer_types``."""
    positional_format = ExportFormat(
        export.separator, tuple(f"_{index}" for index in range(len(export.columns)))
    )
    types = {
        row.column_name: row.inferred_type
        for row in infer_types(lines, positional_format).collect()
    }
    typed_columns = (
        F.col(name).cast(types[name]) for name in positional_format.columns
    )
    return (
        records(lines, positional_format)
        .select("line_id", *typed_columns)
        .toDF("line_id", *export.columns)
    )


def parse_with_inferred_schema(lines: DataFrame, separator: str) -> DataFrame:
    """Parse an export with no declared schema, taking column names from its header and inferring types."""
    return with_inferred_types(lines, infer_export_format(lines, separator))
