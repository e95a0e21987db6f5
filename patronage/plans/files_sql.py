"""DuckDB SQL equivalents of the analyses in ``files``."""

from patronage.plans.customers_sql import rfm_at_latest_times_sql
from patronage.plans.values_sql import (
    AMOUNT,
    INVOICED_AT,
    IS_SALE,
    QUANTITY,
    UNIT_PRICE,
)
from patronage.sources.exports import CONTACT_EXPORT, INVOICE_EXPORT, ExportFormat


def _lines(table: str, export_format: ExportFormat) -> str:
    """Build a subquery that parses each line into a ``fields`` array and named columns.

    The parsed values are null for header, blank and malformed lines.
    """
    sep = export_format.separator
    field_pattern = rf'"(?:[^"\r\n]|"")*"|[^"\r\n{sep}]*'
    columns = ", ".join(
        f"fields[{index}] AS {name}"
        for index, name in enumerate(export_format.columns, start=1)
    )
    return f"""(
        SELECT *, {columns}
        FROM (
            SELECT *, CASE WHEN line_no != 1 AND trim(line_text, ' ') != ''
                            AND regexp_full_match(line_text, '({field_pattern})({sep}({field_pattern}))*')
                THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                      FOR f IN regexp_extract_all(line_text || '{sep}', '({field_pattern}){sep}', 1)] END AS fields
            FROM {table}
        )
    )"""


_INVOICE_LINES = _lines("invoice_files", INVOICE_EXPORT)
_CONTACT_LINES = _lines("contact_files", CONTACT_EXPORT)

INVOICE_RECORDS = f"SELECT line_id, {', '.join(INVOICE_EXPORT.columns)} FROM {_INVOICE_LINES} WHERE fields IS NOT NULL"

MEASURES_TO_SEGMENT = f"""
SELECT * REPLACE (coalesce(monetary, 0) AS monetary) FROM ({rfm_at_latest_times_sql(f"({INVOICE_RECORDS})")})
"""

INVOICE_FILE_AUDIT = f"""
SELECT file_name,
       bool_or(line_no = 1
               AND translate(regexp_replace(line_text, '^\\x{{FEFF}}', ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                   = lower('{INVOICE_EXPORT.header}')) AS header_ok,
       count(fields) AS records,
       count(*) FILTER (line_no != 1 AND fields IS NULL) AS broken_lines,
       count(*) FILTER (len(fields) != 8) AS ragged_records,
       count(fields) FILTER ({QUANTITY} IS NULL) AS bad_quantities,
       count(fields) FILTER ({INVOICED_AT} IS NULL) AS bad_dates,
       count(fields) FILTER ({UNIT_PRICE} IS NULL) AS bad_prices,
       count(fields) FILTER (customer_id IS NULL) AS anonymous_records
FROM {_INVOICE_LINES}
GROUP BY file_name
"""

INVOICE_FILE_CONTENTS = f"""
SELECT file_name, list(line_text ORDER BY line_no) FILTER (line_no != 1) AS content, count(fields) AS records,
       coalesce(sum({AMOUNT}) FILTER ({IS_SALE}), 0) AS spend
FROM {_INVOICE_LINES}
GROUP BY file_name
"""

INVOICE_FILE_ORIGINALS = f"""
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original, file_name = original AS loaded, records, spend
FROM ({INVOICE_FILE_CONTENTS})
"""

FIRST_COUNTRIES_BY_NAME = f"""
SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST) AS INT) AS position,
       country, count(invoice_no) AS line_count
FROM ({INVOICE_RECORDS})
GROUP BY country
QUALIFY position <= 10
"""

CONTACT_COLUMN_TYPES = rf"""
WITH columns AS (
    SELECT CAST(generate_subscripts(names, 1) AS INT) AS position, unnest(names) AS column_name
    FROM (SELECT {list(CONTACT_EXPORT.columns)} AS names)
), cells AS (
    SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS value FROM {_CONTACT_LINES}
)
SELECT columns.position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM columns LEFT JOIN cells ON columns.position = cells.position AND value IS NOT NULL
GROUP BY columns.position, column_name
"""

_VALUES_BY_TYPE = ", ".join(
    f"[CAST(trim(fields[place], ' ') AS {dtype}) FOR place IN range(1, 18) IF types[place] = '{dtype}'] AS {dtype}_values"
    for dtype in ("int", "bigint", "double")
)

CONTACT_VALUES_BY_TYPE = f"""
SELECT line_id, {_VALUES_BY_TYPE}, [fields[place] FOR place IN range(1, 18) IF types[place] = 'string'] AS string_values
FROM {_CONTACT_LINES}, (SELECT list(inferred_type ORDER BY position) AS types FROM ({CONTACT_COLUMN_TYPES}))
WHERE fields IS NOT NULL
"""

_TYPED_COLUMNS = ", ".join(
    (
        f"TRY_CAST(trim({name}, ' ') AS INT) AS {name}"
        if name in CONTACT_EXPORT.integers
        else name
    )
    for name in CONTACT_EXPORT.columns
)
_INTEGERS_ARE_VALID = " AND ".join(
    rf"coalesce(regexp_full_match(lines.{name}, ' *[+-]?\d{{1,9}} *'), true)"
    for name in CONTACT_EXPORT.integers
)

ACCEPTED_CONTACT_RECORDS = f"""
SELECT line_id, {_TYPED_COLUMNS} FROM {_CONTACT_LINES} AS lines WHERE len(fields) = 17 AND {_INTEGERS_ARE_VALID}
"""
