"""DuckDB SQL equivalents of the analyses in ``invoices``."""

from patronage.plans.values_sql import (
    AMOUNT,
    INVOICE_COLUMNS,
    INVOICED_AT,
    IS_SALE,
    MONTH_FIRST_TIME,
    QUANTITY,
    RECENCY,
    UNIT_PRICE,
    YEAR_FIRST_TIME,
)

TYPED_LINES = f"""
SELECT invoice_no, stock_code, description, {QUANTITY} AS quantity, {UNIT_PRICE} AS unit_price,
       {INVOICED_AT} AS invoiced_at, customer_id, country, {RECENCY} AS recency, {AMOUNT} AS amount
FROM invoice_lines
"""

TOTALS_BY_VALIDATION_STATUS = f"""
SELECT CASE WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN quantity < 0 THEN 'negative_quantity'
            WHEN quantity >= 50000 THEN 'oversized_quantity'
            WHEN invoiced_at IS NULL THEN 'bad_date'
            WHEN customer_id IS NULL THEN 'no_customer'
            ELSE 'accepted' END AS verdict,
       count(*) AS line_count, count(DISTINCT invoice_no) AS invoices, coalesce(sum(amount), 0) AS amount
FROM ({TYPED_LINES})
GROUP BY verdict
"""

DISTINCT_LINES = f"SELECT {INVOICE_COLUMNS}, count(*) AS copies FROM invoice_lines GROUP BY {INVOICE_COLUMNS}"

EARLIEST_LINES = f"""
SELECT CAST(row_number() OVER (
           ORDER BY {INVOICED_AT} NULLS LAST, {INVOICE_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST
       ) AS INT) AS position, {INVOICE_COLUMNS}
FROM invoice_lines
QUALIFY position <= 5
"""

COLUMN_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS value_count, min({name}) AS min_text, max({name}) AS max_text,
               count(number) AS number_count, avg(number) AS mean, stddev_samp(number) AS stddev,
               min(number) AS min_number, max(number) AS max_number
        FROM (SELECT {name}, CAST({numeric_expr} AS DECIMAL(12, 3)) AS number FROM invoice_lines)"""
    for name, numeric_expr in {
        "description": "NULL",
        "quantity": QUANTITY,
        "unit_price": UNIT_PRICE,
    }.items()
)

OVERVIEW = f"""
SELECT count(*) AS line_count, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT [customer_id]) AS customers_with_null, count(DISTINCT customer_id) AS customers,
       min(invoiced_at) AS first_at, max(invoiced_at) AS last_at, count(*) - count(invoiced_at) AS undated_lines
FROM ({TYPED_LINES})
"""

LINES_BY_DATE_ORDER = f"""
SELECT {INVOICED_AT} IS NOT NULL AS day_first, {MONTH_FIRST_TIME} IS NOT NULL AS month_first,
       {YEAR_FIRST_TIME} IS NOT NULL AS year_first, count(*) AS line_count, min(invoice_date) AS example
FROM invoice_lines
GROUP BY day_first, month_first, year_first
"""

TOTALS_BY_COUNTRY = f"""
SELECT country, count(*) AS line_count, count(customer_id) AS identified_lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
       sum({AMOUNT}) FILTER ({IS_SALE}) AS spend, avg({AMOUNT}) FILTER ({IS_SALE}) AS mean_line_amount
FROM invoice_lines
GROUP BY country
"""

TOP_COUNTRIES_BY_CUSTOMERS = """
SELECT CAST(row_number() OVER (ORDER BY customers DESC, country NULLS FIRST) AS INT) AS position, country, customers
FROM (SELECT country, count(DISTINCT customer_id) AS customers FROM invoice_lines GROUP BY country)
QUALIFY position <= 10
"""

LINES_AT_LATEST_TIMES = f"""
WITH dated AS (
    SELECT *, max(invoiced_at) OVER (PARTITION BY customer_id) AS latest
    FROM (SELECT *, {INVOICED_AT} AS invoiced_at FROM invoice_lines)
)
SELECT invoice_no, stock_code, quantity, unit_price, customer_id, invoiced_at, invoiced_at = latest AS own_latest
FROM dated
WHERE invoiced_at IN (SELECT latest FROM dated)
"""

LINES_WITH_CUSTOMER_TOTALS = f"""
SELECT invoice_no, stock_code, customer_id, amount,
       count(invoice_date) OVER customer AS customer_lines, sum(amount) OVER customer AS customer_spend
FROM (SELECT *, CASE WHEN {IS_SALE} THEN {AMOUNT} END AS amount FROM invoice_lines WHERE customer_id IS NOT NULL)
WINDOW customer AS (PARTITION BY customer_id)
"""
