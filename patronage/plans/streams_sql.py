"""DuckDB SQL batch equivalents of the final output of the queries in ``streams``."""

from patronage.plans.values_sql import (
    AMOUNT,
    INVOICED_AT,
    IS_DECIDED,
    IS_SALE,
    LABEL,
    DISTINCT_MESSAGES,
    QUANTITY,
    UNIT_PRICE,
    standard_segments_sql,
    rfm_sql,
)

TYPED_MESSAGES = f"""
SELECT message_id, sent_at, invoice_no, stock_code, description, {QUANTITY} AS quantity, {UNIT_PRICE} AS unit_price,
       {INVOICED_AT} AS invoiced_at, customer_id, country, {AMOUNT} AS amount
FROM {DISTINCT_MESSAGES}
"""

FEED_CUSTOMER_SEGMENTS = f"SELECT * EXCLUDE (distance) FROM {standard_segments_sql(rfm_sql(DISTINCT_MESSAGES))}"

DAILY_COUNTRY_SPEND = f"""
SELECT CAST({INVOICED_AT} AS DATE) AS sale_day, country, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum({AMOUNT}), 0) AS spend
FROM {DISTINCT_MESSAGES}
WHERE {IS_SALE} AND sale_day IS NOT NULL
GROUP BY sale_day, country
"""

CALLS_WITH_DECISIONS = f"""
SELECT DISTINCT outcome_id, contact_id, logged_at, decided_at, {LABEL} AS label,
       date_diff('microsecond', logged_at, decided_at) // 1000000 AS wait_seconds
FROM contact_outcomes JOIN contact_feed USING (contact_id)
WHERE {IS_DECIDED} AND decided_at BETWEEN logged_at AND logged_at + INTERVAL 30 DAY
"""
