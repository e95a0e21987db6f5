"""DuckDB reference queries for the exact values that ``estimates`` approximates."""

from patronage.plans.values_sql import INVOICED_AT

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, month_start)], country, month_start,
       count(*), count(DISTINCT customer_id)
FROM (SELECT *, CAST(date_trunc('month', {INVOICED_AT}) AS DATE) AS month_start FROM invoice_lines)
WHERE customer_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (country, month_start)
"""
