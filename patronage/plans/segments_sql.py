"""DuckDB SQL equivalents of the results in ``segments`` that do not depend on model fitting."""

from patronage.plans.values_sql import (
    LINES_WITH_FEED,
    standard_segments_sql,
    rfm_sql,
    purchases_sql,
)

_SEGMENTED_CUSTOMERS = standard_segments_sql(rfm_sql("invoice_lines"))

MEASURES_BY_COUNTRY = f"""
SELECT country, customer_id, max(recency) AS recency, count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
FROM {purchases_sql("invoice_lines")}
GROUP BY country, customer_id
"""

STANDARD_SEGMENTS = f"SELECT * FROM {_SEGMENTED_CUSTOMERS}"

DENSITY_GRID = f"""
WITH coordinates AS (
    SELECT customer_id, segment, unnest([1, 2, 3]) AS place, unnest(['recency', 'frequency', 'monetary']) AS measure,
           CAST(1000 * unnest([recency, frequency, monetary]) AS HUGEINT) AS value
    FROM {_SEGMENTED_CUSTOMERS}
), limits AS (
    SELECT measure, list_sort(list(value)) AS ordered,
           ordered[(count(*) + 99) // 100] AS low, ordered[(99 * count(*) + 99) // 100] AS high
    FROM coordinates
    GROUP BY measure
), cells AS (
    SELECT customer_id, segment, place, measure,
           CAST(if(high > low, least(greatest(20 * (value - low) // (high - low), 0), 19), 0) AS INT) AS bin,
           (low + bin * (high - low) / 20) / 1000 AS edge
    FROM coordinates JOIN limits USING (measure)
)
SELECT x.measure AS x_measure, x.bin AS x_bin, x.edge AS x_from,
       y.measure AS y_measure, y.bin AS y_bin, y.edge AS y_from, x.segment, count(*) AS customers
FROM cells AS x JOIN cells AS y ON x.customer_id = y.customer_id AND x.place < y.place
GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""
SELECT earlier.segment AS segment_before, later.segment AS segment_after, count(*) AS customers,
       sum(later.monetary - coalesce(earlier.monetary, 0)) AS added_monetary
FROM {standard_segments_sql(rfm_sql(LINES_WITH_FEED))} AS later
LEFT JOIN {_SEGMENTED_CUSTOMERS} AS earlier USING (customer_id)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_SEGMENT = f"""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY spend DESC, stock_code) AS INT) AS position,
       stock_code, spend, buyers
FROM (
    SELECT segment, stock_code, sum(amount) AS spend, count(DISTINCT customer_id) AS buyers
    FROM {purchases_sql("invoice_lines")} JOIN {_SEGMENTED_CUSTOMERS} USING (customer_id)
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
"""
