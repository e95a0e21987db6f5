"""DuckDB reference queries for the analyses in ``customers``."""

from patronage.plans.values_sql import (
    AMOUNT,
    IS_SALE,
    QUANTITY,
    RECENCY,
    rfm_sql,
    purchases_sql,
)

_CUSTOMER_RFM = rfm_sql("invoice_lines")

WHOLE_HISTORY_MEASURES = f"SELECT * FROM {_CUSTOMER_RFM}"


def rfm_at_latest_times_sql(table: str) -> str:
    return f"""
    WITH lines AS (SELECT customer_id, {RECENCY} AS recency, {IS_SALE} AS is_sale, {AMOUNT} AS amount FROM {table}),
    kept AS (
        SELECT *, count(*) OVER customer AS frequency, sum(amount) FILTER (is_sale) OVER customer AS monetary
        FROM lines
        WHERE customer_id IS NOT NULL AND recency IN (SELECT max(recency) FROM lines GROUP BY customer_id)
        WINDOW customer AS (PARTITION BY customer_id)
    )
    SELECT DISTINCT customer_id, recency, frequency, monetary FROM kept WHERE is_sale
    """


MEASURES_AT_LATEST_TIMES = rfm_at_latest_times_sql("invoice_lines")

MONTHLY_MEASURES = f"""
WITH bought AS (
    SELECT *, CAST(date_trunc('month', invoiced_at) AS DATE) AS month_start FROM {purchases_sql("invoice_lines")}
)
SELECT months.customer_id, months.month_start,
       max(recency) AS recency, count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
FROM (SELECT DISTINCT customer_id, month_start FROM bought) AS months
JOIN bought ON bought.customer_id = months.customer_id AND bought.month_start <= months.month_start
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH bought AS (
    SELECT *, CAST(date_trunc('month', min(invoiced_at) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM {purchases_sql("invoice_lines")}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, invoiced_at) AS INT) AS months_since,
       count(DISTINCT customer_id) AS customers, sum(amount) AS spend, customers / size AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, size
"""

QUINTILE_SCORES = f"""
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell
FROM (
    SELECT *,
           CAST(1 + 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER () AS INT) AS r_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INT) AS f_score,
           CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INT) AS m_score
    FROM {_CUSTOMER_RFM}
)
"""

SCALED_MEASURES = f"""
SELECT customer_id, CAST([recency, frequency, monetary] AS DOUBLE[]) AS features,
       [coalesce(recency / nullif(stddev_samp(recency) OVER (), 0), 0),
        coalesce(frequency / nullif(stddev_samp(frequency) OVER (), 0), 0),
        coalesce(monetary / nullif(stddev_samp(monetary) OVER (), 0), 0)] AS standardized
FROM {_CUSTOMER_RFM}
"""

SPEND_RANKING = f"""
SELECT customer_id, monetary, row_number() OVER leaders AS position, sum(monetary) OVER leaders AS running_monetary,
       CAST(sum(monetary) OVER leaders AS DOUBLE) / nullif(sum(monetary) OVER (), 0) AS running_share
FROM {_CUSTOMER_RFM}
WINDOW leaders AS (ORDER BY monetary DESC, customer_id)
"""

RETURNS_BY_CUSTOMER = f"""
SELECT *, gross - returned AS net, CASE WHEN gross > 0 THEN CAST(returned AS DOUBLE) / gross END AS return_share
FROM (
    SELECT customer_id, coalesce(sum(amount) FILTER (units >= 0), 0) AS gross,
           count(*) FILTER (units < 0) AS return_lines, coalesce(-sum(amount) FILTER (units < 0), 0) AS returned
    FROM (SELECT customer_id, {QUANTITY} AS units, {AMOUNT} AS amount FROM invoice_lines)
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND units BETWEEN -49999 AND 49999
    GROUP BY customer_id
)
"""

MEASURES_BEFORE_LAST_90_DAYS = f"""
WITH sales AS (
    SELECT customer_id, invoice_no, recency, sum(amount) AS amount FROM {purchases_sql("invoice_lines")} GROUP BY ALL
),
timed AS (SELECT *, (SELECT max(recency) FROM sales) - 90 * 86400 AS cutoff FROM sales)
SELECT customer_id, max(recency) FILTER (recency <= cutoff) AS recency,
       count(DISTINCT invoice_no) FILTER (recency <= cutoff) AS frequency,
       sum(amount) FILTER (recency <= cutoff) AS monetary,
       any_value(cutoff) AS cutoff, if(max(recency) > any_value(cutoff), 'yes', 'no') AS bought_again
FROM timed
GROUP BY customer_id
HAVING frequency > 0
"""
