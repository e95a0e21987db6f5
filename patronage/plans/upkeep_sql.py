"""DuckDB SQL equivalents of the analyses in ``upkeep``, computed as a full refresh."""

from patronage.plans.values_sql import (
    AMOUNT,
    INVOICED_AT,
    IS_DECIDED,
    LINES_WITH_FEED,
    purchases_sql,
)

MERGED_MEASURES = f"""
SELECT customer_id, max(recency) AS recency, count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary,
       CASE WHEN bool_and(is_stored) THEN 'unchanged' WHEN bool_or(is_stored) THEN 'updated' ELSE 'inserted' END
           AS status
FROM {purchases_sql(LINES_WITH_FEED)}
GROUP BY customer_id
"""

LINES_BY_MONTH = f"""
SELECT CAST(date_trunc('month', {INVOICED_AT}) AS DATE) AS month_start, count(*) FILTER (is_stored) AS stored_lines,
       count(*) FILTER (NOT is_stored) AS added_lines, coalesce(sum({AMOUNT}), 0) AS amount
FROM {LINES_WITH_FEED}
GROUP BY month_start
"""

MERGED_CONTACTS = f"""
WITH calls AS (
    SELECT DISTINCT * EXCLUDE (logged_at) FROM contact_feed
    UNION ALL BY NAME
    SELECT * EXCLUDE (decision) FROM campaign_contacts ANTI JOIN contact_feed USING (contact_id)
), latest AS (
    SELECT contact_id, first(decision ORDER BY decided_at DESC, outcome_id DESC) AS decision
    FROM contact_outcomes
    WHERE {IS_DECIDED}
    GROUP BY contact_id
)
SELECT calls.*, coalesce(latest.decision, campaign_contacts.decision) AS decision
FROM calls LEFT JOIN latest USING (contact_id) LEFT JOIN campaign_contacts USING (contact_id)
"""
