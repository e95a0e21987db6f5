"""DuckDB SQL equivalents of the rule-based baselines in ``response``."""

from patronage.plans.values_sql import IS_DECIDED, LABEL

LONG_CALL_CONFUSION_MATRIX = f"""
SELECT {LABEL} AS label, CAST(duration >= 750 AS INT) AS prediction, count(*) AS contacts
FROM campaign_contacts
WHERE {IS_DECIDED}
GROUP BY label, prediction
"""

REPEAT_SUBSCRIBER_METRICS_BY_JOB = f"""
SELECT job, count(*) FILTER (actual AND predicted) AS tp, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
       count(*) FILTER (NOT actual AND predicted) AS fp, count(*) FILTER (actual AND NOT predicted) AS fn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT job, decision = 'yes' AS actual, poutcome IS NOT DISTINCT FROM 'success' AS predicted
    FROM campaign_contacts
    WHERE {IS_DECIDED}
)
GROUP BY job
"""
