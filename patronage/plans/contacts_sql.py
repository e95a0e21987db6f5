"""DuckDB reference queries for the analyses in ``contacts``."""

from patronage.plans.values_sql import IS_DECIDED, MONTH_NUMBER, RECODED_MONTH
from patronage.sources.tables import CALL_CATEGORIES, CALL_NUMBERS

_LABELLED_CONTACTS = f"(SELECT * FROM campaign_contacts WHERE {IS_DECIDED})"
_ATTRIBUTES = f"(SELECT unnest({list(CALL_CATEGORIES)}) AS attribute)"


def _unpivot_categories(table: str) -> str:
    """Build a subquery that unpivots the categorical columns of ``table`` into ``attribute`` and ``category``."""
    return f"""(
        SELECT *, unnest({list(CALL_CATEGORIES)}) AS attribute, unnest([{", ".join(CALL_CATEGORIES)}]) AS category
        FROM {table}
    )"""


_CATEGORY_COUNTS = f"""(
    SELECT attribute, category,
           count(*) FILTER (decision = 'yes') AS yes_count, count(*) FILTER (decision = 'no') AS no_count
    FROM {_unpivot_categories(_LABELLED_CONTACTS)}
    GROUP BY attribute, category
)"""

CURRENT_CAMPAIGN = f"""
SELECT * EXCLUDE (pdays, previous, poutcome) REPLACE ({RECODED_MONTH} AS contact_month) FROM campaign_contacts
"""

DECIDED_CLIENTS = f"""
SELECT contact_id, age, job, marital, education, in_default, balance, housing, loan, decision FROM {_LABELLED_CONTACTS}
"""

DAYS_BEFORE_CAMPAIGN_END = f"""
SELECT contact_id, contact_day, contact_month,
       31 - CAST(contact_day AS BIGINT)
          + 30 * (10 - CASE contact_month WHEN 'dec' THEN -1 ELSE {MONTH_NUMBER} - 1 END) AS days_past
FROM campaign_contacts
"""

NEXT_ATTEMPTS = "SELECT contact_id, campaign, CAST(campaign AS BIGINT) + 1 AS next_attempt FROM campaign_contacts"

SAMPLED_CONTACTS = """
SELECT * FROM campaign_contacts
WHERE CAST('0x' || md5('sample-42:' || contact_id)[:12] AS BIGINT) < (1::BIGINT << 48) // 20
"""

SPLIT_ASSIGNMENTS = """
SELECT contact_id, decision, CASE WHEN md5('42:' || contact_id) >= 'c' THEN 'test' ELSE 'train' END AS side
FROM campaign_contacts
"""

OUTCOME_PROFILE = f"""
SELECT decision, education, class_size, count(education) / class_size AS fraction,
       age_count, age_mean, age_stddev, age_min, age_max
FROM {_LABELLED_CONTACTS}
JOIN (
    SELECT decision, count(*) AS class_size, count(age) AS age_count, avg(age) AS age_mean,
           stddev_samp(age) AS age_stddev, min(age) AS age_min, max(age) AS age_max
    FROM {_LABELLED_CONTACTS}
    GROUP BY decision
) USING (decision)
GROUP BY decision, education, class_size, age_count, age_mean, age_stddev, age_min, age_max
"""

NUMBER_STATISTICS_BY_OUTCOME = " UNION ALL ".join(
    f"""SELECT decision, '{name}' AS attribute, count({name}) AS value_count, avg({name}) AS mean,
               stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value
        FROM {_LABELLED_CONTACTS} GROUP BY decision"""
    for name in CALL_NUMBERS
)

CATEGORY_SHARES = f"""
SELECT *,
       if(category IS NULL, 0, yes_count) / nullif(sum(yes_count) OVER (PARTITION BY attribute), 0) AS share_of_yes,
       if(category IS NULL, 0, no_count) / nullif(sum(no_count) OVER (PARTITION BY attribute), 0) AS share_of_no,
       yes_count / (yes_count + no_count) AS response_rate
FROM {_CATEGORY_COUNTS}
"""

ASSOCIATION_WITH_OUTCOME = f"""
WITH cells AS (
    SELECT *,
           (yes_count + no_count) * sum(yes_count) OVER own / sum(yes_count + no_count) OVER own AS yes_expected,
           (yes_count + no_count) * sum(no_count) OVER own / sum(yes_count + no_count) OVER own AS no_expected
    FROM {_CATEGORY_COUNTS}
    WHERE category IS NOT NULL
    WINDOW own AS (PARTITION BY attribute)
)
SELECT attribute, CAST(coalesce(sum(yes_count + no_count), 0) AS BIGINT) AS contacts, count(category) AS categories,
       CASE WHEN categories > 1 AND sum(yes_count) > 0 AND sum(no_count) > 0
            THEN sum((yes_count - yes_expected) ** 2 / yes_expected + (no_count - no_expected) ** 2 / no_expected)
       END AS chi_square,
       sqrt(chi_square / contacts) AS cramers_v,
       coalesce(sum(yes_count) > 0 AND sum(no_count) > 0 AND max(least(yes_count, no_count)) = 0, false)
           AS gives_label_away
FROM {_ATTRIBUTES} LEFT JOIN cells USING (attribute)
GROUP BY attribute
"""

RESPONSE_BY_MONTH_AND_ATTEMPT = f"""
SELECT {MONTH_NUMBER} AS month_no, campaign, count(*) AS contacts, count(*) FILTER (decision = 'yes') AS subscribed,
       subscribed / contacts AS response_rate, avg(duration) AS mean_duration
FROM {_LABELLED_CONTACTS}
GROUP BY month_no, campaign
"""

CATEGORY_DRIFT = f"""
WITH sides AS (
    SELECT *, false AS is_new FROM campaign_contacts
    UNION ALL BY NAME
    SELECT DISTINCT *, true AS is_new FROM contact_feed
), counts AS (
    SELECT attribute, category, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           old_rows / nullif(sum(old_rows) OVER own, 0) - new_rows / nullif(sum(new_rows) OVER own, 0) AS gap
    FROM {_unpivot_categories("sides")}
    GROUP BY attribute, category
    WINDOW own AS (PARTITION BY attribute)
)
SELECT attribute, sum(abs(gap)) / 2 AS distance, count(category) FILTER (old_rows = 0) AS unseen_categories,
       CAST(coalesce(sum(new_rows) FILTER (old_rows = 0 AND category IS NOT NULL), 0) AS BIGINT) AS unseen_contacts
FROM {_ATTRIBUTES} LEFT JOIN counts USING (attribute)
GROUP BY attribute
"""
