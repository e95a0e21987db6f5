"""DuckDB reference queries for the analyses in ``features``."""

from collections.abc import Sequence

from patronage.operators.features import CAMPAIGN_FEATURES, CLIENT_FEATURES, FeatureSet
from patronage.plans.values_sql import IS_DECIDED, LABEL, RECODED_MONTH

_ORDER_BY_FREQUENCY = "n DESC, category"
_ORDER_BY_TEXT = "category"
_RECODED_CONTACTS = (
    f"(SELECT * REPLACE ({RECODED_MONTH} AS contact_month) FROM campaign_contacts)"
)
_CLIENT_CATEGORIES = CLIENT_FEATURES.categories


def _category_lists_sql(table: str, columns: Sequence[str], order_by: str) -> str:
    """Build a single-row subquery with each column's ordered categories as ``<column>_list``."""
    list_exprs = ", ".join(f"""(SELECT coalesce(list(category ORDER BY {order_by}), [])
             FROM (SELECT {name} AS category, count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY 1)
            ) AS {name}_list""" for name in columns)
    return f"(SELECT {list_exprs})"


def _category_indexes_sql(table: str, columns: Sequence[str], order_by: str) -> str:
    index_exprs = ", ".join(
        f"list_position({name}_list, {name}) - 1 AS {name}_idx" for name in columns
    )
    return f"SELECT contact_id, {index_exprs} FROM {table}, {_category_lists_sql(table, columns, order_by)}"


def _slots(name: str) -> str:
    return f"[CAST(category = {name} AS DOUBLE) FOR category IN {name}_list[:-2]]"


def _feature_vector_sql(feature_set: FeatureSet) -> str:
    return " || ".join(
        [
            f"CAST([{', '.join(feature_set.numbers)}] AS DOUBLE[])",
            *map(_slots, feature_set.categories),
        ]
    )


def _valid_examples_sql(table: str, feature_set: FeatureSet) -> str:
    not_null_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in feature_set.columns
    )
    return f"(SELECT * FROM {table} WHERE {IS_DECIDED} AND {not_null_predicate})"


def _labelled_vectors_sql(table: str, feature_set: FeatureSet, order_by: str) -> str:
    valid_examples = _valid_examples_sql(table, feature_set)
    return f"""SELECT contact_id, {_feature_vector_sql(feature_set)} AS features, {LABEL} AS label
               FROM {valid_examples}, {_category_lists_sql(valid_examples, feature_set.categories, order_by)}"""


INDEXES_BY_FREQUENCY = _category_indexes_sql(
    "campaign_contacts", [*_CLIENT_CATEGORIES, "decision"], _ORDER_BY_FREQUENCY
)

INDEXES_BY_TEXT = _category_indexes_sql(
    _RECODED_CONTACTS,
    [*_CLIENT_CATEGORIES, "decision", "contact_month"],
    _ORDER_BY_TEXT,
)

ONE_HOT_VECTORS = f"""
SELECT contact_id,
       {", ".join(f"CASE WHEN {name} IS NOT NULL THEN {_slots(name)} END AS {name}_vec" for name in _CLIENT_CATEGORIES)}
FROM campaign_contacts, {_category_lists_sql("campaign_contacts", _CLIENT_CATEGORIES, _ORDER_BY_FREQUENCY)}
"""

CLIENT_VECTORS = _labelled_vectors_sql(
    "campaign_contacts", CLIENT_FEATURES, _ORDER_BY_FREQUENCY
)

CAMPAIGN_VECTORS = _labelled_vectors_sql(
    _RECODED_CONTACTS, CAMPAIGN_FEATURES, _ORDER_BY_TEXT
)

_VALIDATION_CHECKS = [
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in CLIENT_FEATURES.numbers
] + [
    f"CASE WHEN list_position({name}_list, {name}) IS NULL THEN '{name}' END"
    for name in _CLIENT_CATEGORIES
]

FEED_VECTORS = f"""
SELECT contact_id, CASE WHEN problems = [] THEN {_feature_vector_sql(CLIENT_FEATURES)} END AS features, problems
FROM (
    SELECT *, [name FOR name IN [{", ".join(_VALIDATION_CHECKS)}] IF name IS NOT NULL] AS problems
    FROM (SELECT DISTINCT * FROM contact_feed),
         {_category_lists_sql(_valid_examples_sql("campaign_contacts", CLIENT_FEATURES), _CLIENT_CATEGORIES, _ORDER_BY_FREQUENCY)}
)
"""
