"""Index and one-hot encode categorical columns, and assemble feature vectors.

MLlib's indexer and encoder fail on nulls, empty strings and single-category columns, and sort by
UTF-16 code unit. The layouts here are fitted in one aggregation and applied as plain column expressions.
"""

import enum
import functools
import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.literals import index_in
from patronage.operators.contacts import SUBSCRIPTION, Outcome
from patronage.operators.joins import lookup_join
from patronage.operators.profiling import count_categories
from patronage.operators.ranking import compute_running_totals
from patronage.sources import filesystem

# Up to this many categories are indexed with a literal in the query plan; beyond that, a join is used.
MAX_LISTED_CATEGORIES = 500


class CategoryOrder(enum.Enum):
    """Sort order for a column's categories. Text order compares code points and also breaks frequency ties."""

    FREQUENCY = "most frequent first"
    TEXT = "text order"


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical feature columns, and its target outcome."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    outcome: Outcome = SUBSCRIPTION

    def __post_init__(self):
        if not self.columns:
            raise ValueError("A feature set needs at least one column")
        leaked_columns = [
            name
            for name in self.columns
            if name.lower() in (self.outcome.column.lower(), "label")
        ]
        if leaked_columns:
            raise ValueError(
                f"The label cannot be a feature, or the model reads its answer off it: {leaked_columns}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numbers + self.categories

    def is_complete(self) -> Column:
        return _all_not_null(self.columns)

    def examples(self, contacts: DataFrame) -> DataFrame:
        """Filter to decided contacts with no null features and add ``label``."""
        return self.outcome.examples(contacts.filter(self.is_complete()))


CLIENT_FEATURES = FeatureSet(
    numbers=("age", "balance"),
    categories=("job", "marital", "education", "in_default", "housing", "loan"),
)
CAMPAIGN_FEATURES = FeatureSet(
    numbers=(*CLIENT_FEATURES.numbers, "duration", "campaign"),
    categories=(*CLIENT_FEATURES.categories, "contact_month"),
)
# Features available before the call. Duration is only known afterwards, so it cannot be used to choose whom to call.
PRE_CALL_FEATURES = FeatureSet(
    numbers=(*CLIENT_FEATURES.numbers, "campaign", "previous"),
    categories=(*CLIENT_FEATURES.categories, "contact_month", "contact", "poutcome"),
)


@dataclass(frozen=True)
class FeatureLayout:
    """The slot layout of a feature vector: numeric features first, then each categorical column's categories."""

    numbers: tuple[str, ...]
    categories: Mapping[str, tuple[str, ...]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: FeatureSet,
        order: CategoryOrder = CategoryOrder.FREQUENCY,
    ) -> Self:
        """Fit a layout to ``df``. Cardinality is not capped, as a layout is only as large as one feature or weight vector."""
        return cls(features.numbers, _list_categories(df, features.categories, order))

    def slots(self) -> int:
        return len(self.numbers) + sum(map(len, self.categories.values()))

    def slot_owners(self) -> list[str]:
        """Return the source column of each numeric feature and each category, in slot order."""
        return [
            *self.numbers,
            *(column for column, values in self.categories.items() for _ in values),
        ]

    def index(self, column: str) -> Column:
        """Return the zero-based category index, or null if the value is null or not in the layout."""
        return index_in(self.categories[column], F.col(column))

    def one_hot(self, column: str) -> Column:
        """One-hot encode ``column``, dropping the last category. The result is null when ``index`` is null."""
        width = max(0, len(self.categories[column]) - 1)
        # Every one-hot vector is a slice of the same constant array: a single 1 padded with zeros on both sides.
        padded = F.expr(
            f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
        )
        return F.slice(padded, width + 1 - self.index(column), width)

    def vector(self) -> Column:
        """Assemble the numeric and one-hot features into one array, or null if the row has ``problems``."""
        numeric_features = F.array(*self.numbers).cast("array<double>")
        return F.when(
            _all_not_null(self.numbers),
            F.concat(numeric_features, *map(self.one_hot, self.categories)),
        )

    def problems(self) -> Column:
        """Return the names of the row's feature columns that are null or hold an unseen category."""
        values = {name: F.col(name) for name in self.numbers} | {
            name: self.index(name) for name in self.categories
        }
        return F.array_compact(
            F.array(*(F.when(value.isNull(), name) for name, value in values.items()))
        )

    def is_complete(self) -> Column:
        return _all_not_null((*self.numbers, *self.categories))

    def is_covered(self) -> Column:
        """Check that the row has no null features or unseen categories."""
        category_checks = (self.index(name).isNotNull() for name in self.categories)
        return functools.reduce(operator.and_, category_checks, self.is_complete())

    def to_dict(self) -> dict:
        return {"numbers": self.numbers, "categories": dict(self.categories)}

    @classmethod
    def from_dict(cls, data: Mapping) -> Self:
        return cls(
            tuple(data["numbers"]),
            {name: tuple(values) for name, values in data["categories"].items()},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, path, json.dumps(self.to_dict(), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_dict(json.loads(filesystem.read_text(spark, path)))


def build_feature_vectors(
    contacts: DataFrame, features: FeatureSet, order: CategoryOrder
) -> DataFrame:
    """Add ``label`` and ``features`` to the decided, complete contacts, using a layout fitted to those contacts."""
    examples = features.examples(contacts)
    return examples.withColumn(
        "features", FeatureLayout.learn(examples, features, order).vector()
    )


def with_one_hot(
    df: DataFrame,
    columns: Sequence[str],
    order: CategoryOrder = CategoryOrder.FREQUENCY,
) -> DataFrame:
    """Add ``<column>_vec``: the one-hot encoding with the last category dropped, or null for a null value."""
    layout = FeatureLayout((), _list_categories(df, columns, order))
    return df.withColumns(
        {f"{column}_vec": layout.one_hot(column) for column in columns}
    )


def with_category_indexes(
    df: DataFrame, columns: Sequence[str], order: CategoryOrder
) -> DataFrame:
    """Add ``<column>_idx``: the zero-based category index, or null for a null value. Supports any cardinality."""
    layout = FeatureLayout(
        (), _list_categories(df, columns, order, MAX_LISTED_CATEGORIES + 1)
    )
    if layout.slots() <= MAX_LISTED_CATEGORIES:
        return df.withColumns(
            {f"{column}_idx": layout.index(column) for column in columns}
        )
    indexed_df = df
    for column in columns:
        indexed_df = lookup_join(
            indexed_df, _build_index_table(df, column, order), [column], "left"
        )
    return indexed_df


def _list_categories(
    df: DataFrame,
    columns: Sequence[str],
    order: CategoryOrder,
    limit: int | None = None,
) -> dict[str, tuple[str, ...]]:
    """Collect each column's categories, sorted by ``order``. ``limit`` caps the total across all columns."""
    if not columns:
        return {}
    counts = count_categories(df, columns, rows=F.lit(True)).filter(
        "category IS NOT NULL"
    )
    category_rows = (
        (counts.limit(limit) if limit else counts)
        .select("attribute", "category", "rows")
        .collect()
    )
    category_rows.sort(
        key=lambda row: (
            -row.rows if order is CategoryOrder.FREQUENCY else 0,
            row.category,
        )
    )
    return {
        column: tuple(row.category for row in category_rows if row.attribute == column)
        for column in columns
    }


def _build_index_table(df: DataFrame, column: str, order: CategoryOrder) -> DataFrame:
    counts = (
        df.filter(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("rows"))
    )
    ranked = compute_running_totals(
        counts, _sort_keys(column, order), {"place": F.lit(1)}
    ).rows
    return ranked.select(
        column, (F.col("place") - 1).cast("int").alias(f"{column}_idx")
    )


def _sort_keys(column: str, order: CategoryOrder) -> list[Column]:
    return (
        [F.desc("rows"), F.asc(column)]
        if order is CategoryOrder.FREQUENCY
        else [F.asc(column)]
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return functools.reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))
