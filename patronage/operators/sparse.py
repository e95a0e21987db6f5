"""Encoding and scoring for high-cardinality categorical features, such as customer or article IDs.

Unlike ``FeatureLayout``, which embeds its categories as literals, ``SparseLayout`` joins against a lookup table.
Categories are never collected to the driver. During fitting, the weights of the highest-cardinality column stay on the
executors, and the driver holds only a few values for each remaining slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.operators.joins import lookup_join
from patronage.operators.likelihood import fit_penalised
from patronage.operators.ranking import compute_running_totals
from patronage.operators.response_model import with_scores
from patronage.sources.versions import Version
from patronage.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class SparseLayout:
    """Layout of a sparse feature vector with ``size`` slots.

    There is one slot per numeric column in ``numbers``, followed by one per (feature, category, slot) row of ``table``.
    Categories are matched as exact strings, and null is a category of its own.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    table: DataFrame
    size: int

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str],
        numeric_cols: Sequence[str] = (),
    ) -> Self:
        """Assign a slot to every distinct category, regardless of frequency, ordered by column and string value."""
        strings_df = df.select(
            *(F.col(name).cast("string") for name in categorical_cols)
        )
        categories_df = strings_df.unpivot(
            [], list(categorical_cols), "feature", "category"
        ).distinct()
        sort_keys = [
            F.array_position(F.lit(list(categorical_cols)), F.col("feature")),
            F.col("category"),
        ]
        ranked_df, totals = compute_running_totals(
            categories_df, sort_keys, {"slot": F.lit(1)}
        )
        lookup_df = ranked_df.withColumn(
            "slot", (F.col("slot") + len(numeric_cols) - 1).cast("int")
        )
        return cls(
            tuple(numeric_cols),
            tuple(categorical_cols),
            materialize(lookup_df),
            len(numeric_cols) + totals["slot"],
        )

    def widest_column(self) -> range:
        """Return the slot range of the highest-cardinality column."""
        slot_bounds = (
            self.table.groupBy("feature").agg(F.min("slot"), F.max("slot")).collect()
        )
        ranges = (range(first, last + 1) for _, first, last in sorted(slot_bounds))
        return max(ranges, key=len, default=range(0))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` struct with the ascending ``indices`` of the non-zero slots and their ``values``.

        Unseen categories are omitted, and null numeric values are treated as 0.
        """
        joined_df, slot_cols = self.look_up(df, "slot")
        entries = [
            _sparse_entry(F.lit(slot), F.col(name))
            for slot, name in enumerate(self.numbers)
        ]
        entries += [_sparse_entry(F.col(slot_col), F.lit(1)) for slot_col in slot_cols]
        nonzero_entries = F.filter(
            F.array(*entries), lambda entry: entry.slot.isNotNull() & (entry.value != 0)
        )
        features = F.struct(
            F.col("features.slot").alias("indices"),
            F.col("features.value").alias("values"),
        )
        return (
            joined_df.withColumn("features", nonzero_entries)
            .withColumn("features", features)
            .drop(*slot_cols)
        )

    def look_up(self, df: DataFrame, field: str) -> tuple[DataFrame, list[str]]:
        """Join the lookup table's ``field`` for each categorical column; return the result and the new column names."""
        output_cols = {column: f"_{field}_{column}" for column in self.categories}

        def build_lookup(column: str) -> DataFrame:
            feature_df = self.table.filter(F.col("feature") == column)
            return materialize(
                feature_df.select(
                    F.col("category").alias("_category"),
                    F.col(field).alias(output_cols[column]),
                )
            )

        lookup_dfs = run_concurrently(
            df.sparkSession,
            [lambda column=column: build_lookup(column) for column in output_cols],
        )
        for column, lookup_df in zip(output_cols, lookup_dfs, strict=True):
            keyed_df = df.withColumn("_category", F.col(column).cast("string"))
            df = lookup_join(keyed_df, lookup_df, ["_category"], "left").drop(
                "_category"
            )
        return df, list(output_cols.values())

    def as_vector(self, features: Column) -> Column:
        """Convert encoded ``features`` to a sparse MLlib vector.

        A JSON round trip is the only way to build one without leaving the JVM.
        """
        fields = {
            "type": F.lit(0),
            "size": F.lit(self.size),
            "indices": features.indices,
            "values": features.values,
        }
        vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "vector"
        )
        return F.from_json(
            F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
        ).vector


@dataclass(frozen=True)
class SparseModel:
    """Logistic regression model over a ``SparseLayout``.

    Numeric coefficients are stored in ``slopes`` and categorical ones in the ``weight`` column of the layout's table.
    Unless the training data contains both classes, ``intercept`` is None and all scores are null.
    """

    layout: SparseLayout
    intercept: float | None
    slopes: tuple[float, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, layout: SparseLayout, penalty: float = 1.0
    ) -> Self:
        """Fit ``label`` on encoded ``features`` with an L2 penalty of ``penalty / 2`` times the squared weights."""
        grouped_df = train_df.groupBy("label", "features").agg(
            F.count("*").cast("double").alias("weight")
        )
        intercept, weights_df = fit_penalised(
            materialize(grouped_df), layout.size, penalty, layout.widest_column()
        )
        weights_df = materialize(weights_df)
        numeric_slots = range(len(layout.numbers))
        slopes = (
            dict(weights_df.filter(F.col("slot") < len(numeric_slots)).collect())
            if numeric_slots
            else {}
        )
        lookup_df = layout.table.join(weights_df.hint("merge"), "slot", "left").fillna(
            {"weight": 0.0}
        )
        weighted_layout = replace(
            layout, table=materialize(lookup_df.select(*layout.table.columns, "weight"))
        )
        return cls(
            weighted_layout,
            intercept,
            tuple(slopes.get(slot, 0.0) for slot in numeric_slots),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``prediction``. Unseen categories and null numbers contribute 0."""
        joined_df, weight_cols = self.layout.look_up(df, "weight")
        numeric_terms = [
            F.col(name) * slope
            for name, slope in zip(self.layout.numbers, self.slopes, strict=True)
        ]
        terms = (
            F.coalesce(term, F.lit(0.0)) for term in (*numeric_terms, *weight_cols)
        )
        return with_scores(
            joined_df, sum(terms, F.lit(self.intercept).cast("double"))
        ).drop(*weight_cols)

    def save(self, version: Version) -> None:
        """Write the lookup table to ``weights`` and the remaining parameters to ``model.json``."""
        version.write("weights", self.layout.table)
        layout_metadata = {
            name: getattr(self.layout, name)
            for name in ("numbers", "categories", "size")
        }
        version.write_json(
            "model",
            layout_metadata | {"intercept": self.intercept, "slopes": self.slopes},
        )

    @classmethod
    def load(cls, version: Version) -> Self:
        metadata = version.read_json("model")
        lookup_df = version.read("weights")
        layout = SparseLayout(
            tuple(metadata["numbers"]),
            tuple(metadata["categories"]),
            lookup_df,
            metadata["size"],
        )
        return cls(layout, metadata["intercept"], tuple(metadata["slopes"]))


def _sparse_entry(slot: Column, value: Column) -> Column:
    return F.struct(slot.alias("slot"), value.cast("double").alias("value"))
