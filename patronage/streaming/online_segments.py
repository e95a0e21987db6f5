"""Online customer segmentation that updates cluster centres from a stream of invoice messages."""

from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.jobs.customer_ledger import HISTORY, CustomerLedger
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules
from patronage.operators.joins import IncomingBatch
from patronage.operators.rfm import MEASURES
from patronage.operators.sampling import DEFAULT_SEED
from patronage.operators.segments import (
    DEFAULT_NUM_SEGMENTS,
    ScaledCustomers,
    SegmentModel,
    scaled_point,
)
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.local import create_local_dataframe
from patronage.sources.versions import Version
from patronage.streaming import sinks

CENTRE_HISTORY_SCHEMA = "step int, segment int, customers bigint, centre_recency double, centre_frequency double, centre_monetary double"


class OnlineSegmentModel:
    """Sequential k-means over customers whose RFM measures change over time.

    Each batch removes updated customers from their segments and reassigns them to the nearest centre.
    A centre is always the exact mean of its members, so repeat buyers are never double-counted, and only
    updated customers are processed. Feature scaling is fixed by the initial fit, which is repeated on
    each batch while there are fewer than ``k`` distinct customer feature vectors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = DEFAULT_NUM_SEGMENTS,
        seed: int = DEFAULT_SEED,
        rules: InvoiceRules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = folder
        self._k = k
        self._seed = seed
        self._ledger = CustomerLedger(spark, f"{folder}/ledger", rules)
        self._members = KeyedTable(
            spark,
            sinks.table_path(folder),
            "members",
            ["customer_id"],
            {"trail": ["step"]},
        )

    def start(self, lines: DataFrame) -> None:
        """Fit the initial segments on historical invoice lines, unless they already exist."""
        self._ledger.start(lines)
        if not self._members.folder.find(HISTORY):
            self._fit(HISTORY)

    def follow(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return sinks.for_each_batch(messages, self.update, self._folder, every)

    def update(self, messages: DataFrame, batch_label: str) -> None:
        """Process one batch idempotently. The ledger and the segments each detect replayed batches."""
        updated_customers = self._ledger.merge(messages, batch_label)
        if self._members.folder.find(batch_label):
            return
        if len(self.model().centres) < self._k:
            self._fit(batch_label)
        else:
            self._move(updated_customers, batch_label)
        self._members.compact_if_due()

    def model(self) -> SegmentModel:
        return _load(self._members.last_update())[0]

    def members(self) -> DataFrame:
        """Return each customer's RFM measures and the segment assigned when those measures last changed."""
        return self._members.read()

    def trail(self) -> DataFrame:
        """Return each segment's size and scaled centre after each batch; step 0 is the initial fit."""
        return self._members.log("trail")

    def _fit(self, batch_label: str) -> None:
        scaled = ScaledCustomers(self._ledger.customers())
        fit_result = scaled.fit(self._k, self._seed)
        with self._members.folder.new_version(batch_label) as version:
            self._members.write(
                version, _assign_segments(fit_result.model, scaled.customers)
            )
            model = replace(
                fit_result.model,
                centres=tuple(cluster.mean for cluster in fit_result.clusters),
            )
            self._save(
                version, model, [cluster.size for cluster in fit_result.clusters]
            )

    def _move(self, updated_customers: DataFrame, batch_label: str) -> None:
        model, sizes = _load(self._members.last_update())
        old_assignments = self._members.rows_for(
            IncomingBatch(updated_customers.select("customer_id"))
        )
        with self._members.folder.new_version(batch_label) as version:
            new_assignments = self._members.write(
                version, _assign_segments(model, updated_customers)
            )
            self._save(
                version,
                *_update_centres(model, sizes, old_assignments, new_assignments),
            )

    def _save(self, version: Version, model: SegmentModel, sizes: list[int]) -> None:
        step = (
            self._members.last_update().read_json("model")["step"] + 1
            if version.number > 1
            else 0
        )
        version.write_json("model", asdict(model) | {"sizes": sizes, "step": step})
        rows = [
            (step, segment, sizes[segment], *centre)
            for segment, centre in enumerate(model.centres)
        ]
        self._members.append(
            version,
            "trail",
            create_local_dataframe(self._spark, rows, CENTRE_HISTORY_SCHEMA).coalesce(
                1
            ),
        )


def _assign_segments(model: SegmentModel, customers: DataFrame) -> DataFrame:
    return model.assign(customers).select("customer_id", *MEASURES, "segment")


def _update_centres(
    model: SegmentModel,
    sizes: list[int],
    old_assignments: DataFrame,
    new_assignments: DataFrame,
) -> tuple[SegmentModel, list[int]]:
    """Return the model and segment sizes after reassignment. An empty segment keeps its previous centre."""
    signed_df = old_assignments.withColumn("sign", F.lit(-1)).unionByName(
        new_assignments.withColumn("sign", F.lit(1))
    )
    point = scaled_point(model.divisors)
    deltas = signed_df.groupBy("segment").agg(
        F.sum("sign"),
        *(F.sum(F.col("sign") * point[axis]) for axis in range(len(MEASURES))),
    )
    centres, sizes = list(model.centres), list(sizes)
    for segment, size_delta, *sum_deltas in deltas.collect():
        total = sizes[segment] * np.array(centres[segment]) + sum_deltas
        sizes[segment] += size_delta
        if sizes[segment]:
            centres[segment] = tuple((total / sizes[segment]).tolist())
    return replace(model, centres=tuple(centres)), sizes


def _load(version: Version) -> tuple[SegmentModel, list[int]]:
    state = version.read_json("model")
    return SegmentModel.from_dict(state), state["sizes"]
