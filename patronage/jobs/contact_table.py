"""Persistent contact table, maintained by upserting new calls and late-arriving decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.contacts import deduplicate_calls, get_latest_decisions
from patronage.operators.joins import IncomingBatch, lookup_join
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import CALL_TYPES, SCHEMAS

HISTORY = "history"
# Sort key used to pick a contact's latest decision. Null for decisions from the initial load.
DECISION_ORDER_COLUMNS = ["decided_at", "outcome_id"]


class ContactTable:
    """Table with one row per contact. Merges are atomic, so the previous version stays readable until they commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = KeyedTable(spark, folder, "contacts", ["contact_id"])

    def start(self, contacts: DataFrame) -> None:
        """Run the initial load, unless the table is already initialized."""
        if self._table.folder.find(HISTORY):
            return
        null_order_columns = {
            "decided_at": F.lit(None).cast("timestamp_ntz"),
            "outcome_id": F.lit(None).cast("bigint"),
        }
        with self._table.folder.new_version(HISTORY) as version:
            self._table.write(
                version,
                contacts.select("contact_id", *CALL_TYPES, "decision").withColumns(
                    null_order_columns
                ),
            )
            version.write(
                "unmatched",
                create_local_dataframe(self._spark, [], SCHEMAS["contact_outcomes"]),
            )

    def merge(self, feed: DataFrame, outcomes: DataFrame) -> None:
        """Upsert the calls in ``feed`` and apply each contact's latest valid decision.

        Outcomes for unknown contacts are stored separately and retried on every merge, so calls and
        decisions can arrive in any order. The merge is idempotent.
        """
        latest_version = self._table.folder.latest()
        outcomes = outcomes.unionByName(self.unmatched_outcomes())
        incoming_keys = IncomingBatch(
            feed.select("contact_id").union(outcomes.select("contact_id")).distinct()
        )
        existing = self._table.rows_for(incoming_keys).select(
            "contact_id",
            F.struct(*CALL_TYPES).alias("old_call"),
            F.struct(*DECISION_ORDER_COLUMNS, "decision").alias("old"),
        )
        calls = deduplicate_calls(feed).select(
            "contact_id", F.struct(*CALL_TYPES).alias("new_call")
        )
        decisions = get_latest_decisions(outcomes).select(
            "contact_id", F.struct(*DECISION_ORDER_COLUMNS, "decision").alias("new")
        )
        merged = (
            existing.join(calls, "contact_id", "full")
            .join(decisions, "contact_id", "left")
            .withColumns(
                {
                    "call": F.coalesce("new_call", "old_call"),
                    "won": F.greatest("old", "new"),
                }
            )
            .select(
                "contact_id",
                "call.*",
                "won.decision",
                *(f"won.{name}" for name in DECISION_ORDER_COLUMNS),
            )
        )
        with self._table.folder.new_version("merge", after=latest_version) as version:
            matched_ids = self._table.write(version, merged).select("contact_id")
            version.write(
                "unmatched",
                lookup_join(
                    outcomes, matched_ids, ["contact_id"], "left_anti"
                ).distinct(),
            )
        self._table.compact_if_due()

    def contacts(self) -> DataFrame:
        return self._table.read().drop(*DECISION_ORDER_COLUMNS)

    def unmatched_outcomes(self) -> DataFrame:
        """Return the outcomes that have no matching contact yet."""
        return self._table.last_update().read("unmatched")
