"""Streaming queries for logged calls and their outcomes.

Both inputs can be redelivered or arrive arbitrarily late, so these queries set no watermark and never drop late data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.values import seconds_between
from patronage.operators.contacts import SUBSCRIPTION
from patronage.operators.response_model import ResponseModel
from patronage.streaming import sinks
from patronage.streaming.redelivery import deduplicate_by_key

SCORE_SCHEMA = "contact_id bigint, status string, probability double, prediction int"
PAIR_SCHEMA = (
    "outcome_id bigint, contact_id bigint, logged_at timestamp_ntz, decided_at timestamp_ntz,"
    " label int, wait_seconds bigint"
)
# Number of salt buckets. Streaming state depends on it, so a checkpoint cannot be resumed with a different value.
OUTCOME_SLOTS = 4096

_SLOT_KEY = ["contact_id", "slot"]


def start_call_scoring(
    calls: DataFrame, model: ResponseModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each call's status, and its score if it can be scored, to the table read by ``scores``."""
    scored_calls = model.score(
        calls.withColumn("status", model.status()), only=F.col("status") == "scored"
    )
    deduplicated_scores = deduplicate_by_key(
        scored_calls.select("contact_id", "status", "probability", "prediction"),
        ["contact_id"],
    )
    return sinks.append_to_table(deduplicated_scores, folder, every)


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_append_table(spark, folder, SCORE_SCHEMA)


def pair_outcomes(
    calls: DataFrame,
    outcomes: DataFrame,
    folder: str,
    every: str | None = None,
    days: int = 30,
) -> StreamingQuery:
    """Append each outcome decided within ``days`` of its call to the table read by ``pairs``.

    A contact can have any number of outcomes, so the join key is salted with ``slot`` to avoid skew. The first join
    replicates each call to only the slots that its outcomes use, and the second joins on the salted key.
    """
    labelled_outcomes = SUBSCRIPTION.examples(outcomes).select(
        "outcome_id", "contact_id", "decided_at", "label"
    )
    labelled_outcomes = labelled_outcomes.withColumn(
        "slot", F.pmod(F.hash("outcome_id"), F.lit(OUTCOME_SLOTS))
    )
    salted_keys = deduplicate_by_key(labelled_outcomes.select(*_SLOT_KEY), _SLOT_KEY)
    salted_calls = deduplicate_by_key(
        calls.select("contact_id", "logged_at"), ["contact_id"]
    ).join(salted_keys, "contact_id")
    logged_at = F.col("logged_at")
    decided_at = F.col("decided_at")
    matched_outcomes = (
        deduplicate_by_key(labelled_outcomes, ["outcome_id"])
        .join(salted_calls, _SLOT_KEY)
        .filter(
            decided_at.between(logged_at, logged_at + F.make_dt_interval(F.lit(days)))
        )
        .withColumn("wait_seconds", seconds_between(logged_at, decided_at))
    )
    columns = [
        "outcome_id",
        "contact_id",
        "logged_at",
        "decided_at",
        "label",
        "wait_seconds",
    ]
    return sinks.append_to_table(matched_outcomes.select(*columns), folder, every)


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_append_table(spark, folder, PAIR_SCHEMA)
