"""Online response model that scores calls as they are logged and trains on their outcomes as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.features import CAMPAIGN_FEATURES, FeatureSet
from patronage.operators.joins import IncomingBatch
from patronage.operators.logistic import fit_response_model
from patronage.operators.online import OnlineLearner
from patronage.operators.response_model import THRESHOLD, ResponseModel
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import SCHEMAS
from patronage.sources.versions import Version
from patronage.streaming import sinks

HISTORY_LABEL = "history"


class OnlineResponseModel:
    """Prequential (test-then-train) model: each call is scored before the model trains on that call's batch.

    Scores are never revised, so they can be evaluated against the labels without leakage. Each call is used
    for training once, with its first valid outcome, in the first batch where both are available.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: FeatureSet = CAMPAIGN_FEATURES,
        memory: float = 1.0,
    ):
        self._spark = spark
        self._folder = folder
        self._features = features
        self._memory = memory
        self._calls = KeyedTable(
            spark, sinks.table_path(folder), "calls", ["contact_id"]
        )

    def start(self, contacts: DataFrame) -> None:
        """Fit the initial model on historical contacts, unless it already exists."""
        if self._calls.folder.find(HISTORY_LABEL):
            return
        examples = self._features.examples(contacts)
        learner = OnlineLearner.from_fit(
            fit_response_model(examples, self._features), examples
        )
        empty_calls = create_local_dataframe(self._spark, [], SCHEMAS["contact_feed"])
        empty_outcomes = create_local_dataframe(
            self._spark, [], SCHEMAS["contact_outcomes"]
        )
        with self._calls.folder.new_version(HISTORY_LABEL) as version:
            self._calls.write(
                version,
                self._news(
                    self._events(empty_calls, empty_outcomes), learner.model, step=0
                ),
            )
            _save(version, learner, step=0)

    def follow(
        self, calls: DataFrame, outcomes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return sinks.for_each_batch(
            self._events(calls, outcomes), self._update, self._folder, every
        )

    def model(self) -> ResponseModel:
        return _load(self._calls.last_update())[0].model

    def scores(self) -> DataFrame:
        """Return each call's scoring ``step`` (1-based batch number), its score, and its label if known.

        A call with a missing feature has no score. An unseen category is treated as the most frequent one
        until the model has trained on it.
        """
        return (
            self._calls.read()
            .filter("call IS NOT NULL")
            .select(
                "contact_id",
                "call.logged_at",
                "call.step",
                "call.probability",
                (F.col("call.probability") > THRESHOLD).cast("int").alias("prediction"),
                "verdict.label",
            )
        )

    def _events(self, calls: DataFrame, outcomes: DataFrame) -> DataFrame:
        outcome_events = self._features.outcome.examples(outcomes).select(
            "contact_id", "decided_at", "outcome_id", "label"
        )
        call_events = calls.select("contact_id", "logged_at", *self._features.columns)
        return call_events.unionByName(outcome_events, allowMissingColumns=True)

    def _news(self, events: DataFrame, model: ResponseModel, step: int) -> DataFrame:
        """Return one row per contact with its scored ``call`` and its ``verdict``; both structs sort by step first."""
        step_col = F.lit(step).alias("step")
        call_struct = F.struct(
            step_col, "logged_at", "probability", *self._features.columns
        )
        outcome_struct = F.struct(step_col, "decided_at", "outcome_id", "label")
        return _get_earliest_per_contact(
            model.score(events, only=self._features.is_complete()).select(
                "contact_id",
                F.when(F.isnotnull("logged_at"), call_struct).alias("call"),
                F.when(F.isnotnull("outcome_id"), outcome_struct).alias("verdict"),
            )
        )

    def _update(self, events: DataFrame, batch_label: str) -> None:
        if self._calls.folder.find(batch_label):
            return
        learner, last_step = _load(self._calls.last_update())
        step = last_step + 1
        batch = IncomingBatch(self._news(events, learner.model, step))
        with self._calls.folder.new_version(batch_label) as version:
            updated_df = self._calls.write(
                version,
                _get_earliest_per_contact(
                    self._calls.rows_for(batch).unionByName(batch.rows)
                ),
            )
            examples = updated_df.filter(
                F.isnotnull("call.probability")
                & F.isnotnull("verdict")
                & (F.greatest("call.step", "verdict.step") == step)
            ).select(
                "verdict.label", *(f"call.{name}" for name in self._features.columns)
            )
            _save(version, learner.learn(examples, self._features, self._memory), step)
        self._calls.compact_if_due()


def _get_earliest_per_contact(df: DataFrame) -> DataFrame:
    return df.groupBy("contact_id").agg(
        F.min("call").alias("call"), F.min("verdict").alias("verdict")
    )


def _save(version: Version, learner: OnlineLearner, step: int) -> None:
    version.write_json("learner", learner.to_dict() | {"step": step})


def _load(version: Version) -> tuple[OnlineLearner, int]:
    state = version.read_json("learner")
    return OnlineLearner.from_dict(state), state["step"]
