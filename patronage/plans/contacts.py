"""Preparation, sampling and profiling of campaign contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from patronage.functions.batches import apply_to_batches
from patronage.functions.months import days_before_campaign_end
from patronage.jobs.loading import write_clients_by_outcome
from patronage.jobs.outcome_profile import profile_outcomes
from patronage.operators import contacts, profiling, sampling
from patronage.operators.contacts import SUBSCRIPTION
from patronage.sources.tables import CALL_CATEGORIES, CALL_NUMBERS, read_table
from patronage.workspace import new_scratch_path


def campaign_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts with months recoded as numbers and the previous-campaign columns dropped."""
    return contacts.select_current_campaign(
        read_table(spark, data_dir, "campaign_contacts")
    )


def client_extract_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the client attributes of labelled contacts, partitioned by decision, and return the written rows."""
    return write_clients_by_outcome(
        read_table(spark, data_dir, "campaign_contacts"),
        new_scratch_path(spark, "clients"),
    )


def days_since_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate number of days from each call to the end of the campaign."""
    days_past = days_before_campaign_end(F.col("contact_day"), F.col("contact_month"))
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    return contacts_df.select(
        "contact_id", "contact_day", "contact_month", days_past.alias("days_past")
    )


def next_attempt_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's next attempt number with a vectorised UDF."""
    next_attempt = apply_to_batches(
        lambda attempts: attempts + 1,
        F.col("campaign").cast("bigint"),
        returns=LongType(),
    )
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    return contacts_df.select(
        "contact_id", "campaign", next_attempt.alias("next_attempt")
    )


def contact_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the contacts."""
    return sampling.sample(
        read_table(spark, data_dir, "campaign_contacts"), "contact_id", fraction, seed
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, float] = (0.75, 0.25),
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Assign each contact to the train or test set using a reproducible random split."""
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    split = sampling.assign_split(
        "contact_id", dict(zip(("train", "test"), weights, strict=True)), seed
    )
    return contacts_df.select("contact_id", "decision", split.alias("side"))


def outcome_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class sizes, age statistics and the education distribution for subscribers and non-subscribers."""
    return profile_outcomes(read_table(spark, data_dir, "campaign_contacts"))


def contact_describe_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric attribute, grouped by decision."""
    return profiling.describe_numeric_columns(
        _read_labelled_contacts(spark, data_dir), CALL_NUMBERS, by=["decision"]
    )


def category_shares_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of subscribers, share of non-subscribers and response rate."""
    return profiling.shares_by_outcome(
        _read_labelled_contacts(spark, data_dir), CALL_CATEGORIES
    )


def feature_label_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical attribute's association with the decision and flag label leakage."""
    return profiling.association_with_outcome(
        _read_labelled_contacts(spark, data_dir), CALL_CATEGORIES
    )


def response_by_month_and_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, subscriptions and call duration by month and attempt count."""
    return contacts.response_by_month_and_attempt(
        _read_labelled_contacts(spark, data_dir)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in category distributions between the stored contacts and newly logged calls."""
    feed_df = read_table(spark, data_dir, "contact_feed").select(
        "contact_id", *CALL_CATEGORIES
    )
    baseline_df = read_table(spark, data_dir, "campaign_contacts")
    return profiling.compute_drift(
        baseline_df, contacts.deduplicate_calls(feed_df), CALL_CATEGORIES
    )


def _read_labelled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SUBSCRIPTION.examples(read_table(spark, data_dir, "campaign_contacts"))
