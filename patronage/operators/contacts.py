"""Prepare and aggregate call data from a telemarketing campaign."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.months import month_number, recode_month
from patronage.functions.values import safe_divide

PREVIOUS_CAMPAIGN_COLUMNS = ("pdays", "previous", "poutcome")


@dataclass(frozen=True)
class Outcome:
    """The target column and its exact positive and negative values. Any other value is treated as undecided."""

    column: str = "decision"
    positive: str = "yes"
    negative: str = "no"

    def is_decided(self) -> Column:
        return F.col(self.column).isin(self.positive, self.negative)

    def label(self) -> Column:
        return (F.col(self.column) == self.positive).cast("int")

    def examples(self, contacts: DataFrame) -> DataFrame:
        """Filter to decided contacts and add ``label``: 1 for the positive value, 0 for the negative."""
        return contacts.filter(self.is_decided()).withColumn("label", self.label())


SUBSCRIPTION = Outcome()


def with_month_numbers(contacts: DataFrame) -> DataFrame:
    """Recode the month names in ``contact_month`` as ``1`` to ``12``, leaving other columns unchanged."""
    return contacts.withColumn("contact_month", recode_month(F.col("contact_month")))


def select_current_campaign(contacts: DataFrame) -> DataFrame:
    """Recode month names as numbers and drop the previous campaign's columns."""
    return with_month_numbers(contacts).drop(*PREVIOUS_CAMPAIGN_COLUMNS)


def deduplicate_calls(feed: DataFrame) -> DataFrame:
    """Return one row per call. Redeliveries are exact duplicates, so partial aggregation drops them before the shuffle."""
    return feed.distinct()


def get_latest_decisions(
    outcomes: DataFrame, outcome: Outcome = SUBSCRIPTION
) -> DataFrame:
    """Return the latest valid decision for each contact, ordered by ``decided_at`` and then ``outcome_id``."""
    latest = F.max(F.struct("decided_at", "outcome_id", outcome.column)).alias("latest")
    return (
        outcomes.filter(outcome.is_decided())
        .groupBy("contact_id")
        .agg(latest)
        .select("contact_id", "latest.*")
    )


def response_by_month_and_attempt(examples: DataFrame) -> DataFrame:
    """Aggregate calls, subscriptions, response rate and mean call duration by month and number of attempts."""
    subscription_count = F.count_if(F.col("label") == 1)
    return examples.groupBy(
        month_number(F.col("contact_month")).alias("month_no"), "campaign"
    ).agg(
        F.count("*").alias("contacts"),
        subscription_count.alias("subscribed"),
        safe_divide(subscription_count, F.count("*")).alias("response_rate"),
        F.avg("duration").alias("mean_duration"),
    )


def calls_per_calendar_month(contacts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count calls for each month in ``calendar``, which must have ``contact_month`` and ``days_in_month`` columns."""
    counts = contacts.groupBy("contact_month").agg(F.count("*").alias("calls"))
    calls = F.coalesce("calls", F.lit(0))
    return calendar.join(counts, "contact_month", "left").select(
        *calendar.columns,
        calls.alias("contacts"),
        safe_divide(calls, F.col("days_in_month")).alias("contacts_per_day")
    )
