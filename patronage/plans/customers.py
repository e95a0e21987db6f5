"""Customer recency, frequency and monetary value (RFM) analyses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import evaluation, invoices, repurchase, response, rfm
from patronage.operators.repurchase import REPURCHASE_FEATURES
from patronage.operators.segments import ScaledCustomers, scaled_point
from patronage.sources.tables import read_table
from patronage.sources.versions import VersionedFolder
from patronage.workspace import materialize, new_scratch_path


def rfm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's latest purchase time, invoice count and spend over the full history."""
    return rfm.history(read_table(spark, data_dir, "invoice_lines"))


def rfm_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM measures using only lines whose timestamp matches any customer's latest purchase time."""
    return rfm.rfm_at_latest_times(
        materialize(
            rfm.aggregate_by_customer_time(read_table(spark, data_dir, "invoice_lines"))
        )
    )


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a month-end RFM snapshot for each month in which a customer made a purchase."""
    return rfm.monthly_snapshots(read_table(spark, data_dir, "invoice_lines"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first purchase month."""
    return rfm.cohort_retention(read_table(spark, data_dir, "invoice_lines"))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer RFM quintile scores from 1 to 5, which are robust to outliers."""
    return rfm.with_quantile_scores(rfm_history(spark, data_dir))


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM vector, both raw and scaled to unit standard deviation."""
    population = ScaledCustomers(rfm_history(spark, data_dir))
    return population.customers.select(
        "customer_id",
        scaled_point((1, 1, 1)).alias("features"),
        scaled_point(population.divisors).alias("standardized"),
    )


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending spend with their cumulative share of the total, and write them in rank order."""
    ranking_df = rfm.spend_ranking(read_table(spark, data_dir, "invoice_lines"))
    with VersionedFolder(
        spark, new_scratch_path(spark, "spend-ranking")
    ).new_version() as version:
        return version.write("ranking", ranking_df)


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross spend, returns and net spend per customer."""
    return invoices.returns_by_customer(read_table(spark, data_dir, "invoice_lines"))


def customer_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    days: int = 90,
    until: datetime | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Predict each customer's repurchase probability in the last ``days`` of the history from prior RFM measures.

    The history ends at ``until`` if given, otherwise at the latest sale. Test metrics are committed to ``folder``.
    """
    customers_df = materialize(
        repurchase.customers_at_cutoff(
            read_table(spark, data_dir, "invoice_lines"), days, until
        )
    )
    examples_df = response.split_examples(
        customers_df, REPURCHASE_FEATURES, "customer_id"
    )
    scored_df = response.train_and_score(examples_df, REPURCHASE_FEATURES)
    evaluation.commit_metrics(
        scored_df.filter("is_test"), "Repurchase model on test customers", folder
    )
    return scored_df.select(
        "customer_id", *rfm.MEASURES, "is_test", "label", "probability", "prediction"
    )
