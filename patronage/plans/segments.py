"""Fitting, evaluating and applying customer segmentation models on full-history RFM metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import rfm, segment_quality, segment_reports, segments
from patronage.operators.invoices import deduplicate_messages
from patronage.operators.segments import ScaledCustomers, SegmentModel
from patronage.plans.customers import rfm_history
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import read_table

logger = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of three k-means segments."""
    return segments.segment(rfm_history(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM metrics of each of the three segments."""
    return segment_reports.profile(customer_segments(spark, data_dir))


def segment_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 1,000 customers from each of the three segments for plotting."""
    return segment_reports.sample_plot_points(
        rfm_history(spark, data_dir), per_segment=1000
    )


def segment_count_elbow(
    spark: SparkSession, data_dir: str, max_k: int = 9
) -> DataFrame:
    """Compute the k-means cost for k from 2 to ``max_k`` and select k using the elbow method."""
    return segment_quality.cost_curve(rfm_history(spark, data_dir), max_k)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's silhouette score (-1 to 1) and log the mean."""
    scaled_customers = ScaledCustomers(rfm_history(spark, data_dir))
    scored_df = segment_quality.with_silhouettes(
        scaled_customers.customers, scaled_customers.fit()
    )
    logger.info("Mean silhouette: %s", scored_df.agg(F.avg("silhouette")).first()[0])
    return scored_df.select("customer_id", "segment", "silhouette")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment assignments and their agreement across five random seeds."""
    agreement_df = segment_quality.with_seed_agreement(
        rfm_history(spark, data_dir), seeds=range(5)
    )
    return agreement_df.select("customer_id", "segments", "agreement")


def segments_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments excluding outliers, so a few large accounts do not form their own cluster."""
    return segments.segment_without_outliers(rfm_history(spark, data_dir))


def segments_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments per country, using only that country's invoice lines."""
    rfm_df = rfm.history(read_table(spark, data_dir, "invoice_lines"), by=["country"])
    return segments.segment_per_group(rfm_df, ["country"])


def segment_assign_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and distance to its centroid, using the saved standard model."""
    return SegmentModel.standard().assign(rfm_history(spark, data_dir))


def segment_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of customers per standard segment for each pair of RFM metrics."""
    return segment_reports.build_density_grid(
        segment_assign_saved(spark, data_dir), bins=20
    )


def segment_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the standard model and run 20 iterations on current customers.

    Return the resulting centroids and segment sizes.
    """
    model, sizes = segments.refine_model(
        rfm_history(spark, data_dir), SegmentModel.standard(), passes=20
    )
    rows = [
        (segment_id, *centroid, sizes[segment_id])
        for segment_id, centroid in enumerate(model.centres)
    ]
    schema = "segment int, centre_recency double, centre_frequency double, centre_monetary double, customers bigint"
    return create_local_dataframe(spark, rows, schema)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer migration between the standard segments after adding the invoice feed."""
    new_lines_df = deduplicate_messages(
        read_table(spark, data_dir, "invoice_feed")
    ).drop("message_id")
    return segment_reports.compute_segment_migration(
        read_table(spark, data_dir, "invoice_lines"),
        new_lines_df,
        SegmentModel.standard(),
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by spend for each standard segment."""
    return segment_reports.top_products(
        read_table(spark, data_dir, "invoice_lines"), SegmentModel.standard(), count=10
    )
