"""Fast approximate aggregations over invoice lines, with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import estimates
from patronage.operators.rfm import MEASURES
from patronage.plans.customers import rfm_history
from patronage.sources.tables import read_table
from patronage.sources.versions import VersionedFolder
from patronage.workspace import new_scratch_path


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by country and month, with subtotals, from persisted sketches."""
    sketches_df = estimates.customer_sketches(
        read_table(spark, data_dir, "invoice_lines")
    )
    with VersionedFolder(
        spark, new_scratch_path(spark, "customer-sketches")
    ).new_version() as version:
        stored_df = version.write("sketches", sketches_df)
    return estimates.estimate_active_customers(stored_df)


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RFM percentiles for setting score bands and outlier thresholds."""
    return estimates.estimate_quantiles(
        rfm_history(spark, data_dir), MEASURES, percents=(1, 20, 40, 50, 60, 80, 99)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and articles appear in at least 0.2% of invoice lines."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return estimates.estimate_frequent_values(
        lines_df, ["customer_id", "stock_code"], share=0.002
    )
