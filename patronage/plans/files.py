"""Ingestion, validation and analysis of raw invoice and contact files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs import loading
from patronage.jobs.campaign_response import train_response_model
from patronage.jobs.country_report import report_countries
from patronage.jobs.intake import ingest_invoice_files
from patronage.jobs.segmentation import segment_invoice_files
from patronage.sources import exports
from patronage.sources.tables import table_path
from patronage.sources.text_files import read_text_lines
from patronage.workspace import new_scratch_path


def invoice_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice files as eight string columns, quarantining malformed lines."""
    source_path = table_path(data_dir, "invoice_files")
    output_path = new_scratch_path(spark, "invoice-records")
    return loading.load_invoice_files(spark, source_path, output_path).accepted


def invoice_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice file's header and count its malformed lines and invalid values."""
    return loading.audit_invoice_files(spark, table_path(data_dir, "invoice_files"))


def invoice_file_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invoice file's load status, record count and spend, and the first file with identical content."""
    return ingest_invoice_files(
        spark, table_path(data_dir, "invoice_files"), new_scratch_path(spark, "intake")
    ).files


def contact_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the contact files from all of its values."""
    return exports.infer_types(
        read_text_lines(spark, table_path(data_dir, "contact_files")),
        exports.CONTACT_EXPORT,
    )


def contact_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the contact records that match the declared schema, quarantining all other lines."""
    source_path = table_path(data_dir, "contact_files")
    output_path = new_scratch_path(spark, "contact-records")
    return loading.load_contact_files(spark, source_path, output_path).accepted


def contact_inferred_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact files with an inferred schema and return each record's values as one array per data type."""
    source_path = table_path(data_dir, "contact_files")
    output_path = new_scratch_path(spark, "contact-records")
    export = exports.CONTACT_EXPORT
    loaded_df = loading.load_with_inferred_schema(
        spark, source_path, output_path, export.separator, export.columns
    ).accepted
    cols_by_type = {
        dtype: [name for name, col_type in loaded_df.dtypes[1:] if col_type == dtype]
        for dtype in exports.INFERRED_TYPES
    }
    array_cols = (
        F.array(*names).cast(f"array<{dtype}>").alias(f"{dtype}_values")
        for dtype, names in cols_by_type.items()
    )
    return loaded_df.select("line_id", *array_cols)


def retail_country_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines for the first ten countries in alphabetical order, using SQL."""
    return report_countries(spark, table_path(data_dir, "invoice_files"))


def retail_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the invoice files into three segments by RFM measures at latest-purchase times."""
    source_path = table_path(data_dir, "invoice_files")
    output_path = new_scratch_path(spark, "segmentation")
    return segment_invoice_files(spark, source_path, output_path).segments


def retail_segmentation_by_elbow(
    spark: SparkSession, data_dir: str, max_k: int = 9
) -> DataFrame:
    """Cluster the customers in the invoice files, choosing the number of segments with the elbow method."""
    return retail_elbow_segmentation_job(spark, data_dir, max_k).drop(
        "segments", "chosen_k"
    )


def retail_elbow_segmentation_job(
    spark: SparkSession, data_dir: str, max_k: int = 9
) -> DataFrame:
    """Return each customer's segment for k from 2 to ``max_k``, plus the k and segment chosen by the elbow method."""
    source_path = table_path(data_dir, "invoice_files")
    output_path = new_scratch_path(spark, "segmentation")
    return segment_invoice_files(
        spark, source_path, output_path, max_k, by_elbow=True
    ).segments


def campaign_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a response model on 75% of the valid records in the contact files and score all valid records."""
    source_path = table_path(data_dir, "contact_files")
    output_path = new_scratch_path(spark, "campaign-response")
    return train_response_model(spark, source_path, output_path).scored
