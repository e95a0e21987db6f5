"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import filesystem

INVOICE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Call columns and types in export order: client attributes, current campaign, previous campaign.
CALL_TYPES = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "in_default": "string",
    "balance": "int",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_day": "int",
    "contact_month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
}
CALL_NUMBERS = tuple(name for name, dtype in CALL_TYPES.items() if dtype == "int")
CALL_CATEGORIES = tuple(name for name, dtype in CALL_TYPES.items() if dtype == "string")

_INVOICE_SCHEMA = ", ".join(f"{name} string" for name in INVOICE_COLUMNS)
_CALL_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CALL_TYPES.items())

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "invoice_lines": _INVOICE_SCHEMA,
    "invoice_files": LINE_SCHEMA,
    "invoice_feed": f"message_id bigint, sent_at timestamp_ntz, {_INVOICE_SCHEMA}",
    "campaign_contacts": f"contact_id bigint, {_CALL_SCHEMA}, decision string",
    "contact_files": LINE_SCHEMA,
    "contact_feed": f"contact_id bigint, logged_at timestamp_ntz, {_CALL_SCHEMA}",
    "contact_outcomes": "outcome_id bigint, contact_id bigint, decided_at timestamp_ntz, decision string",
}

# By default, Spark's file stream source skips files more than a week older than the newest file it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d"}
DEFAULT_BATCH_BYTES = 8 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``batch_bytes`` per micro-batch."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file stream source requires a folder or glob, so match a single file with a glob pattern.
        path = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(maxBytesPerTrigger=batch_bytes, **STREAM_OPTIONS).parquet(
        path
    )
