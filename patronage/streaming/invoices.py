"""Streaming pipelines for invoice messages and invoice files.

Messages can be redelivered and have arbitrary event times, so these streams set no watermark: they
never drop late data, and keep every message id in the state store instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.values import MONEY_TYPE, PRICE_TYPE, sum_money
from patronage.operators import invoices
from patronage.operators.invoices import DEFAULT_RULES, TYPED_COLUMNS, InvoiceRules
from patronage.operators.segments import SegmentModel
from patronage.sources import exports
from patronage.sources.local import create_local_dataframe
from patronage.sources.text_files import read_first_lines, stream_text_files
from patronage.sources.versions import VersionedFolder
from patronage.streaming import sinks
from patronage.streaming.redelivery import deduplicate_by_key

INGESTED_SCHEMA = (
    "message_id bigint, sent_at timestamp_ntz, invoice_no string, stock_code string, description string,"
    f" quantity int, unit_price {PRICE_TYPE}, invoiced_at timestamp_ntz, customer_id string, country string,"
    f" amount {MONEY_TYPE}"
)
CUSTOMER_SCHEMA = f"customer_id string, recency bigint, frequency bigint, monetary {MONEY_TYPE}, segment int"
DAY_SCHEMA = f"sale_day date, country string, line_count bigint, customers bigint, spend {MONEY_TYPE}"
COUNTRY_SCHEMA = f"country string, line_count bigint, spend {MONEY_TYPE}"

_CUSTOMER_KEY = ["customer_id"]
_DAY_KEY = ["sale_day", "country"]


def ingest(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    rules: InvoiceRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append deduplicated, typed messages to the table read by ``read_ingested``."""
    typed_df = invoices.typed_lines(deduplicate_by_key(messages, ["message_id"]), rules)
    return sinks.append_to_table(
        typed_df.select("message_id", "sent_at", *TYPED_COLUMNS, "amount"),
        folder,
        every,
    )


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_append_table(spark, folder, INGESTED_SCHEMA)


def start_customer_tracking(
    messages: DataFrame,
    model: SegmentModel,
    folder: str,
    every: str | None = None,
    rules: InvoiceRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert each customer's RFM measures and segment into the table read by ``tracked_customers``."""
    events = _deduplicate_events(
        invoices.filter_purchases(messages, rules), _CUSTOMER_KEY, "invoice_no"
    )
    customers = events.groupBy(*_CUSTOMER_KEY).agg(
        F.max("recency").alias("recency"),
        F.count("member").alias("frequency"),
        sum_money("amount").alias("monetary"),
    )
    return sinks.upsert_to_table(
        model.assign(customers).drop("distance"), _CUSTOMER_KEY, folder, every
    )


def tracked_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_upsert_table(spark, folder, _CUSTOMER_KEY, CUSTOMER_SCHEMA)


def track_days(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    rules: InvoiceRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the line count, distinct customer count and spend per sale date and country; see ``tracked_days``."""
    sales = invoices.sales(messages, rules).withColumn(
        "sale_day", F.col("invoiced_at").cast("date")
    )
    daily_totals = (
        _deduplicate_events(sales, _DAY_KEY, "customer_id")
        .groupBy(*_DAY_KEY)
        .agg(
            F.count("message_id").alias("line_count"),
            F.count("member").alias("customers"),
            sum_money("amount").alias("spend"),
        )
    )
    return sinks.upsert_to_table(daily_totals, _DAY_KEY, folder, every)


def tracked_days(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_upsert_table(spark, folder, _DAY_KEY, DAY_SCHEMA)


def start_file_tracking(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    every: str | None = None,
    rules: InvoiceRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Watch ``input_dir`` for invoice files and update the totals read by ``read_country_totals``."""
    output = VersionedFolder(spark, sinks.table_path(folder))

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if output.find(batch_label):
            return
        # Totals are additive, so header rows are aggregated with all other lines and then subtracted.
        headers = read_first_lines(batch_df).select(
            "line_text", F.lit(-1).alias("sign")
        )
        signed_lines = headers.union(batch_df.select("line_text", F.lit(1)))
        lines = invoices.with_amounts(
            exports.parse_records(signed_lines, exports.INVOICE_EXPORT)
        )
        sign = F.col("sign")
        amount = F.when(sign > 0, F.col("amount")).otherwise(-F.col("amount"))
        batch_totals = lines.groupBy("country").agg(
            F.sum(F.isnotnull("invoice_no").cast("bigint") * sign).alias("line_count"),
            sum_money(F.when(rules.is_sale(), amount)).alias("spend"),
            F.sum(sign).alias("records"),
        )
        totals = (
            read_country_totals(spark, folder)
            .unionByName(batch_totals.filter("records > 0").drop("records"))
            .groupBy("country")
            .agg(
                F.sum("line_count").alias("line_count"),
                sum_money("spend").alias("spend"),
            )
        )
        with output.new_version(batch_label) as version:
            version.write("countries", totals)

    return sinks.for_each_batch(
        stream_text_files(spark, input_dir), process_batch, folder, every
    )


def read_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    output = VersionedFolder(spark, sinks.table_path(folder))
    return (
        output.latest().read("countries")
        if output.count()
        else create_local_dataframe(spark, [], COUNTRY_SCHEMA)
    )


def _deduplicate_events(
    lines: DataFrame, group_cols: Sequence[str], distinct_col: str
) -> DataFrame:
    """Union two deduplicated streams: one row per message, and one per ``distinct_col`` value in each group.

    Streaming aggregations do not support exact distinct counts, but counting the second stream's rows gives one.
    State is keyed by message and by distinct value, so it stays evenly distributed even if the groups are skewed.
    """
    messages = deduplicate_by_key(
        lines.select(*group_cols, "message_id", "recency", "amount"), ["message_id"]
    )
    members = lines.filter(F.isnotnull(distinct_col)).select(
        *group_cols, F.col(distinct_col).alias("member"), "message_id"
    )
    return messages.unionByName(
        deduplicate_by_key(members, [*group_cols, "member"], "message_id"),
        allowMissingColumns=True,
    )
