"""Streaming sinks and their checkpoint locations.

Each query owns one folder containing its ``checkpoint`` and its ``table``. When restarted on the same folder,
it resumes from the checkpoint. ``every`` is a trigger interval such as ``"1 minute"``; without one the
query processes all available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.sources.keyed_table import KeyedTable
from patronage.sources.local import create_local_dataframe


def table_path(folder: str) -> str:
    return f"{folder}/table"


def append_to_table(
    stream: DataFrame, folder: str, every: str | None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet table; see ``read_append_table``."""
    return (
        _build_stream_writer(stream, folder, every)
        .format("parquet")
        .start(table_path(folder))
    )


def read_append_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder))


def upsert_to_table(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamingQuery:
    """Upsert the aggregate rows updated by each batch; see ``read_upsert_table``.

    Writes are idempotent: a batch replayed after a restart writes the same rows for the same keys.
    """
    table = _open_keyed_table(aggregated_df.sparkSession, folder, keys)
    writer = _build_stream_writer(aggregated_df, folder, every).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, f"batch-{batch_id}")
    ).start()


def read_upsert_table(
    spark: SparkSession, folder: str, keys: Sequence[str], schema: str
) -> DataFrame:
    table = _open_keyed_table(spark, folder, keys)
    return (
        table.read()
        if table.folder.count()
        else create_local_dataframe(spark, [], schema)
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its label. The callback must use the label to detect replays."""
    return (
        _build_stream_writer(stream, folder, every)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .start()
    )


def _open_keyed_table(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> KeyedTable:
    return KeyedTable(spark, table_path(folder), "rows", keys, indexed=False)


def _build_stream_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
