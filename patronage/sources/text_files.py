"""Read input text files as a table of numbered lines: ``line_id, file_name, line_no, line_text``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join
from patronage.operators.ranking import compute_running_totals
from patronage.sources import filesystem
from patronage.sources.tables import DEFAULT_BATCH_BYTES, LINE_SCHEMA, STREAM_OPTIONS
from patronage.workspace import freeze_plan

_TEXT_SCHEMA = "value string"
_BLOCK_KEY = ["file_path", "block_start"]


def read_text_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read numbered lines from a folder of text files or from a ``.parquet`` landing table.

    Folders are read recursively, and file names are relative to the source folder. Files are read in place, and line
    IDs do not depend on the input splits.
    """
    if _is_parquet_table(source):
        return spark.read.schema(LINE_SCHEMA).parquet(source)
    return add_line_numbers(
        _with_file_metadata(_read_text(spark, source)),
        filesystem.get_folder_depth(spark, source),
    )


def read_lines_and_file_names(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``read_text_lines``, but also return every ``file_name`` in the listing, so empty files can be detected.

    The listing is ``None`` for a Parquet table. For a folder, it is reused from Spark's scan and stays in the JVM.
    """
    if _is_parquet_table(source):
        return read_text_lines(spark, source), None
    raw_lines = _read_text(spark, source)
    depth = filesystem.get_folder_depth(spark, source)
    jvm = spark._jvm
    input_files = jvm.scala.Predef.genericWrapArray(raw_lines._jdf.inputFiles()).toSeq()
    paths_jdf = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return add_line_numbers(_with_file_metadata(raw_lines), depth), DataFrame(
        paths_jdf, spark
    ).toDF("file_path").select(_file_name_column(depth))


def stream_text_files(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream ``line_text`` with file and block metadata from ``folder``. Files must be complete on arrival."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(
        maxBytesPerTrigger=batch_bytes, **STREAM_OPTIONS
    )
    return _with_file_metadata(reader.text(folder, lineSep="\n"))


def read_first_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the first ``line_text`` of each file, reading only first blocks and skipping line numbering."""
    first_block_lines = raw_lines.filter("block_start = 0").withColumn(
        "_read", F.monotonically_increasing_id()
    )
    return first_block_lines.groupBy("file_path").agg(
        F.min_by("line_text", "_read").alias("line_text")
    )


def add_line_numbers(raw_lines: DataFrame, folder_depth: int) -> DataFrame:
    """Number lines within each file and globally, ordered by file path.

    A task reads each file block sequentially, so a line's position in its block is known locally.
    Only per-block line counts are shuffled, and a large file never has to pass through a single task.
    """
    # Cast to binary so that lines with invalid UTF-8 pass through unchanged.
    scan_columns = {
        "_read": F.monotonically_increasing_id(),
        "line_text": F.col("line_text").cast("binary"),
    }
    # Freeze the plan, or Spark would recompute input splits for each query from the current config and core count.
    lines = freeze_plan(raw_lines.withColumns(scan_columns))
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("_read").alias("_first"), F.count("*").alias("_lines")
    )
    cumulative_counts = compute_running_totals(
        block_stats, [F.col(name) for name in _BLOCK_KEY], {"_until": F.col("_lines")}
    ).rows
    lines_before_block = F.col("_until") - F.col("_lines")
    offsets = cumulative_counts.select(
        *_BLOCK_KEY,
        _file_name_column(folder_depth),
        "_lines",
        "_first",
        (F.col("_first") + F.col("_lines") - 1).alias("_last"),
        (lines_before_block - F.col("_first")).alias("_shift"),
        F.min(lines_before_block)
        .over(Window.partitionBy("file_path"))
        .alias("_file_start"),
    )
    in_block_range = F.col("_read").between(F.col("_first"), F.col("_last"))
    file_changed_error = F.raise_error(
        "A file changed while it was being read; run the job again"
    )
    line_id = F.when(in_block_range, F.col("_read") + F.col("_shift")).otherwise(
        file_changed_error
    )
    return lookup_join(lines, offsets, _BLOCK_KEY, "left", row_count="_lines").select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - F.col("_file_start") + 1).alias("line_no"),
        F.col("line_text").cast("string"),
    )


def _is_parquet_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _read_text(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(_TEXT_SCHEMA).text(
        source, lineSep="\n", recursiveFileLookup=True
    )


def _file_name_column(folder_depth: int) -> Column:
    encoded_name = F.regexp_replace(
        "file_path", rf"\A[^:/]+:(//[^/]*)?(/[^/]+){{{folder_depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    value = F.col("value")
    without_last_byte = F.substring(
        value.cast("binary"), 1, F.octet_length(value) - 1
    ).cast("string")
    line_text = (
        F.when(value.endswith("\r"), without_last_byte)
        .otherwise(value)
        .alias("line_text")
    )
    return raw_lines.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block_start"),
        line_text,
    )
