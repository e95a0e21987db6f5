"""Invoice file ingestion with content-based deduplication, so a file resent under a new name is not loaded twice."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.values import sum_money
from patronage.operators.file_contents import FileContents, originals
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules, with_amounts
from patronage.operators.joins import IncomingBatch, lookup_join
from patronage.sources import exports, filesystem
from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.text_files import (
    add_line_numbers,
    read_lines_and_file_names,
    stream_text_files,
)
from patronage.sources.versions import Version, VersionedFolder
from patronage.streaming import sinks
from patronage.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionRun:
    files: DataFrame
    records: DataFrame
    skipped: DataFrame
    skipped_spend: Decimal


def ingest_invoice_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: InvoiceRules = DEFAULT_RULES,
) -> IngestionRun:
    """Ingest invoice files, loading only the first by name from each group of duplicates.

    Files are duplicates if they have the same lines in the same order, ignoring headers. Files that only partially
    overlap are all loaded. A zero-byte file, such as one left by a failed transfer, is listed like a header-only file.

    Commits one version of ``output_folder`` with the ``records`` and ``quarantine`` (malformed lines) of the loaded
    files, plus listings of all ``files`` and of the ``skipped`` ones. Both listings include each file's ``original``,
    its number of ``records`` and the total ``spend`` of its sales.
    """
    lines, file_names = read_lines_and_file_names(spark, input_folder)
    files = _with_loaded_flag(originals(lines, names=file_names))
    new_lines = _filter_loaded_lines(lines, files)
    with VersionedFolder(spark, output_folder).new_version() as version:
        records, _ = run_concurrently(
            spark,
            [
                lambda: version.write("records", _parse_records(new_lines)),
                lambda: version.write(
                    "quarantine", exports.broken_lines(new_lines, INVOICE_EXPORT)
                ),
            ],
        )
        file_listing = version.write(
            "files", _with_totals(files, _aggregate_file_totals(records, rules))
        )
        skipped_files = version.write(
            "skipped", file_listing.filter("NOT loaded").drop("loaded")
        )
        skipped_count, skipped_spend = skipped_files.agg(
            F.count("*"), sum_money("spend")
        ).first()
    logger.info(
        "%d files skipped, which would have added a spend of %s",
        skipped_count,
        skipped_spend,
    )
    return IngestionRun(file_listing, records, skipped_files, skipped_spend)


class IngestionLedger:
    """Incremental invoice file ingestion that deduplicates by content across all deliveries (batches of files).

    Among duplicates, the original is the first file by name in the earliest delivery. File names only break ties, so a
    name can be reused with different content. Incoming files are looked up by fingerprint and compared line by line
    only with stored files whose fingerprint matches. The lines of loaded files are retained for this comparison.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: InvoiceRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = folder
        self.rules = rules
        log_keys = dict.fromkeys(
            ("lines", "records", "quarantine"), ("file_name", "line_id")
        )
        self.table = KeyedTable(
            spark,
            sinks.table_path(folder),
            "files",
            ["fingerprint", "file_name"],
            log_keys,
        )

    def take_in(
        self, lines: DataFrame, delivery_id: str, file_names: DataFrame | None = None
    ) -> DataFrame:
        """Atomically ingest the non-duplicate files in numbered ``lines``, and return the delivery's ``files`` rows.

        ``delivery_id`` may contain letters, digits, ``_`` and ``-``. An already ingested delivery is not read again.
        Pass the ``file_names`` from ``read_lines_and_file_names`` to also list zero-byte files.
        """
        if not (version := self.table.folder.find(delivery_id)):
            with self.table.folder.new_version(delivery_id) as version:
                # Prefix file names with the version and delivery so they are unique and sort in arrival order.
                prefixed_name = F.concat(
                    F.lit(f"{version.number:010d}/{delivery_id}/"), "file_name"
                )
                prefixed_file_names = (
                    None
                    if file_names is None
                    else file_names.withColumn("file_name", prefixed_name)
                )
                self._load(
                    version,
                    lines.withColumn("file_name", prefixed_name),
                    prefixed_file_names,
                )
            self.table.compact_if_due()
        return _build_file_listing(self.table.changed_in(version))

    def follow(
        self, input_folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest files as they arrive in ``input_folder``, treating each micro-batch as one delivery."""
        depth = filesystem.get_folder_depth(self.spark, input_folder)

        def ingest_batch(batch_df: DataFrame, label: str) -> None:
            self.take_in(add_line_numbers(batch_df, depth), label)

        return sinks.for_each_batch(
            stream_text_files(self.spark, input_folder),
            ingest_batch,
            self.folder,
            trigger_interval,
        )

    def files(self) -> DataFrame:
        """Return the original, ``loaded`` flag, record count and spend for each ``delivery`` and ``file_name``."""
        return _build_file_listing(self.table.read())

    def records(self) -> DataFrame:
        """Return the records of all loaded files. A ``line_id`` is unique within its ``delivery``."""
        return _split_delivery_path(self.table.log("records"), "file_name", "delivery")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines of all loaded files."""
        return _split_delivery_path(
            self.table.log("quarantine"), "file_name", "delivery"
        )

    def _load(
        self, version: Version, lines: DataFrame, file_names: DataFrame | None
    ) -> None:
        contents = FileContents.of(lines, names=file_names)
        existing_totals = None
        incoming = IncomingBatch(contents.fingerprints())
        if version.number > 1:
            candidates = IncomingBatch(
                incoming.matching(
                    self.table.near(incoming, "files").filter("loaded"), ["fingerprint"]
                )
            )
            contents += FileContents.of(
                candidates.matching(self.table.near(candidates, "lines"), ["file_name"])
            )
            existing_totals = candidates.rows.select("original", "records", "spend")
        files = _with_loaded_flag(incoming.rows.join(contents.originals(), "file_name"))
        new_lines = self.table.append(
            version,
            "lines",
            _filter_loaded_lines(lines.select(*exports.LINE_COLUMNS), files),
        )
        records, _ = run_concurrently(
            self.spark,
            [
                lambda: self.table.append(
                    version, "records", _parse_records(new_lines)
                ),
                lambda: self.table.append(
                    version,
                    "quarantine",
                    exports.broken_lines(new_lines, INVOICE_EXPORT),
                ),
            ],
        )
        totals = _aggregate_file_totals(records, self.rules)
        self.table.write(
            version,
            _with_totals(
                files,
                totals if existing_totals is None else totals.union(existing_totals),
            ),
        )


def _with_loaded_flag(files: DataFrame) -> DataFrame:
    return files.withColumn("loaded", F.col("file_name") == F.col("original"))


def _filter_loaded_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(
        lines,
        files.filter("NOT loaded").select("file_name"),
        ["file_name"],
        "left_anti",
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    parsed = exports.split_lines(lines, INVOICE_EXPORT).filter(
        "field_count IS NOT NULL"
    )
    return parsed.select("line_id", "file_name", *INVOICE_EXPORT.columns)


def _aggregate_file_totals(records: DataFrame, rules: InvoiceRules) -> DataFrame:
    return (
        with_amounts(records)
        .groupBy(F.col("file_name").alias("original"))
        .agg(
            F.count("*").alias("records"),
            sum_money(F.when(rules.is_sale(), F.col("amount"))).alias("spend"),
        )
    )


def _with_totals(files: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each file to the totals of its original, so skipped duplicates never need to be parsed."""
    return lookup_join(files, totals, ["original"], "left").fillna(
        0, ["records", "spend"]
    )


def _split_delivery_path(df: DataFrame, path_col: str, delivery_col: str) -> DataFrame:
    parts = F.split(path_col, "/", 3)
    return df.withColumns({delivery_col: parts[1], path_col: parts[2]})


def _build_file_listing(stored_files: DataFrame) -> DataFrame:
    listing = _split_delivery_path(
        _split_delivery_path(stored_files, "file_name", "delivery"),
        "original",
        "original_delivery",
    )
    return listing.select(
        "delivery",
        "file_name",
        "original_delivery",
        "original",
        "loaded",
        "records",
        "spend",
    )
