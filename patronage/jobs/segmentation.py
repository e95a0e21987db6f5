"""Build customer segments from a folder of invoice files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import rfm, segment_quality, segment_reports, segments
from patronage.operators.invoices import DEFAULT_RULES, InvoiceRules
from patronage.operators.sampling import DEFAULT_SEED
from patronage.sources import exports
from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.text_files import read_text_lines
from patronage.sources.versions import VersionedFolder
from patronage.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SegmentationRun:
    segments: DataFrame
    summary: DataFrame
    cost_curve: DataFrame
    customer_ids: int
    broken_lines: int


def segment_invoice_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    k: int = segments.DEFAULT_NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
    rules: InvoiceRules = DEFAULT_RULES,
    by_elbow: bool = False,
) -> SegmentationRun:
    """Segment customers by their RFM metrics at latest-purchase times (see ``rfm.rfm_at_latest_times``).

    Commits one version of ``output_folder`` with the tables ``segments``, ``summary``, ``plot_data``, ``cost_curve``
    and ``quarantine``, and the fitted ``model.json``. ``customer_ids`` counts null as one customer.
    With ``by_elbow``, the elbow method selects the number of segments, up to ``k``. Each row then also has the
    ``chosen_k`` and its ``segments`` for every candidate from 2 up, so choosing a different k requires no rerun.
    """
    lines = read_text_lines(spark, input_folder)
    with VersionedFolder(spark, output_folder).new_version() as version:
        customer_time_df, malformed_count = run_concurrently(
            spark,
            [
                lambda: materialize(
                    rfm.aggregate_by_customer_time(
                        exports.records(lines, INVOICE_EXPORT), rules
                    )
                ),
                lambda: version.write(
                    "quarantine", exports.broken_lines(lines, INVOICE_EXPORT)
                ).count(),
            ],
        )
        scaled, customer_count = run_concurrently(
            spark,
            [
                lambda: segments.ScaledCustomers(
                    rfm.rfm_at_latest_times(customer_time_df).fillna(0, ["monetary"])
                ),
                customer_time_df.select("customer_id").distinct().count,
            ],
        )
        logger.info(
            "%d distinct customer ids; %d broken lines set aside",
            customer_count,
            malformed_count,
        )

        chosen_k, fits_by_k = (
            scaled.fit_at_elbow(k, seed) if by_elbow else (k, {k: scaled.fit(k, seed)})
        )
        model = fits_by_k[chosen_k].model
        model.save(spark, f"{version.path}/model.json")
        segmented_df = output_df = model.assign(scaled.customers).drop("distance")
        if by_elbow:
            output_df = segments.with_segments(
                scaled.customers, [fit.model for fit in fits_by_k.values()]
            )
            output_df = output_df.withColumns(
                {
                    "chosen_k": F.lit(chosen_k),
                    "segment": F.col("segments")[chosen_k - 2],
                }
            )
        written_df, cost_curve, summary, _ = run_concurrently(
            spark,
            [
                lambda: version.write("segments", output_df),
                lambda: version.write(
                    "cost_curve",
                    segment_quality.build_elbow_table(
                        spark, chosen_k, fits_by_k
                    ).coalesce(1),
                ),
                lambda: version.write("summary", segment_reports.profile(segmented_df)),
                lambda: version.write(
                    "plot_data", segmented_df.select(*rfm.MEASURES, "segment")
                ),
            ],
        )
    return SegmentationRun(
        written_df,
        summary.orderBy("segment"),
        cost_curve,
        customer_count,
        malformed_count,
    )
