"""Binary classification metrics. Inputs have a ``label`` of 0 or 1, and a ``prediction`` or a ``probability``.

Ratios are null when the denominator is zero.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.functions.values import safe_divide
from patronage.operators.ranking import compute_running_totals
from patronage.sources.versions import Version, VersionedFolder
from patronage.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count ``contacts`` for each observed combination of label and prediction."""
    return predictions.groupBy("label", "prediction").agg(
        F.count("*").alias("contacts")
    )


def compute_binary_metrics(
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute confusion counts, accuracy and recall in one pass. Every group in ``groups`` is reported, even if empty."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("label") == 1).alias("positives"),
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(cell)
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        ),
    )
    if groups is not None:
        counts = groups.join(counts, list(group_cols), "left").fillna(
            0, ["contacts", "positives", *CONFUSION_CELLS]
        )
    return counts.withColumns(
        {
            "accuracy": safe_divide(F.col("tp") + F.col("tn"), F.col("contacts")),
            "recall": safe_divide(F.col("tp"), F.col("positives")),
        }
    )


def report_metrics(predictions: DataFrame, title: str, version: Version) -> Row:
    """Write the confusion counts, accuracy and recall to ``metrics.json``, then log and return them."""
    metrics = compute_binary_metrics(predictions).first()
    version.write_json("metrics", metrics.asDict())
    logger.info("%s: %s", title, metrics.asDict())
    return metrics


def commit_metrics(
    predictions: DataFrame, title: str, folder: str | None = None
) -> Row:
    """Run ``report_metrics`` on a new version of ``folder``, which defaults to a new shared scratch path."""
    spark = predictions.sparkSession
    with VersionedFolder(
        spark, folder or new_scratch_path(spark, "metrics")
    ).new_version() as version:
        return report_metrics(predictions, title, version)


def sweep_thresholds(predictions: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute confusion counts, precision and recall at each probability threshold in ``percents``.

    A row is predicted positive when its probability is strictly above the threshold.
    """
    structs_sql = ", ".join(
        f"named_struct('threshold_pct', {percent},"
        f" 'tp', count_if(label = 1 AND probability > {percent}D / 100),"
        f" 'fp', count_if(label = 0 AND probability > {percent}D / 100))"
        for percent in map(int, percents)
    )
    counts = predictions.selectExpr(
        "count_if(label = 1) AS yes",
        "count_if(label = 0) AS no",
        f"array({structs_sql}) AS steps",
    )
    tp, fp = F.col("tp"), F.col("fp")
    return counts.select("yes", "no", F.inline("steps")).select(
        "threshold_pct",
        tp,
        (F.col("no") - fp).alias("tn"),
        fp,
        (F.col("yes") - tp).alias("fn"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, F.col("yes")).alias("recall"),
    )


def compute_decile_gains(predictions: DataFrame, key: str) -> DataFrame:
    """Compute subscribers, mean probability and cumulative gain for each decile, by descending probability."""
    ranked, totals = compute_running_totals(
        predictions.select(key, "label", "probability"),
        [F.desc("probability"), F.asc(key)],
        {"place": F.lit(1), "found": F.col("label")},
    )
    decile = F.expr(f"CAST(1 + 10 * (place - 1) DIV {max(1, totals['place'])} AS int)")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("contacts"),
        F.sum("label").alias("subscribers"),
        F.avg("probability").alias("mean_probability"),
        safe_divide(F.max("found"), F.lit(totals["found"])).alias("captured"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting half."""
    counts_by_score = predictions.groupBy("probability").agg(
        F.count_if(F.col("label") == 1).alias("yes"),
        F.count_if(F.col("label") == 0).alias("no"),
    )
    ranked, totals = compute_running_totals(
        counts_by_score,
        [F.asc("probability")],
        {"all_yes": F.col("yes"), "no_so_far": F.col("no")},
    )
    num_pairs = totals["all_yes"] * totals["no_so_far"]
    if not num_pairs:
        return None
    return (
        ranked.agg(
            F.sum(F.col("yes") * (F.col("no_so_far") - F.col("no") / 2))
        ).first()[0]
        / num_pairs
    )


def log_loss() -> Column:
    """Return the per-row negative log-likelihood, computed from ``log_odds`` so that it stays finite."""
    negative_margin = F.when(F.col("label") == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
