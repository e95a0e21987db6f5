"""Data profiling: column summary statistics, association between categories and an outcome, and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.values import PRICE_TYPE, safe_divide
from patronage.operators.joins import join_on
from patronage.operators.projection import with_columns_evaluated_once
from patronage.sources.local import create_local_dataframe
from patronage.workspace import materialize


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum per group and ``attribute``."""
    summaries = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
    )


def describe_text_columns(
    df: DataFrame, numeric_exprs: Mapping[str, Column | None]
) -> DataFrame:
    """Summarize text columns, adding numeric statistics where ``numeric_exprs`` provides a parsing expression."""
    parsed_cols = {
        f"_{name}": F.lit(None).cast("int") if expr is None else expr
        for name, expr in numeric_exprs.items()
    }
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_text"),
            F.max(name).alias("max_text"),
            F.count(parsed_col).alias("number_count"),
            safe_divide(F.sum(parsed_col), F.count(parsed_col)).alias("mean"),
            F.stddev_samp(parsed_col).alias("stddev"),
            F.min(parsed_col).cast(PRICE_TYPE).alias("min_number"),
            F.max(parsed_col).cast(PRICE_TYPE).alias("max_number"),
        )
        for name, parsed_col in zip(numeric_exprs, parsed_cols, strict=True)
    ]
    summary_df = with_columns_evaluated_once(df, **parsed_cols).agg(
        F.array(*summaries).alias("summaries")
    )
    return summary_df.select(F.inline("summaries"))


def count_categories(
    df: DataFrame, attributes: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the rows matching each condition per ``attribute`` and ``category``, including the null category."""
    flagged_df = df.select(
        *attributes, *(condition.alias(name) for name, condition in conditions.items())
    )
    return (
        flagged_df.unpivot(list(conditions), list(attributes), "attribute", "category")
        .groupBy("attribute", "category")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def shares_by_outcome(examples: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each category's share of subscribers and of non-subscribers, and its response rate.

    Rows with a null category count towards their class total, but the null category's own share is 0.
    """
    counts_df = _with_attribute_totals(
        _counts_by_label(examples, attributes), "yes_count", "no_count"
    )
    yes_count = F.col("yes_count")
    no_count = F.col("no_count")
    has_category = F.isnotnull("category").cast("int")
    return counts_df.select(
        "attribute",
        "category",
        yes_count,
        no_count,
        safe_divide(yes_count * has_category, F.col("all_yes_count")).alias(
            "share_of_yes"
        ),
        safe_divide(no_count * has_category, F.col("all_no_count")).alias(
            "share_of_no"
        ),
        safe_divide(yes_count, yes_count + no_count).alias("response_rate"),
    )


def association_with_outcome(
    examples: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and the label, ignoring nulls.

    ``gives_label_away`` flags possible label leakage: both classes occur, but never within the same category.
    """
    non_null_df = _counts_by_label(examples, attributes).filter("category IS NOT NULL")
    counts_df = _with_attribute_totals(non_null_df, "yes_count", "no_count")
    yes_count, no_count, yes_total, no_total = (
        F.col(name).cast("double")
        for name in ("yes_count", "no_count", "all_yes_count", "all_no_count")
    )
    # Combined chi-square contribution of a category's two cells in the contingency table.
    contribution = F.try_divide(
        (yes_count * no_total - no_count * yes_total) ** 2,
        (yes_count + no_count) * yes_total * no_total,
    )
    metrics_df = counts_df.groupBy("attribute").agg(
        F.sum(F.col("yes_count") + F.col("no_count")).alias("contacts"),
        F.count("*").alias("categories"),
        F.when(F.count("*") > 1, F.sum(contribution)).alias("chi_square"),
        F.bool_and((yes_total * no_total > 0) & (yes_count * no_count == 0)).alias(
            "gives_label_away"
        ),
    )
    return _join_to_all_attributes(attributes, metrics_df).select(
        "attribute",
        F.coalesce("contacts", F.lit(0)).alias("contacts"),
        F.coalesce("categories", F.lit(0)).alias("categories"),
        "chi_square",
        F.sqrt(F.col("chi_square") / F.col("contacts")).alias("cramers_v"),
        F.coalesce("gives_label_away", F.lit(False)).alias("gives_label_away"),
    )


def compute_drift(
    baseline_df: DataFrame, current_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each attribute's total variation distance from the baseline, and counts of unseen categories and their rows."""
    combined_df = baseline_df.select(
        *attributes, F.lit(False).alias("is_new")
    ).unionByName(current_df.select(*attributes, F.lit(True).alias("is_new")))
    counts_df = count_categories(
        combined_df, attributes, old=~F.col("is_new"), new=F.col("is_new")
    )
    share_diff = F.abs(
        safe_divide(F.col("old"), F.col("all_old"))
        - safe_divide(F.col("new"), F.col("all_new"))
    )
    is_unseen = F.isnotnull("category") & (F.col("old") == 0)
    metrics_df = (
        _with_attribute_totals(counts_df, "old", "new")
        .groupBy("attribute")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"),
            F.count_if(is_unseen).alias("unseen_categories"),
            F.sum(F.when(is_unseen, F.col("new"))).alias("unseen_contacts"),
        )
    )
    return _join_to_all_attributes(attributes, metrics_df).fillna(
        0, ["unseen_categories", "unseen_contacts"]
    )


def profile_classes(
    df: DataFrame, label_col: str, category_col: str, numeric_col: str
) -> DataFrame:
    """Return one row per class and category with the class size, the category's fraction of it, and the class's
    statistics for ``numeric_col``. The null category is included, with a fraction of 0.
    """
    class_stats_df = df.groupBy(label_col).agg(
        F.count("*").alias("class_size"),
        F.count(numeric_col).alias(f"{numeric_col}_count"),
        F.avg(numeric_col).alias(f"{numeric_col}_mean"),
        F.stddev_samp(numeric_col).alias(f"{numeric_col}_stddev"),
        F.min(numeric_col).alias(f"{numeric_col}_min"),
        F.max(numeric_col).alias(f"{numeric_col}_max"),
    )
    counts_df = df.groupBy(label_col, category_col).agg(
        F.count(category_col).alias("named")
    )
    fraction = safe_divide(F.col("named"), F.col("class_size")).alias("fraction")
    return join_on(counts_df, class_stats_df, [label_col]).select(
        label_col, category_col, "class_size", fraction, *class_stats_df.columns[2:]
    )


def _counts_by_label(examples: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return count_categories(
        examples,
        attributes,
        yes_count=F.col("label") == 1,
        no_count=F.col("label") == 0,
    )


def _with_attribute_totals(counts_df: DataFrame, *columns: str) -> DataFrame:
    """Add each column's per-attribute total as ``all_<column>``. The broadcast side has only one row per attribute."""
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy("attribute").agg(
        *(F.sum(name).alias(f"all_{name}") for name in columns)
    )
    return counts_df.join(F.broadcast(totals_df), "attribute")


def _join_to_all_attributes(
    attributes: Sequence[str], metrics_df: DataFrame
) -> DataFrame:
    attributes_df = create_local_dataframe(
        metrics_df.sparkSession, [(name,) for name in attributes], "attribute string"
    )
    return attributes_df.join(metrics_df, "attribute", "left")
