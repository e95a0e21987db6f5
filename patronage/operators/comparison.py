"""Paired comparison of two models on the same rows: error reduction and its standard error, overall or by segment.

Rows have a ``label`` and each model's predicted probability as ``<model>_probability``. The two models' errors are
highly correlated, so the per-row difference has much lower variance than either error alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CATEGORY_STRUCT_TYPE = "struct<attribute: string, category: string>"


def paired_errors(
    predictions: DataFrame, baseline: str, challenger: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count (``contacts``), mean squared error per model (``<model>_error``) and ``gain``.

    ``gain`` is the error reduction of ``challenger`` over ``baseline``. ``standard_error`` is the standard error of the
    gain, and is null for fewer than two rows.
    """
    squared_errors = {
        model: (F.col(f"{model}_probability") - F.col("label")) ** 2
        for model in (baseline, challenger)
    }
    gain = squared_errors[baseline] - squared_errors[challenger]
    return predictions.groupBy(*by).agg(
        F.count("*").alias("contacts"),
        *(
            F.avg(error).alias(f"{model}_error")
            for model, error in squared_errors.items()
        ),
        F.avg(gain).alias("gain"),
        F.try_divide(F.stddev_samp(gain), F.sqrt(F.count("*"))).alias("standard_error"),
    )


def paired_errors_by_category(
    predictions: DataFrame, baseline: str, challenger: str, columns: Sequence[str]
) -> DataFrame:
    """Compute ``paired_errors`` for each ``attribute`` in ``columns`` and each ``category`` of it, in a single pass.

    Null is treated as its own category.
    """
    category_structs = [
        F.struct(F.lit(name), F.col(name).cast("string")).cast(_CATEGORY_STRUCT_TYPE)
        for name in columns
    ]
    category_array = F.array(*category_structs).cast(f"array<{_CATEGORY_STRUCT_TYPE}>")
    unpivoted = predictions.select(
        "label",
        f"{baseline}_probability",
        f"{challenger}_probability",
        F.inline(category_array),
    )
    return paired_errors(unpivoted, baseline, challenger, ["attribute", "category"])
