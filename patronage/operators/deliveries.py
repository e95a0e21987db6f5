"""Split a backlog into chronological batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_batch_boundaries(
    backlog: DataFrame, time_col: str, num_batches: int
) -> list[int]:
    """Return the epoch seconds that split ``backlog`` into at most ``num_batches`` batches of similar row count."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    if not quantiles:
        return []
    return sorted(
        set(
            backlog.agg(
                F.percentile_approx(_epoch_seconds(time_col), quantiles, 1000)
            ).first()[0]
            or ()
        )
    )


def batch_index(time_col: str, boundaries: list[int]) -> Column:
    """Return the index, from 0 to ``len(boundaries)``, of the batch that contains the row's ``time_col``."""
    return sum(
        ((_epoch_seconds(time_col) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def _epoch_seconds(time_col: str) -> Column:
    return (F.col(time_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")
