"""Stream deduplication that handles redelivered and arbitrarily late rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Streaming state depends on this value, so a query cannot resume from its checkpoint if it changes.
SALT_BUCKETS = 64


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], salt_col: str | None = None
) -> DataFrame:
    """Keep the first row for each key, treating null as a regular key value.

    Every key stays in the state store, because a watermark would drop late rows. On a stream, ``dropDuplicates``
    shuffles all rows of a key to one task. For hot keys, set ``salt_col`` to a column that varies within a key:
    rows are first deduplicated per key and hash bucket of that column, which is then dropped.
    """
    if salt_col:
        salted_df = stream.withColumn(
            salt_col, F.pmod(F.hash(salt_col), F.lit(SALT_BUCKETS))
        )
        stream = salted_df.dropDuplicates([*keys, salt_col]).drop(salt_col)
    return stream.dropDuplicates(list(keys))
