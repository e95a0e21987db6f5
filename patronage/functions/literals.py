"""Helpers for converting Python lists to typed literal columns."""

import json
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_BUCKET = 16


def double_sql_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> Column:
    return _constant_literal([float(value) for value in values], "array<double>")


def double_matrix(rows: Iterable[Sequence[float]]) -> Column:
    return _constant_literal(
        [[float(value) for value in row] for row in rows], "array<array<double>>"
    )


def index_in(values: Sequence[str], text: Column) -> Column:
    """Return the zero-based index of ``text`` in ``values``, or null if it is null or not found.

    The values are stored as a hash table, so the lookup cost per row does not grow with their number.
    """
    buckets = [{} for _ in range(len(values) // _VALUES_PER_BUCKET + 1)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(value.encode()) % len(buckets)].setdefault(value, index)
    bucket_id = (
        (F.crc32(text.cast("binary")) % len(buckets)).cast("int") if buckets[1:] else 0
    )
    keys = F.get(
        _constant_literal(
            [list(entries) for entries in buckets], "array<array<string>>"
        ),
        bucket_id,
    )
    indices = F.get(
        _constant_literal(
            [list(entries.values()) for entries in buckets], "array<array<int>>"
        ),
        bucket_id,
    )
    return F.get(indices, F.array_position(keys, text).cast("int") - 1)


def _constant_literal(values: list, data_type: str) -> Column:
    """Build a literal from one JSON string, which the optimizer constant-folds, to avoid an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
