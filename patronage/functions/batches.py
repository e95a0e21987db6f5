"""Helpers for applying user-defined vectorized functions to columns."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchFunction = Callable[..., pd.Series]


def apply_to_batches(
    func: BatchFunction, *columns: Column, returns: DataType
) -> Column:
    """Call ``func`` on each batch with one pandas Series per column. It must return a Series of the same length.

    The Series are Arrow-backed, so integers stay exact when a batch contains nulls. A plain
    pandas UDF would convert such a batch to floats.
    """
    invoke = _make_batch_invoker(returns)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return invoke(func, arrays)

    return F.arrow_udf(process_batch, returns)(*columns)


def apply_with_setup(
    setup: Callable[[], AbstractContextManager[BatchFunction]],
    *columns: Column,
    returns: DataType,
) -> Column:
    """Like ``apply_to_batches``, for functions with expensive initialization, such as loading a model or lookup table.

    Each task enters the ``setup()`` context once, calls the yielded function on each of its batches, and then exits it.
    """
    invoke = _make_batch_invoker(returns)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with setup() as func:
            for batch in batches:
                yield invoke(func, batch.flatten())

    input_struct = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return F.arrow_udf(process_batches, returns)(input_struct)


def _make_batch_invoker(
    returns: DataType,
) -> Callable[[BatchFunction, Iterable[pa.Array]], pa.Array]:
    """Return a wrapper that calls a pandas batch function on Arrow arrays.

    The wrapper is a closure so that it is serialized with the tasks, and executors do not need the library installed.
    """
    arrow_type = to_arrow_type(returns)

    def invoke(func: BatchFunction, arrays: Iterable[pa.Array]) -> pa.Array:
        return pa.array(
            func(*(array.to_pandas(types_mapper=pd.ArrowDtype) for array in arrays)),
            type=arrow_type,
        )

    return invoke
