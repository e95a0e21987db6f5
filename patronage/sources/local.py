"""Create DataFrames from small local data, such as a calendar or model coefficients."""

from collections.abc import Iterable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession,
    data: Iterable[Sequence] | pd.DataFrame,
    schema: str | StructType,
) -> DataFrame:
    """Create a DataFrame with ``schema`` from rows (matched by position) or a pandas DataFrame (matched by name).

    The data is transferred via Arrow, which needs no Python worker and preserves wall-clock timestamps.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    if isinstance(data, pd.DataFrame):
        table = pa.Table.from_pandas(data, arrow_schema, preserve_index=False)
    else:
        rows = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
        table = pa.Table.from_pylist(rows, arrow_schema)
    return spark.createDataFrame(table, spark_schema)
