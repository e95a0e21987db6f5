"""Helpers for selecting and deriving columns."""

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns whose expressions are too expensive to evaluate twice.

    Catalyst inlines a ``withColumn`` expression into every downstream filter that references the
    column, which would parse the same text several times. It does not inline a generator's output.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    struct_fields = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({struct_fields})))"
    )


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return the column name in ``df`` that matches ``name`` case-insensitively."""
    matches = [column for column in df.columns if column.lower() == name.lower()]
    if len(matches) != 1:
        raise ValueError(f"Expected one column named {name!r} among {df.columns}")
    return matches[0]


def select_leading_columns(
    df: DataFrame, num_columns: int, label_col: str
) -> DataFrame:
    """Select the first ``num_columns`` columns by position and ``label_col`` by name, with the label last."""
    label_col = resolve_column_name(df, label_col)
    return df.select(
        *(name for name in df.columns[:num_columns] if name != label_col), label_col
    )
