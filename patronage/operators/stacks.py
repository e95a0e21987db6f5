"""Last-in, first-out (LIFO) matching of withdrawals to deposits, parallelised even within a single stack.

Each stack's moves are split into blocks, and each block is summarised by the shortfall it borrows and the surplus it
leaves. Matching these summaries gives the units transferred between blocks. Each block then matches its own
withdrawals, transfers its latest remaining deposits to borrowing blocks, and covers its shortfall with borrowed units.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.workspace import materialize

BLOCK_MOVES = 2**18


def match_lifo(
    moves_df: DataFrame, keys: Sequence[str], block_size: int = BLOCK_MOVES
) -> DataFrame:
    """Return the ``units`` that each withdrawal (``taker``) takes from each deposit (``source``, null if unmatched).

    ``moves_df`` contains the ``keys`` identifying a stack, a unique zero-based ``move`` number that increases in event
    order, and ``units``: positive for a deposit and negative for a withdrawal. A withdrawal consumes the most recent
    preceding deposits with units remaining. Each block spans ``block_size`` consecutive move numbers; the block size
    does not affect the result.
    """

    def block_id(move_col: str) -> Column:
        return F.expr(f"{move_col} DIV {block_size:d}")

    running_window = (
        Window.partitionBy(*keys, block_id("move"))
        .orderBy("move")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        "stack": F.first("move").over(running_window),
        "level": F.sum("units").over(running_window),
    }
    balances_df = materialize(
        moves_df.select(*keys, "move", "units").withColumns(running_cols)
    )
    shortfall = F.greatest(-F.min("level"), F.lit(0))
    blocks_df = balances_df.groupBy(*keys, F.col("stack").alias("move")).agg(
        F.array(-shortfall, F.sum("units") + shortfall).alias("balance")
    )
    summaries_df = blocks_df.withColumn(
        "stack", F.min("move").over(Window.partitionBy(*keys))
    )
    transfers_df = _match_within_stacks(
        summaries_df.withColumn("units", F.explode("balance"))
    ).filter("source IS NOT NULL")

    # A block is keyed by its first move, so a borrowing block sorts after every move in its source blocks.
    outgoing_df = transfers_df.selectExpr(
        "source AS stack", "taker AS move", "-units AS units"
    )
    matches_df = materialize(
        _match_within_stacks(
            balances_df.select(*outgoing_df.columns).union(outgoing_df)
        )
    )
    is_transfer = block_id("taker") != block_id("stack")
    is_unmatched = F.isnull("source")
    incoming_df = matches_df.filter(is_transfer).selectExpr(
        "taker AS stack", "source AS move", "units"
    )
    unmatched_df = matches_df.filter(is_unmatched).selectExpr(
        "stack", "taker AS move", "-units AS units"
    )
    return (
        matches_df.filter(~is_transfer & ~is_unmatched)
        .union(_match_within_stacks(incoming_df.union(unmatched_df)))
        .drop("stack")
    )


def _match_within_stacks(moves_df: DataFrame) -> DataFrame:
    """Run sequential LIFO matching within each ``stack``, in move order."""
    output_cols = ["stack", "taker", "source", "units"]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stack, deposits = None, []
        for batch in batches:
            matches = []
            for stack, move, units in zip(*batch.to_pydict().values(), strict=True):
                if stack != current_stack:
                    current_stack, deposits = stack, []
                if units > 0:
                    deposits.append((move, units))
                while units < 0:
                    source, available = deposits.pop() if deposits else (None, -units)
                    matches.append((stack, move, source, min(available, -units)))
                    if (units := units + available) > 0:
                        deposits.append((source, units))
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(dict.fromkeys(output_cols, pa.int64())))
            )

    sorted_df = (
        moves_df.select("stack", "move", "units")
        .repartition("stack")
        .sortWithinPartitions("stack", "move", "units")
    )
    return sorted_df.mapInArrow(
        match_partition, ", ".join(f"{name} bigint" for name in output_cols)
    )
