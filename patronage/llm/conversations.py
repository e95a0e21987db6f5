"""Repair chat transcripts so that user and assistant turns alternate after at most one system turn.

A conversation's rows are ordered by ``turn`` (nulls first), then role, then text. Each row is assigned at most one
fault, the first that applies: *blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier row) or
*truncated* (does not end in ``.``, ``!`` or ``?``). ``edit_search`` finds the minimum-cost repair from the role
initials and fault codes alone; the texts stay in the JVM.

No task collects more than ``piece_rows`` rows of a conversation, or more text than ``piece_bytes`` plus one row.
Larger conversations are split into chunks, identified by the ``piece`` column. Each chunk is solved for all pairs of
grammar states, and only the resulting costs are combined to choose the states at the chunk boundaries.
"""

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm import edit_search
from patronage.llm.edit_search import (
    BLANK,
    DUPLICATE,
    ENDED,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
)
from patronage.llm.tables import with_struct_fields
from patronage.operators.joins import join_on, lookup_join, summary_join
from patronage.workspace import materialize

PIECE_ROWS, PIECE_BYTES = 512, 8 * 1024**2
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_CHUNK_KEY = ["conv_id", "piece"]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_rows: int = PIECE_ROWS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return the repaired ``turns`` (role, text) of each conversation, with its ``METRIC_COLUMNS`` and ``audit``.

    An oversized conversation yields one row per chunk, sequenced by ``piece``, with additive metrics. Any other yields
    a single row with ``is_whole`` set. ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role
    transitions. Ties between equal-cost repairs are broken by the smallest audit string in ASCII order.

    A null role or text is treated as empty, and rows with a null conv_id form one conversation. Repeated rows after the
    first are duplicates. Texts may be of any length, other columns are ignored, and empty input returns no rows.
    """
    string_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turns_df = turns.select("conv_id", F.col("turn").cast("long"), *string_columns)
    # Each chunk has ``piece_rows`` slots, and a long text occupies slots in proportion to its size in bytes.
    uncapped_slots = F.ceil(
        F.octet_length("text").cast("long") * piece_rows / piece_bytes
    )
    slots = F.least(F.greatest(uncapped_slots, F.lit(1)), F.lit(piece_rows))
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.count("*").alias("count"), F.sum(slots).alias("places")
    )
    oversized_df = materialize(
        sizes_df.where(F.col("places") > piece_rows).drop("places")
    )
    if oversized_df.isEmpty():
        return _repair_chunks(_build_single_chunks(turns_df), costs)
    small_df, large_df = (
        lookup_join(turns_df, oversized_df, ["conv_id"], how, "count")
        for how in ("left_anti", "left_semi")
    )
    chunks = _build_single_chunks(small_df).unionByName(
        _split_large_conversations(large_df, slots, costs, piece_rows)
    )
    return _repair_chunks(chunks, costs)


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into rows of conv_id, turn (zero-based), role and text."""
    repaired = materialize(repaired.select(*_CHUNK_KEY, "turns"))
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = repaired.select(
        *_CHUNK_KEY, F.sum(F.size("turns")).over(preceding_window).alias("before")
    ).where("before > 0")
    exploded_df = lookup_join(repaired, offsets, _CHUNK_KEY, "left").select(
        "conv_id", "before", F.posexplode("turns")
    )
    return exploded_df.select(
        "conv_id",
        (F.coalesce("before", F.lit(0)) + F.col("pos")).alias("turn"),
        "col.*",
    )


def build_repair_report(
    repaired: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's ``METRIC_COLUMNS``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    If ``conv_ids`` is given, exactly those conversations are reported; any without rows get zero metrics and the hash
    of the empty string. Partial SHA-256 digests cannot be merged, so the chunks of a large conversation are streamed
    through a single task, one at a time.
    """
    transcript = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)),
        "\n",
    )
    single_chunk_df = repaired.where("is_whole").select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2(transcript, 256).alias("repaired_sha256"),
    )
    multi_chunk_df = repaired.where("NOT is_whole").select(
        *_CHUNK_KEY, *METRIC_COLUMNS, "audit", transcript.cast("binary").alias("lines")
    )
    sorted_df = multi_chunk_df.repartition("conv_id").sortWithinPartitions(*_CHUNK_KEY)
    schema = single_chunk_df.schema.toNullable()
    report = single_chunk_df.unionByName(
        sorted_df.mapInArrow(functools.partial(_merge_chunks, schema=schema), schema)
    )
    if conv_ids is None:
        return report
    defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return join_on(
        conv_ids.select("conv_id").distinct(), report.hint("merge"), ["conv_id"], "left"
    ).fillna(defaults)


def _build_single_chunks(turns_df: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_df = turns_df.repartition("conv_id").withColumns(
        {"is_repeat": is_duplicate, "piece": F.lit(0).cast("long")}
    )
    return _pieces(flagged_df).withColumns(
        {"entry": F.lit(START), "goal": F.lit(ENDED), "is_whole": F.lit(True)}
    )


def _split_large_conversations(
    turns_df: DataFrame, slots: Column, costs: EditCosts, piece_rows: int
) -> DataFrame:
    # The source partition ID acts as a salt that spreads identical rows across range partitions.
    sort_keys = ["conv_id", "turn", "role", "text", "origin"]
    sorted_df = (
        turns_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    slots_df = sorted_df.withColumn("own_place", F.explode(F.sequence(F.lit(1), slots)))
    indexed_df = (
        slots_df.withColumn("place", F.monotonically_increasing_id())
        .where("own_place = 1")
        .drop("own_place")
    )
    hashed_df = materialize(indexed_df.withColumn("digest", F.sha2("text", 256)))
    dedup_keys = ["conv_id", "role", "digest"]
    first_occurrences = hashed_df.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    derived_columns = {
        "is_repeat": F.col("place") > F.col("first"),
        "piece": F.expr(f"place DIV {piece_rows:d}"),
    }
    chunks = materialize(
        _pieces(
            summary_join(hashed_df, first_occurrences, dedup_keys).withColumns(
                derived_columns
            )
        )
    )

    chunk_window = Window.partitionBy("conv_id").orderBy("piece")
    chunk_summaries = chunks.select(
        *_CHUNK_KEY,
        "initials",
        "first_turn",
        "last_turn",
        _state_transition_costs(costs).alias("crossings"),
    )
    boundary_roles = F.concat(
        F.lag(F.right("initials", F.lit(1))).over(chunk_window),
        F.left("initials", F.lit(1)),
    )
    boundaries = chunk_summaries.select(
        *_CHUNK_KEY,
        "crossings",
        F.coalesce(
            F.col("first_turn") - F.lag("last_turn").over(chunk_window) - 1, F.lit(0)
        ).alias("skipped"),
        F.coalesce(_count_illegal_transitions(boundary_roles), F.lit(0)).alias("clash"),
    )
    schema = (
        boundaries.drop("crossings")
        .schema.toNullable()
        .add("entry", "integer")
        .add("goal", "integer")
    )
    chunks_with_states = join_on(
        chunks,
        boundaries.groupBy("conv_id").applyInArrow(_assign_boundary_states, schema),
        _CHUNK_KEY,
    )
    adjusted_metrics = {
        "gaps": F.expr("gaps + greatest(skipped, 0)"),
        "illegal": F.expr("illegal + clash"),
    }
    return chunks_with_states.withColumns(
        adjusted_metrics | {"is_whole": F.lit(False)}
    ).drop("skipped", "clash")


def _pieces(flagged_df: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``rows`` and derive its fault metrics and the pattern used by the edit search."""
    text = F.col("text")
    fault = (
        F.when(~text.rlike(r"[^ \t-\r]"), BLANK)
        .when(F.col("is_repeat"), DUPLICATE)
        .when(~text.rlike(r"[.!?][ \t-\r]*+\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    role_initial = F.left("role", F.lit(1))
    derived = flagged_df.withColumns(
        {
            "fault": fault,
            "initial": F.when(role_initial.isin(*"sua"), role_initial).otherwise("x"),
        }
    )
    chunks = derived.groupBy(*_CHUNK_KEY).agg(
        F.sort_array(
            F.collect_list(
                F.struct("turn", "role", "text", "is_repeat", "initial", "fault")
            )
        ).alias("rows"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        *(
            F.count_if(F.col("fault") == code).alias(name)
            for name, code in FAULTS.items()
        ),
    )
    distinct_turn_count = F.size(F.array_distinct(F.array_compact("rows.turn")))
    derived = {
        "initials": F.array_join("rows.initial", ""),
        "pattern": F.array_join(
            F.zip_with("rows.initial", "rows.fault", lambda a, b: F.concat(a, b)), ""
        ),
        "gaps": F.coalesce(
            F.col("last_turn") - F.col("first_turn") + 1 - distinct_turn_count, F.lit(0)
        ),
    }
    return chunks.withColumns(derived).withColumn(
        "illegal", _count_illegal_transitions(F.col("initials"))
    )


def _count_illegal_transitions(initials: Column) -> Column:
    return (
        F.length(initials) - 1 - F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))
    ).cast("long")


def _repair_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_batch(
        patterns: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        @functools.cache
        def solve(pattern: str, start_state: int, end_state: int) -> tuple:
            cost, audit = edit_search.find_min_cost_edits(
                pattern, costs, start_state, end_state
            )
            return (
                cost,
                audit,
                list(edit_search.replay_edits(pattern, audit, start_state)),
            )

        plan_type = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
        solutions = map(
            solve,
            patterns.to_pylist(),
            start_states.to_pylist(),
            end_states.to_pylist(),
        )
        return pa.array(
            solutions,
            pa.struct({"cost": pa.int64(), "audit": pa.string(), "plan": plan_type}),
        )

    def build_turn(step: Column) -> Column:
        row = F.get("rows", step.row)
        return F.struct(
            F.coalesce(step.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
        )

    solve_udf = F.arrow_udf(
        solve_batch,
        "cost long, audit string, plan array<struct<row: int, role: string>>",
    )
    solved_df = with_struct_fields(chunks, solve_udf("pattern", "entry", "goal"))
    return solved_df.select(
        *_CHUNK_KEY,
        "is_whole",
        *METRIC_COLUMNS,
        "audit",
        F.transform("plan", build_turn).alias("turns"),
    )


def _state_transition_costs(costs: EditCosts) -> Column:
    """Return [entry, goal, cost] for each feasible state transition of a chunk, sorted by audit in ASCII order."""

    def solve_batch(patterns: pa.Array) -> pa.Array:
        @functools.cache
        def solve(pattern: str) -> list[list[int]]:
            state_pairs = itertools.product(
                edit_search.STATES[:ENDED], edit_search.STATES
            )
            solutions = {
                pair: edit_search.find_min_cost_edits(pattern, costs, *pair)
                for pair in state_pairs
            }
            feasible = sorted(
                (audit, *pair, cost)
                for pair, (cost, audit) in solutions.items()
                if cost < math.inf
            )
            return [transition for _, *transition in feasible]

        return pa.array(
            map(solve, patterns.to_pylist()), pa.list_(pa.list_(pa.int32()))
        )

    return F.arrow_udf(solve_batch, "array<array<int>>")("pattern")


def _assign_boundary_states(cuts: pa.Table) -> pa.Table:
    """Assign each chunk's ``entry`` and ``goal`` states along the first minimum-cost path through the conversation."""
    cuts = cuts.sort_by("piece")
    transitions = cuts["crossings"].combine_chunks()
    cost_to_go = {ENDED: 0}
    best_transitions = []
    for chunk_index in reversed(range(len(cuts))):
        min_costs, next_states = {}, bytearray(ENDED)
        for start_state, end_state, cost in transitions[chunk_index].as_py():
            if cost + cost_to_go.get(end_state, math.inf) < min_costs.get(
                start_state, math.inf
            ):
                min_costs[start_state], next_states[start_state] = (
                    cost + cost_to_go[end_state],
                    end_state,
                )
        cost_to_go = min_costs
        best_transitions.append(next_states)
    path = itertools.accumulate(
        reversed(best_transitions),
        lambda state, next_states: next_states[state],
        initial=START,
    )
    states = pa.array(path, pa.int32())
    return (
        cuts.drop_columns("crossings")
        .append_column("entry", states[:-1])
        .append_column("goal", states[1:])
    )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], schema: StructType
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, chunks in itertools.groupby(rows, key=lambda row: row["conv_id"]):
        metrics, audits, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in chunks:
            metrics = {name: total + chunk[name] for name, total in metrics.items()}
            audits.append(chunk["audit"])
            if chunk["lines"]:
                digest.update(separator + chunk["lines"])
                separator = b"\n"
        report = {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report | metrics], to_arrow_schema(schema))
