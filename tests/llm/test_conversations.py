"""Tests for conversation repair. All chat turns are synthetic."""

import functools
import hashlib
import heapq
import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from patronage.llm import conversations, edit_search, queries
from patronage.llm.edit_search import EditCosts
from patronage.llm.tables import read_corpus_table
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\x0b\x0c\r"


@functools.cache
def all_repairs(
    rows: tuple[str, ...], costs: EditCosts, insertions: int
) -> list[tuple[int, str, str]]:
    """Return (cost, audit string, role initials) for each edit sequence that could end a valid conversation."""
    choices = [(costs.insert, "I", role) for role in "ua" if insertions]
    repairs = [] if rows else [(0, "", "")]
    if rows:
        role_initial, defect = rows[0]
        truncation_cost = costs.truncated * (defect == "t")
        retain_choices = [
            (truncation_cost, "K", role_initial),
            *((costs.rerole + truncation_cost, "R", role) for role in "ua"),
        ]
        choices += [
            (costs.delete, "D", ""),
            *([] if defect in "bd" else retain_choices),
        ]
    for edit_cost, edit, role in choices:
        for cost, audit, roles in all_repairs(
            rows[edit != "I" :], costs, insertions - (edit == "I")
        ):
            repairs.append((edit_cost + cost, edit + audit, role + roles))
    return [repair for repair in repairs if re.fullmatch("[sa]?(ua)*", repair[2])]


def uniform_cost_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Find the minimum-cost repair of (role, text, defect) turns using Dijkstra's algorithm."""
    queue, visited = [(0, "", 0, "^", ())], set()
    while True:
        cost, audit, index, last_role, repaired = heapq.heappop(queue)
        if index == len(turns) and last_role in "^a":
            return cost, audit, repaired
        if (index, last_role) in visited:
            continue
        visited.add((index, last_role))
        choices = [(5, "I", role, "") for role in ("user", "assistant")]
        if index < len(turns):
            original_role, text, defect = turns[index]
            heapq.heappush(
                queue, (cost + 2, audit + "D", index + 1, last_role, repaired)
            )
            edits = (
                []
                if defect in "bd"
                else [(0, "K", original_role), (1, "R", "user"), (1, "R", "assistant")]
            )
            choices += [
                (edit_cost + 5 * (defect == "t"), edit, role, text)
                for edit_cost, edit, role in edits
            ]
        for edit_cost, edit, role, text in choices:
            if last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                next_state = (
                    cost + edit_cost,
                    audit + edit,
                    index + (edit != "I"),
                    role[0],
                    (*repaired, (role, text)),
                )
                heapq.heappush(queue, next_state)


def brute_force_repair(
    rows: list[tuple], conv_ids: list | None = None
) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected report rows and repaired turns in plain Python."""
    report, repaired_turns = [], []
    for conv_id in set(conv_ids or [row[0] for row in rows]):
        conv_rows = [
            (turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        messages = [
            row[1:]
            for row in sorted(
                conv_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
            )
        ]
        defects = ""
        for index, (role, text) in enumerate(messages):
            last_char = text.strip(WHITE_SPACE)[-1:]
            defects += (
                "b"
                if not last_char
                else (
                    "d"
                    if (role, text) in messages[:index]
                    else "." if last_char in ".!?" else "t"
                )
            )
        turn_numbers = {turn for turn, _, _ in conv_rows} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(messages)
        )
        cost, audit, repaired = uniform_cost_repair(
            [(*turn, defect) for turn, defect in zip(messages, defects, strict=True)]
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *map(defects.count, "bdt"),
                invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
        repaired_turns += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
        ]
    return report, repaired_turns


def make_dirty_rows(seed: int, sizes: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    noisy_roles = ["user", "assistant", "system", "support", "User", "", None, "é"]
    for conv_id, size in zip([None, *range(len(sizes))], sizes, strict=False):
        for index in range(size):
            role = rng.choice([*noisy_roles, *[("user", "assistant")[index % 2]] * 12])
            text = rng.choice(
                [
                    None,
                    " \n",
                    "Again.",
                    "cut off",
                    "Why?\t",
                    " ",
                    *[f"Line {index}."] * 12,
                ]
            )
            turn = rng.choice([None, index - 1, index + 3, *[index] * 12])
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=1)]
)
def test_edit_search_matches_exhaustive_search(costs):
    rng = random.Random(1)
    kinds = ["s.", "u.", "a.", "x.", "st", "ut", "at", "ub", "ad"]
    patterns = [
        rows for size in range(3) for rows in itertools.product(kinds, repeat=size)
    ]
    for rows in [*patterns, *(tuple(rng.choices(kinds, k=4)) for _ in range(60))]:
        repairs = all_repairs(rows, costs, len(rows) + 1)
        valid_repairs = (
            (cost, audit)
            for cost, audit, roles in repairs
            if re.fullmatch("(s?(ua)+)?", roles)
        )
        assert edit_search.find_min_cost_edits("".join(rows), costs) == min(
            valid_repairs
        )


@pytest.mark.parametrize(
    "kinds", [["u.", "a."], ["s."], ["x."], ["s.", "u.", "a.", "x.", "ut", "ab"]]
)
def test_edit_search_is_fast_and_optimal_on_long_patterns_with_ties(kinds):
    rows = random.Random(2).choices(kinds, k=conversations.PIECE_ROWS)
    start_time = time.process_time()
    result = edit_search.find_min_cost_edits("".join(rows), EditCosts())
    assert time.process_time() - start_time < 2
    assert (
        result
        == uniform_cost_repair(
            [(role_initial, "", defect) for role_initial, defect in rows]
        )[:2]
    )


def test_repair_of_dirty_rows_matches_brute_force(spark):
    rows = make_dirty_rows(3, [1 + size % 12 for size in range(200)])
    rows += [
        (500, turn, ("user", "assistant")[turn % 2], f"{text}.")
        for turn, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    turns_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"piece": F.lit("clash"), "cost": F.lit("clash")}
    )
    repaired_df = conversations.repair_conversations(turns_df)
    conv_ids = [None, 0, 0, 500, 999]
    expected_report, expected_turns = brute_force_repair(rows)
    assert_rows_equal(conversations.build_repair_report(repaired_df), expected_report)
    assert_rows_equal(conversations.explode_repaired_turns(repaired_df), expected_turns)
    selected_report_df = conversations.build_repair_report(
        repaired_df, create_local_dataframe(spark, zip(conv_ids), "conv_id long")
    )
    assert_rows_equal(selected_report_df, brute_force_repair(rows, conv_ids)[0])


@pytest.mark.parametrize(("piece_rows", "fixture"), [(1, "spark"), (7, "no_broadcast")])
def test_chunking_long_conversations_does_not_affect_repairs(
    spark, request, piece_rows, fixture
):
    request.getfixturevalue(fixture)
    rows = [
        *make_dirty_rows(4, [30, 300, *range(1, 40)]),
        *[(900, 1, "user", "The same row.")] * 200,
    ]
    repaired_df = conversations.repair_conversations(
        create_local_dataframe(spark, rows, SCHEMA), piece_rows=piece_rows
    )
    expected_report, expected_turns = brute_force_repair(rows)
    assert_rows_equal(conversations.build_repair_report(repaired_df), expected_report)
    assert_rows_equal(conversations.explode_repaired_turns(repaired_df), expected_turns)
    assert (
        repaired_df.agg(F.max(F.regexp_count("audit", F.lit("[DKR]")))).first()[0]
        == piece_rows
    )


def test_conversations_with_long_texts_are_chunked_by_byte_size(spark):
    rng = random.Random(5)
    rows = [
        (*row[:3], row[3] and row[3] * rng.choice([1, 1, 90, 700]))
        for row in make_dirty_rows(6, [80, 3, 1, 40])
    ]
    repaired_df = conversations.repair_conversations(
        create_local_dataframe(spark, rows, SCHEMA), piece_bytes=2000
    )
    expected_report, expected_turns = brute_force_repair(rows)
    assert_rows_equal(conversations.build_repair_report(repaired_df), expected_report)
    assert_rows_equal(conversations.explode_repaired_turns(repaired_df), expected_turns)
    chunks = [texts for (texts,) in collect_rows(repaired_df.select("turns.text"))]
    assert len(chunks) > 20
    assert (
        max(len("".join(list(filter(None, texts))[:-1]).encode()) for texts in chunks)
        <= 2000
    )


def test_repair_report_covers_all_conversations(spark, sample_dir):
    rows = collect_rows(read_corpus_table(spark, sample_dir, "conversations"))
    assert_rows_equal(
        queries.conversation_repairs(spark, sample_dir), brute_force_repair(rows)[0]
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost something"):
        EditCosts(insert=0)
