"""Tests for file ingestion with content-based deduplication and schema inference."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage import cli
from patronage.jobs import loading
from patronage.jobs.intake import IngestionLedger, ingest_invoice_files
from patronage.operators import file_contents
from patronage.plans import files, files_sql
from patronage.sources import keyed_table, zone_index
from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.versions import VersionedFolder
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.test_upkeep import stopped_before_commit


def make_numbered_lines(contents: dict[str, dict[int, str]]) -> list[dict]:
    lines = [
        (name, line_no, text)
        for name, file_lines in contents.items()
        for line_no, text in file_lines.items()
    ]
    random.Random(1).shuffle(lines)
    columns = ("line_id", "file_name", "line_no", "line_text")
    return [
        dict(zip(columns, (line_id, *line), strict=True))
        for line_id, line in enumerate(lines)
    ]


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("block_lines", [3, 1000])
def test_deduplication_respects_line_order_and_ignores_numbering_gaps_and_block_size(
    spark, block_lines
):
    rng, contents = random.Random(2), {}
    bodies = [
        [],
        [""],
        ["a", "b"],
        ["b", "a"],
        ["ab"],
        ["a", "b "],
        ["a", "b", "b"],
        [*"abacada"],
        [*"acabada"],
    ]
    for i in range(70):
        body = rng.choice(bodies)
        data_lines = dict(
            zip(sorted(rng.sample(range(2, 20), len(body))), body, strict=True)
        )
        header = {1: f"header {i}"} if i % 3 or not body else {}
        contents[f"{rng.choice('aZé\uff5e\U0001f600')}{i}"] = header | data_lines
    body_by_file = {
        name: [text for line_no, text in lines.items() if line_no != 1]
        for name, lines in contents.items()
    }
    expected = [
        (
            name,
            min(
                other for other in contents if body_by_file[other] == body_by_file[name]
            ),
        )
        for name in contents
    ]
    lines_df = made_up.make_df(spark, "invoice_files", make_numbered_lines(contents))
    assert_rows_equal(file_contents.originals(lines_df, block_lines), expected)

    with_block_df = lines_df.withColumn(
        "block", F.floor(F.col("line_no") / block_lines)
    )
    digests_df = file_contents._digest_files(
        file_contents._digest_blocks(with_block_df)
    )
    assert digests_df.select("digest").distinct().count() == len(bodies)


def test_digest_collisions_are_resolved_by_comparing_lines(spark, monkeypatch):
    monkeypatch.setattr(file_contents, "_line_hash", lambda: F.lit(7).cast("bigint"))
    bodies = {"a": "xyz", "b": "xyw", "c": "xyz", "d": "vyw", "e": "xyw"}
    lines = make_numbered_lines(
        {name: dict(enumerate(body, 2)) for name, body in bodies.items()}
    )
    assert_rows_equal(
        file_contents.originals(made_up.make_df(spark, "invoice_files", lines)),
        zip("abcde", "abadb"),
    )


def test_ingestion_deduplicates_files_by_content_and_is_idempotent(spark, tmp_path):
    header = INVOICE_EXPORT.header.encode()
    first_line = b"1,S,,2,,1.25,A,X"
    second_line = b"2,S,,-1,,9,A,X"
    input_dir = write_files(
        tmp_path / "in",
        {
            "june/a.csv": b"\n".join(
                [header, first_line, second_line, b'bro"ken', b""]
            ),
            "resent.csv": b"\r\n".join(
                [header.upper(), first_line, second_line, b'bro"ken']
            ),
            "july/a.csv": b"\n".join([header, second_line, first_line, b'bro"ken']),
            "part.csv": b"\n".join([header, first_line]),
            # Deliberately invalid UTF-8: these files differ only in one undecodable byte.
            "latin 1.csv": b"\n".join([header, b"3,\xe9"]),
            "latin 2.csv": b"\n".join([header, b"3,\xe8"]),
            "header 1.csv": header,
            "header 2.csv": b"other\n",
        },
    )
    for _ in range(2):
        run = ingest_invoice_files(spark, input_dir, str(tmp_path / "out"))
    version = VersionedFolder(spark, str(tmp_path / "out")).latest()
    assert_rows_equal(
        version.read("skipped"),
        [("resent.csv", "june/a.csv", 2, 2.5), ("header 2.csv", "header 1.csv", 0, 0)],
    )
    expected_counts = {
        "june/a.csv": 2,
        "july/a.csv": 2,
        "part.csv": 1,
        "latin 1.csv": 1,
        "latin 2.csv": 1,
    }
    assert_rows_equal(
        version.read("records").groupBy("file_name").count(), expected_counts.items()
    )
    assert (
        run.files.count(),
        version.read("quarantine").count(),
        run.skipped_spend,
    ) == (8, 2, 2.5)


def test_zero_byte_files_are_listed_as_empty(spark, tmp_path):
    contents = {
        "a/failed +1%.csv": b"",
        "b.csv": b"header\n",
        "c.csv": b"",
        "d +1%.csv": b"header\n1,S,,2,,1,A,X",
    }
    input_dir = write_files(tmp_path / "in box", contents)
    original = "a/failed +1%.csv"
    expected = [
        (original, original, True, 0, 0),
        ("b.csv", original, False, 0, 0),
        ("c.csv", original, False, 0, 0),
    ]
    expected += [("d +1%.csv", "d +1%.csv", True, 1, 2)]
    assert_rows_equal(
        ingest_invoice_files(spark, input_dir, str(tmp_path / "out")).files, expected
    )
    cli.main(["ledger", input_dir, str(tmp_path / "ledger"), "--delivery", "may"])
    assert_rows_equal(
        IngestionLedger(spark, str(tmp_path / "ledger"))
        .files()
        .drop("delivery", "original_delivery"),
        expected,
    )


def sales(spark, quantities: dict[str, list[int]]):
    """Build an ``invoice_files`` DataFrame where each file has a header and one sale per quantity, at unit price 1."""
    contents = {
        name: ["header", *(f"1,S,,{units},,1,A,X" for units in file_quantities)]
        for name, file_quantities in quantities.items()
    }
    return made_up.make_df(
        spark,
        "invoice_files",
        make_numbered_lines(
            {name: dict(enumerate(lines, 1)) for name, lines in contents.items()}
        ),
    )


def test_deduplicates_many_identical_files_with_broadcast_disabled(spark, no_broadcast):
    duplicates = {f"copy {i:02d}": [1, 2] for i in range(45)}
    result_df = file_contents.originals(sales(spark, duplicates | {"other": [2, 1]}))
    assert_rows_equal(
        result_df, [*((name, "copy 00") for name in duplicates), ("other", "other")]
    )


def test_ledger_deduplicates_across_failures_replays_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 1)
    monkeypatch.setattr(keyed_table, "runs_to_merge", len)
    monkeypatch.setattr(zone_index, "MIN_INDEXED_BYTES", 0)
    monkeypatch.setattr(zone_index, "MIN_BYTES_PER_KEY", 1)
    ledger = IngestionLedger(spark, str(tmp_path))
    june_df = sales(spark, {"a": [1, 2], "m": [2, 1], "x/y": [2, 1]})
    ledger.take_in(sales(spark, {"m": [1, 2], "none": []}), "may")
    with stopped_before_commit(monkeypatch):
        ledger.take_in(sales(spark, {"lost": [7]}), "june")
    assert (
        ledger.take_in(june_df, "june").count()
        == ledger.take_in(june_df, "june").count()
        == 3
    )
    assert ledger.table.folder.latest().label == keyed_table.COMPACTED
    ledger.take_in(sales(spark, {"m": [1, 2], "blank": [], "new": [7]}), "july")
    expected = [
        ("may", "m", "may", "m", True, 2, 3),
        ("may", "none", "may", "none", True, 0, 0),
        ("june", "a", "may", "m", False, 2, 3),
        ("june", "m", "june", "m", True, 2, 3),
        ("june", "x/y", "june", "m", False, 2, 3),
        ("july", "m", "may", "m", False, 2, 3),
        ("july", "blank", "may", "none", False, 0, 0),
        ("july", "new", "july", "new", True, 1, 7),
    ]
    assert_rows_equal(ledger.files(), expected)
    expected_counts = [("may", "m", 2), ("june", "m", 2), ("july", "new", 1)]
    assert_rows_equal(
        ledger.records().groupBy("delivery", "file_name").count(), expected_counts
    )


def test_ledger_loads_new_file_despite_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_contents, "_line_hash", lambda: F.lit(7).cast("bigint"))
    ledger = IngestionLedger(spark, str(tmp_path))
    ledger.take_in(sales(spark, {"z": [1, 2]}), "first")
    result_df = ledger.take_in(sales(spark, {"a": [1, 3], "b": [1, 2]}), "second")
    assert_rows_equal(
        result_df.select("file_name", "original", "loaded", "spend"),
        [("a", "a", True, 4), ("b", "z", False, 3)],
    )


def test_streaming_ingestion_skips_previously_loaded_content(spark, tmp_path):
    body = b'\n1,S,,2,,1.25,A,X\nbro"ken\n'
    for new_files in (
        {"sent.csv": b"header" + body},
        {"again.csv": b"other" + body.replace(b"\n", b"\r\n")},
    ):
        cli.main(
            ["ledger", write_files(tmp_path / "in", new_files), str(tmp_path / "out")]
        )
    ledger = IngestionLedger(spark, str(tmp_path / "out"))
    assert_rows_equal(
        ledger.files().filter("NOT loaded"),
        [("batch-1", "again.csv", "batch-0", "sent.csv", False, 1, 2.5)],
    )
    assert_rows_equal(
        ledger.records().select("file_name", "quantity"), [("sent.csv", "2")]
    )
    assert_rows_equal(
        ledger.quarantine().select("delivery", "file_name", "line_no"),
        [("batch-0", "sent.csv", 3)],
    )


def test_single_nonconforming_value_widens_inferred_column_type(spark, tmp_path):
    lines = [
        '1;"2147483647";-3;4;5;x;',
        '+007;2147483648;" 1.50 ";9223372036854775808;5.;"a""b"',
        "-2147483648",
        'a"b',
    ]
    contents = {
        "a.csv": dict(enumerate(["header", *lines[:2]], 1)),
        "b.csv": dict(enumerate(lines[2:], 5)),
    }
    data_dir = made_up.write_tables(
        tmp_path, {"contact_files": make_numbered_lines(contents)}
    )
    result_df = files.contact_inferred_load_job(spark, data_dir)
    assert_matches_sql(result_df, files_sql.CONTACT_VALUES_BY_TYPE, data_dir)
    _, *values = result_df.filter("int_values[0] = 7").first()
    assert values == [[7], [2**31], [1.5, 2.0**63], ["5.", 'a"b', *[None] * 11]]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (b"n;N;line_id", ["n", "column_2", "column_3"]),
        (b'"', ["column_1", "column_2", "column_3"]),
    ],
)
def test_schema_inference_handles_invalid_headers_and_counts_malformed_lines(
    spark, tmp_path, header, names
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": header + b'\n1;2.5;x\nbro"ken\n\n2;3;\n'}
    )
    for _ in range(2):
        loading.load_with_inferred_schema(spark, input_dir, str(tmp_path / "out"), ";")
    version = VersionedFolder(spark, str(tmp_path / "out")).latest()
    assert version.read("accepted").dtypes[1:] == list(
        zip(names, ["int", "double", "string"], strict=True)
    )
    assert_rows_equal(version.read("accepted"), [(1, 1, 2.5, "x"), (4, 2, 3.0, None)])
    assert version.read_json("counts") == {"records": 2, "broken_lines": 2}
