import gzip
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import Row

from patronage.operators.joins import IncomingBatch
from patronage.sources import exports, filesystem, keyed_table
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.local import create_local_dataframe
from patronage.sources.text_files import read_text_lines
from patronage.sources.versions import VersionedFolder
from tests.comparing import assert_rows_equal, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def set_block_bytes(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(("first", "later"), [(700, 10**8), (1100, 300), (10**8, 700)])
def test_line_numbers_are_independent_of_split_size(
    spark, tmp_path, set_block_bytes, first, later
):
    files = {
        "long.csv": [f"line {i}" for i in range(600)],
        "a b+c%20.csv": ["", "x\ry", "", "end"],
    }
    (tmp_path / "long.csv").write_bytes("\r\n".join(files["long.csv"]).encode())
    (tmp_path / "a b+c%20.csv").write_bytes(
        ("\n".join(files["a b+c%20.csv"]) + "\n").encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "empty.csv").touch()
    files["packed.csv.gz"] = ["one", "two"]
    expected = [
        (name, line_no, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], start=1)
    ]
    set_block_bytes(first)
    lines = read_text_lines(spark, str(tmp_path))
    set_block_bytes(later)
    assert_rows_equal(
        lines, [(line_id, *line) for line_id, line in enumerate(expected)]
    )
    assert "FileScanRDD" in lines._jdf.rdd().toDebugString()


@pytest.mark.parametrize(
    ("source", "name"),
    [("", "day=1/a.csv"), ("*/a*", "day=1/a.csv"), ("day=1/a.csv", "a.csv")],
)
def test_file_name_is_relative_to_source_directory(spark, tmp_path, source, name):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv").write_text("one\n")
    assert_rows_equal(
        read_text_lines(spark, f"{tmp_path}/{source}"), [(0, name, 1, "one")]
    )


def test_infers_column_names_from_header_and_types_from_values(spark, tmp_path):
    (tmp_path / "1.txt").write_text(
        '\ufeff"n";"big";"x.y";"note";"none"\n1;2;3;4\n-5;;" 6.5";"a;b"\n'
    )
    (tmp_path / "2.txt").write_text(
        '"n";"big";"x.y";"note";"none"\n"7";31000000000;8;9;\nbro"ken\n'
    )
    (tmp_path / "3.txt").write_text("N;BIG\n")
    records = exports.parse_with_inferred_schema(
        read_text_lines(spark, str(tmp_path)), ";"
    ).drop("line_id")
    expected_types = {
        "n": "int",
        "big": "bigint",
        "x.y": "double",
        "note": "string",
        "none": "string",
    }
    assert records.dtypes == list(expected_types.items())
    assert_rows_equal(
        records,
        [
            (1, 2, 3.0, "4", None),
            (-5, None, 6.5, "a;b", None),
            (7, 31000000000, 8.0, "9", None),
        ],
    )


def test_local_dataframe_is_identical_for_row_and_pandas_input(spark):
    schema = "a bigint, b double, c string, d date, e timestamp_ntz"
    rows = [
        (1, 2.0, "x", date(2011, 3, 13), datetime(2011, 3, 13, 2, 30)),
        (2, None, None, None, None),
    ]
    reordered_pdf = pd.DataFrame(rows, columns=list("abcde"))[list("edcba")]
    for data in (rows, [Row(*row) for row in rows], reordered_pdf):
        df = create_local_dataframe(spark, data, schema)
        assert df.dtypes == [tuple(field.split()) for field in schema.split(", ")]
        assert collect_rows(df) == rows


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    folder = VersionedFolder(spark, str(tmp_path))
    for value in (1, 2):
        with folder.new_version() as version:
            version.write(
                "pairs",
                create_local_dataframe(
                    spark, [("a", value), (None, 0)], KEY_VALUE_SCHEMA
                ),
                partition_by=["key"],
            )
    assert_rows_equal(folder.latest().read("pairs"), [("a", 2), (None, 0)])
    assert_rows_equal(
        list(folder.newest_first())[-1].read("pairs"), [("a", 1), (None, 0)]
    )
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), folder.new_version("first") as version:
        version.write(
            "pairs", create_local_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA)
        )
        raise InterruptedError
    assert folder.find("first") is None
    with pytest.raises(FileNotFoundError):
        folder.latest()


def test_commit_lookup_does_not_list_all_versions(spark, tmp_path, monkeypatch):
    folder = VersionedFolder(spark, str(tmp_path))
    for batch_id in range(70):
        assert folder.count() == batch_id
        with folder.new_version(f"batch-{batch_id}"):
            pass
    folder = VersionedFolder(spark, str(tmp_path))
    listings = []
    original_names_in = filesystem.names_in
    monkeypatch.setattr(
        filesystem,
        "names_in",
        lambda *args: listings.append(original_names_in(*args)) or listings[-1],
    )
    assert (
        folder.latest().label,
        folder.find("batch-3").number,
        folder.find("batch-70"),
    ) == ("batch-69", 4, None)
    assert len(listings) < 20 and max(map(len, listings)) == 1


def test_rejects_path_traversal_in_version_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"), VersionedFolder(
        spark, str(tmp_path)
    ).new_version("../x"):
        pass


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path), "pairs", ["key"])
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], [None], ["a", None, "c"], [], ["b"], ["b", "d"]]
    ):
        table.upsert(
            create_local_dataframe(
                spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA
            )
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert_rows_equal(table.read(), expected.items())
    lookup_keys = IncomingBatch(
        create_local_dataframe(spark, [("b",), ("b",), (None,), ("z",)], "key string")
    )
    assert_rows_equal(table.rows_for(lookup_keys), [("b", 5), (None, 2)])
    assert any(
        path.name.endswith(keyed_table.COMPACTED) for path in Path(tmp_path).iterdir()
    )
