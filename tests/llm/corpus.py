"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces ",
    "12 34 !!",
    "nul\x00inside",
    "no\u00a0break\u2003space",
    "İstanbul ǅ ẞ ΣΑΣ",
    "literal ▁ marker▁",
    "\U0001f600 \U0010ffff 梦想 é e\u0301",
    "<s> </s> <unk> <0x41> ##ing",
    "a" * 3000,
    "long text " * 60_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), "doc_id long, text string")


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        for _ in range(num_words)
    ]


def make_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        assert frame.columns == result.columns
        assert_rows_equal(frame, result.fetchall())
