import os
from pathlib import Path

import pytest

from patronage.session import build_session
from tests import made_up
from tests.brute_force import query


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("patronage-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


def write_table_as_files(data_dir: str, table: str, output_dir: Path) -> str:
    """Write a table of text lines to ``output_dir``, one file per ``file_name``."""
    for file_name, lines in query(data_dir, f"FROM {table} ORDER BY line_no").groupby(
        "file_name"
    ):
        (output_dir / file_name).write_text("\n".join(lines.line_text) + "\n")
    return str(output_dir)


@pytest.fixture(scope="session")
def invoice_folder(small_dir, tmp_path_factory):
    return write_table_as_files(
        small_dir, "invoice_files", tmp_path_factory.mktemp("invoices")
    )


@pytest.fixture(scope="session")
def contact_folder(small_dir, tmp_path_factory):
    return write_table_as_files(
        small_dir, "contact_files", tmp_path_factory.mktemp("contacts")
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Force the code paths for tables that are too large to broadcast and have hot keys."""
    monkeypatch.setattr("patronage.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("patronage.operators.joins.ROWS_PER_SLOT", 20)
