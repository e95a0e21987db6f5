import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in corpus.TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(params=["small tables", "large tables"])
def either_join(request):
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    if request.param == "large tables":
        request.getfixturevalue("no_broadcast")
