import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patronage.llm import queries
from patronage.sources.local import create_local_dataframe
from tests.llm import corpus

QUERIES = [
    queries.document_languages,
    queries.document_toxicity,
    queries.document_token_counts,
    queries.exact_duplicates,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.archived_pages,
    queries.document_shards,
    queries.document_tokens,
    queries.benchmark_leaks,
    queries.document_quality,
    queries.spelling_variants,
    queries.conversation_repairs,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # Synthetic data: "vile" represents an abusive term.
    clean_rows = [(n, corpus.make_text(n, 80)) for n in range(100)]
    toxic_rows = [(n, f"{corpus.make_text(n, 80)} vile") for n in range(100, 130)]
    benchmark_text = corpus.make_text(999, 20)
    edge_case_rows = [
        (300, None),
        (301, " "),
        (None, corpus.make_text(302, 9)),
        (303, corpus.make_text(303, 30_000)),
    ]
    expected_removals = {
        "toxicity": [*toxic_rows, (200, f"VILE {corpus.make_text(200, 80)}")],
        "exact_dedup": [(201, clean_rows[1][1]), clean_rows[2], edge_case_rows[0]],
        "near_dedup": [(202, f"{clean_rows[3][1]} extra")],
        "decontamination": [(203, f"{corpus.make_text(203, 500)} {benchmark_text}")],
    }
    rows = [
        *clean_rows,
        *edge_case_rows[1:],
        *(row for stage_rows in expected_removals.values() for row in stage_rows),
    ]
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("score", "kept", "text_hash", "words", "n_tokens")
    }
    documents_df = corpus.documents(spark, rows).withColumns(conflicting_columns)
    tables = {
        "documents": documents_df,
        "labels": create_local_dataframe(
            spark, [(n, int(n >= 100)) for n in range(130)], "doc_id long, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        for row in expected_removals[name]:
            rows.remove(row)
        assert documents_df.columns == tables["documents"].columns
        assert sorted(
            map(str, (tuple(row[:2]) for row in documents_df.collect()))
        ) == sorted(map(str, rows))

    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in tokenized_rows} == {doc_id for doc_id, _ in rows}
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenized_rows
    )
