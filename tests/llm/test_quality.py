import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import quality, queries
from patronage.llm.quality import Ftrl, NgramHasher, QualityLearner
from patronage.llm.tables import is_in_fold, labelled_sample, read_corpus_table
from patronage.sources.local import create_local_dataframe
from patronage.sources.versions import VersionedFolder
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: all-caps exclamations or a single repeated word."""
    words = corpus.words(seed, 30)
    return (
        " ".join(f"{word.upper()}!!" for word in words)
        if seed % 2
        else " ".join(words[:1] * 30)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, junk(n), 0) if n % 5 == 0 else (n, corpus.make_text(n, 30), 1)
        for n in range(300)
    ]
    df = create_local_dataframe(spark, rows, "doc_id long, text string, quality int")
    return df.drop("quality"), df.drop("text")


def reference_ftrl_update(
    state: dict, rows: list[tuple[dict, float]], optimizer: Ftrl, intercept: float
) -> dict:
    """Apply the published per-coordinate FTRL-Proximal update. `state` maps feature indices to (z, n)."""
    state = dict(state)
    for features, label in rows:
        weights = {
            index: reference_ftrl_weight(*state.get(index, (0, 0)), optimizer)
            for index in features
        }
        probability = 1 / (
            1
            + math.exp(
                -intercept
                - sum(weights[index] * value for index, value in features.items())
            )
        )
        for index, value in features.items():
            (z, n), gradient = state.get(index, (0, 0)), (probability - label) * value
            sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / optimizer.alpha
            state[index] = z + gradient - sigma * weights[index], n + gradient**2
    return state


def reference_ftrl_weight(z: float, n: float, optimizer: Ftrl) -> float:
    denominator = (optimizer.beta + math.sqrt(n)) / optimizer.alpha + optimizer.l2
    return (
        0.0
        if abs(z) <= optimizer.l1
        else -(z - math.copysign(optimizer.l1, z)) / denominator
    )


def extract_features(text: str | None, hasher: NgramHasher) -> dict[int, float]:
    row = hasher.encode(pa.array([text], pa.string()))
    return dict(zip(row.slots.tolist(), row.values.tolist(), strict=True))


@pytest.mark.parametrize(("folder", "junk_found"), [("sf0.01", 0.9), ("sf0.1", 0.95)])
def test_classifies_held_out_documents_accurately(spark, folder, junk_found):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    scored_df = queries.document_quality(spark, data_dir)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    predictions = (
        scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert predictions[predictions.quality == 1].predicted.mean() > 0.99
    assert 1 - predictions[predictions.quality == 0].predicted.mean() > junk_found
    assert (predictions.predicted == (predictions.score >= 0.7)).all()


@pytest.mark.parametrize("per_shard", [1000, 70])
def test_weights_match_reference_ftrl_averaged_over_shards(examples, per_shard):
    hasher, optimizer, state, intercept = (
        NgramHasher(bits=10),
        Ftrl(),
        {},
        math.log(241 / 61),
    )
    sample_df = labelled_sample(*examples, "quality", 1000, per_shard).withColumn(
        "shard", F.spark_partition_id()
    )
    shards = [
        [(extract_features(row.text, hasher), row.label) for row in rows.itertuples()]
        for _, rows in sample_df.toPandas().groupby("shard")
    ]
    assert len(shards) == math.ceil(300 / per_shard)
    for _ in range(2):
        shard_states = [
            (reference_ftrl_update(state, rows, optimizer, intercept), len(rows) / 300)
            for rows in shards
        ]
        state = {
            index: sum(
                fraction * np.array(shard_state.get(index, (0, 0)))
                for shard_state, fraction in shard_states
            )
            for index in range(1024)
        }
    expected = [
        reference_ftrl_weight(*state[index], optimizer) for index in range(1024)
    ]
    documents_df, labels_df = (df.repartition(3) for df in examples)
    model = quality.fit_quality_model(
        documents_df, labels_df, examples_per_shard=per_shard, epochs=2, hasher=hasher
    )
    assert model.weights == pytest.approx(expected, abs=1e-6)
    assert 0 in expected
    logit = intercept + sum(
        expected[index] * value
        for index, value in extract_features(junk(1001), hasher).items()
    )
    assert model.score(pa.array([junk(1001)]))[0].as_py() == pytest.approx(
        1 / (1 + math.exp(-logit)), abs=1e-6
    )


def test_resuming_from_checkpoint_matches_uninterrupted_reference_ftrl(
    spark, examples, tmp_path
):
    (documents_df, labels_df), checkpoint_dir = examples, VersionedFolder(
        spark, str(tmp_path)
    )
    hasher, optimizer, state, seen_labels = (
        NgramHasher(order=3, bits=10),
        Ftrl(alpha=1.0),
        {},
        [],
    )
    learner = QualityLearner.untrained(hasher, optimizer)
    for batch_df in map(labels_df.where, ("doc_id < 100", "false", "doc_id >= 100")):
        with checkpoint_dir.new_version() as version:
            learner.save(version)
        learner = QualityLearner.load(checkpoint_dir.latest()).learn(
            documents_df, batch_df, epochs=1
        )
        rows = labelled_sample(documents_df, batch_df, "quality", 1000, 1000).collect()
        seen_labels += [row.label for row in rows]
        intercept = math.log((seen_labels.count(1) + 1) / (seen_labels.count(0) + 1))
        state = reference_ftrl_update(
            state,
            [(extract_features(row.text, hasher), row.label) for row in rows],
            optimizer,
            intercept,
        )
    expected = [
        reference_ftrl_weight(*state.get(index, (0, 0)), optimizer)
        for index in range(1024)
    ]
    assert learner.model().weights == pytest.approx(expected, abs=1e-6)
    assert (learner.examples, learner.model().intercept) == (
        300,
        pytest.approx(intercept),
    )


def test_features_are_sqrt_frequencies_of_word_and_shape_ngrams():
    words = ["the", "the", "cat,", "the", "cat,", "42!!"]
    shapes = ["Aa", "a again", "a,", "a", "A,", "0!"]
    ngram_counts = Counter(
        (tokens is words, *tokens[start : start + size])
        for tokens in (words, shapes)
        for size in (1, 2, 3)
        for start in range(len(tokens) - size + 1)
    )
    features = extract_features(
        "The the\ncat,  the CAT, 42!!", NgramHasher(order=3, bits=30)
    )
    assert features.pop(quality.PADDING) == 0
    frequencies = sorted(
        count / (ngram_counts.total() + quality.PADDING_COUNT)
        for count in ngram_counts.values()
    )
    assert sorted(features.values()) == pytest.approx(np.sqrt(frequencies))


def test_ngrams_do_not_cross_document_boundaries():
    texts = random.Random(1).choices([None, "", "a", "a a", "b a", "A b c!"], k=60)
    hasher = NgramHasher(order=3)
    rows = hasher.encode(pa.array(texts))
    for text, start, stop in zip(texts, rows.starts, rows.starts[1:], strict=False):
        assert dict(
            zip(rows.slots[start:stop], rows.values[start:stop], strict=True)
        ) == extract_features(text, hasher)


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("stretch_length", [1, 7, 100])
def test_features_are_independent_of_chunk_size(monkeypatch, order, stretch_length):
    monkeypatch.setattr(quality, "STRETCH_LENGTH", stretch_length)
    parts = [
        "so",
        "So",
        "so",
        "Été,",
        "42!",
        "\U0001f600",
        *" \n\x1c\u00a0\u2003",
        " " * 20,
    ]
    hasher = NgramHasher(order, bits=12)
    for text in [
        None,
        "",
        " ",
        "so so so so",
        "".join(random.Random(order).choices(parts, k=300)),
    ]:
        single = hasher.encode(pa.array([text], pa.string()))
        batched = hasher.encode(pa.array([text, ""]))
        assert single.slots.tolist() == batched.slots[:-1].tolist()
        assert single.values.tolist() == batched.values[:-1].tolist()


def test_encoding_long_text_has_bounded_memory_overhead():
    texts = pa.array([" ".join(corpus.words(1, 4000)) * 500])
    tracemalloc.start()
    try:
        NgramHasher().encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    flipped_label = F.when(is_in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.document_quality(spark, str(tmp_path)),
        collect_rows(queries.document_quality(spark, small_dir)),
    )


def test_scores_and_filters_edge_case_texts_without_truncation(spark, examples):
    model = quality.fit_quality_model(*examples)
    long_prose = corpus.make_text(7, 50_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_prose,
        f"{corpus.make_text(7, 5000)} {' '.join(map(junk, range(3000)))}",
    ]
    conflicting_columns = {"score": F.lit("clash"), "predicted": F.lit("clash")}
    documents_df = corpus.documents(
        spark, [(None, text) for text in texts * 2]
    ).withColumns(conflicting_columns)
    scores = {
        row.text: row.score
        for row in quality.score_quality(documents_df, model).collect()
    }
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[texts[-1]] < 0.7 < scores[long_prose]
    expected = [
        (None, text, "clash", "clash") for text in texts * 2 if scores[text] >= 0.7
    ]
    assert_rows_equal(quality.drop_low_quality(documents_df, model), expected)
    assert (
        quality.score_quality(documents_df, model, threshold=scores["x"])
        .where("text = 'x'")
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (2, 7)], [(1, 0), (1, 1)], [(1, 0), (3, 1)]]
)
def test_scores_are_one_half_with_missing_or_tied_labels(spark, labels):
    documents_df = corpus.documents(
        spark, [(1, "one"), (2, None), (3, "one"), (None, "three")]
    )
    model = quality.fit_quality_model(
        documents_df,
        create_local_dataframe(spark, labels, "doc_id long, quality int"),
        epochs=1,
    )
    assert model.score(pa.array(["one", None])).to_pylist() == [0.5, 0.5]
