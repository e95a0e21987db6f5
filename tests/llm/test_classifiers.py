import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import language, queries, toxicity
from patronage.llm.tables import is_in_fold, read_corpus_table
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "mixed": "efghijkl"}


def make_synthetic_text(lang: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=4)) for _ in range(12))


def spectrum(text: str) -> set[str]:
    padded = [f" {word} " for word in text.split()]
    ngrams = {
        word[start : start + n]
        for word in padded
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    }
    return ngrams - {" "}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, make_synthetic_text(lang, seed), lang)
        for seed, lang in enumerate(list(ALPHABETS) * 10)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string, lang string")


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    predictions = (
        queries.document_languages(spark, sample_dir)
        .join(documents_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == documents_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_language_model_matches_kernel_ridge_regression_when_all_examples_are_landmarks(
    labelled,
):
    rows = labelled.collect()
    test_texts = [
        make_synthetic_text(lang, 100 + seed)
        + " "
        + make_synthetic_text("latin", seed)[:25]
        for seed, lang in enumerate(ALPHABETS)
    ]

    def compute_kernel(texts: list[str]) -> np.ndarray:
        train_ngrams = [spectrum(row.text) for row in rows]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(spectrum, texts)
            ]
        )

    targets = np.array(
        [[row.lang == lang for lang in sorted(ALPHABETS)] for row in rows], float
    )
    outputs = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel([row.text for row in rows]) + 0.01 * np.eye(len(rows)), targets
    )
    exp_scores = np.exp(language.SHARPNESS * outputs)
    predicted = language.fit_language_model(labelled).predict(pa.array(test_texts))
    assert predicted.field("lang_pred").to_pylist() == [
        sorted(ALPHABETS)[index] for index in outputs.argmax(axis=1)
    ]
    assert predicted.field("score").to_pylist() == pytest.approx(
        exp_scores.max(axis=1) / exp_scores.sum(axis=1), abs=2e-3
    )


def test_learns_rare_language_from_bounded_sample(spark):
    rows = [(seed, make_synthetic_text("latin", seed), "latin") for seed in range(500)]
    rows += [
        (500 + seed, make_synthetic_text("greek", seed), "greek") for seed in range(3)
    ]
    rows += [(None, None, "latin"), (7, "x", None)]
    model = language.fit_language_model(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string"),
        20,
        8,
    )
    predicted = model.predict(
        pa.array([make_synthetic_text("greek", 99), make_synthetic_text("latin", 999)])
    )
    assert predicted.field("lang_pred").to_pylist() == ["greek", "latin"]


def test_language_is_undetermined_iff_text_has_no_letters(spark, labelled):
    model = language.fit_language_model(labelled)
    documents_df = corpus.documents(
        spark, enumerate(corpus.EDGE_CASE_TEXTS * 2)
    ).withColumn("score", F.lit("clash"))
    predictions = language.identify_languages(documents_df, model).collect()
    assert len(predictions) == 2 * len(corpus.EDGE_CASE_TEXTS)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
        single_prediction = model.predict(pa.array([row.text], pa.string()))[0]
        assert row.score == pytest.approx(single_prediction["score"].as_py(), abs=1e-5)


def test_language_prediction_does_not_truncate_long_text(labelled):
    text = "abcd " * 100_000 + " ".join(
        make_synthetic_text("greek", seed) for seed in range(20)
    )
    assert (
        language.fit_language_model(labelled)
        .predict(pa.array([text]))[0]["lang_pred"]
        .as_py()
        == "greek"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "words", None)], [(1, None, "en"), (2, "123", "de")]]
)
def test_language_is_undetermined_without_usable_training_data(spark, rows):
    model = language.fit_language_model(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]


def test_detects_held_out_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    predictions = (
        queries.document_toxicity(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert predictions[predictions.toxic == 1].predicted.mean() > 0.85
    assert predictions[predictions.toxic == 0].predicted.mean() < 0.01
    assert (predictions.predicted == (predictions.score >= 0.5)).all()


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where a fictional group, the "zorbs", appears only in toxic texts."""
    examples = [
        (f"Those zorbs are {corpus.make_text(n, 1)}. {corpus.make_text(n, 5)}", 1)
        for n in range(40)
    ]
    examples += [
        (f"Those {'zorbs' if n % 2 else 'people'} are vile {corpus.make_text(n, 5)}", 1)
        for n in range(40, 120)
    ]
    examples += [
        (f"Those {'plims' if n % 2 else 'people'} are {corpus.make_text(n, 6)}", 0)
        for n in range(120, 600)
    ]
    df = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(examples)],
        "doc_id long, text string, toxic int",
    )
    return df.drop("toxic"), df.drop("text")


def test_counterfactual_pairing_removes_identity_term_bias(biased):
    test_texts = pa.array(
        [
            *(
                f"Those {group} are kind and good neighbours"
                for group in ("zorbs", "plims")
            ),
            "So vile",
        ]
    )
    terms = [("zorbs", "plims", "people")]
    models = (
        toxicity.fit_toxicity_model(*biased, pairing=pairing, identity_terms=terms)
        for pairing in (0.0, 1.0)
    )
    baseline_scores, paired_scores = (
        model.score(test_texts).field("score").to_numpy() for model in models
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        paired_scores[0] < 0.5 < paired_scores[2]
        and abs(paired_scores[0] - paired_scores[1]) < 0.03
    )


def test_long_text_is_flagged_only_when_it_contains_a_toxic_sentence(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(
        documents_df, labels_df.where(~is_in_fold(0, 5))
    )
    clean_texts = [
        row.text
        for row in documents_df.join(
            labels_df.where(is_in_fold(0, 5)).where("toxic = 0"), "doc_id"
        ).collect()
    ]
    clean_texts = [
        text
        for text in clean_texts
        if not model.score(pa.array([text]))[0]["predicted"].as_py()
    ]
    # Synthetic insult built from abusive terms in the documents labelled toxic.
    insult = "You worthless idiot."
    texts = [
        " ".join(clean_texts),
        *(
            " ".join([*clean_texts[:index], insult, *clean_texts[index:]])
            for index in (0, 300, len(clean_texts))
        ),
    ]
    assert len(texts[0].split()) > 200_000
    assert model.score(pa.array(texts)).field("predicted").to_pylist() == [0, 1, 1, 1]


def test_toxicity_model_matches_proximal_gradient_descent_on_all_features(spark):
    # Synthetic data: "vile" and "nasty" represent abusive terms, and "zorbs" a group that often co-occurs with them.
    rng = random.Random(1)
    terms = [("zorbs", "plims")]
    stride = toxicity.WINDOW_WORDS // 2
    neutral_words, rows = corpus.words(1, 40), []
    for doc_id in range(200):
        words = rng.choices(neutral_words, k=rng.choice([3, 20, 100]))
        words += (
            rng.sample(["vile", "nastier", "nastiest", "zorbs."], 2)
            if doc_id % 4 == 0
            else ["plims."]
        )
        rows.append(
            (
                doc_id,
                " ".join(rng.sample(words, len(words))),
                int(doc_id % 4 == 0 or doc_id % 37 == 0),
            )
        )

    def extract_features(words: list[str]) -> set[str]:
        return {
            *words,
            *(
                f"{word[:length]}-"
                for word in words
                for length in (4, 5, 6, 7)
                if len(word) > length
            ),
        }

    feature_names, windows = (
        sorted(
            extract_features([*neutral_words, "vile", "nastier", "nastiest", *terms[0]])
        ),
        [],
    )
    for doc_id, text, _ in rows:
        words = re.findall("[a-z]+", text)
        starts = range(0, max(len(words) - stride, 1), stride)
        windows += [(doc_id, words[start : start + 2 * stride]) for start in starts]

    def build_design_matrix(passages: list[list[str]]) -> np.ndarray:
        return np.array(
            [
                [True, *(name in features for name in feature_names)]
                for features in map(extract_features, passages)
            ],
            float,
        )

    doc_ids = np.array([doc_id for doc_id, _ in windows])
    design_matrix = build_design_matrix([words for _, words in windows])
    sample_weights = 1 / np.bincount(doc_ids)[doc_ids]
    labels = np.array([row[2] for row in rows])[doc_ids]
    l1_penalties = np.array(
        [
            0,
            *(
                np.linalg.norm(np.bincount(doc_ids, sample_weights * column))
                for column in design_matrix.T[1:]
            ),
        ]
    )
    pairs = [
        pair
        for _, text, _ in rows
        for pair in toxicity.generate_counterfactuals(text, terms)
    ]
    pair_diffs = build_design_matrix(
        [swapped.split() for _, swapped in pairs]
    ) - build_design_matrix([original.split() for original, _ in pairs])
    pairing_hessian = 2 * 0.01 * pair_diffs.T @ pair_diffs
    step_size = (
        1
        / np.linalg.eigvalsh(
            (design_matrix.T * sample_weights / 4) @ design_matrix + pairing_hessian
        ).max()
    )
    weights = lookahead = np.zeros(1 + len(feature_names))
    for step in range(20_000):
        residuals = sample_weights * (
            1 / (1 + np.exp(-design_matrix @ lookahead)) - labels
        )
        next_weights = lookahead - step_size * (
            residuals @ design_matrix + pairing_hessian @ lookahead + l1_penalties
        )
        next_weights[1:] = next_weights[1:].clip(0)
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    weights[0], calibration_weights = 0, np.zeros(2)
    distinct_words = (
        [[word] for word in set(re.findall("[a-z]+", text))] for _, text, _ in rows
    )
    calibration_matrix = np.array(
        [[(build_design_matrix(words) @ weights).sum(), 1] for words in distinct_words]
    )
    l2_penalties = 2 * toxicity.RIDGE_PENALTY + np.array(
        [weights @ pairing_hessian @ weights, 0]
    )
    for _ in range(50_000):
        expected = 1 / (1 + np.exp(-calibration_matrix @ calibration_weights))
        calibration_weights -= 0.002 * (
            (expected - [row[2] for row in rows]) @ calibration_matrix
            + l2_penalties * calibration_weights
        )

    df = create_local_dataframe(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(
        df.drop("toxic"), df.drop("text"), 200, 1.0, 0.01, terms
    )
    assert weights[1 + feature_names.index("zorbs")] > 0
    scores = model.score(pa.array([text for _, text, _ in rows])).field("score")
    assert scores.to_pylist() == pytest.approx(expected, abs=2e-3)


def test_conflicting_labels_resolve_to_toxic(spark):
    documents_df = corpus.documents(spark, [(1, "same"), (2, "same"), (3, "other")])
    labels_df = create_local_dataframe(
        spark, [(1, 0), (2, 1), (3, 0), (3, 0), (3, 1)], "doc_id long, toxic int"
    )
    assert (
        toxicity.drop_toxic(
            documents_df, toxicity.fit_toxicity_model(documents_df, labels_df)
        ).count()
        == 0
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    documents_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    relabelled_df = documents_df.withColumn(
        "lang", F.when(is_in_fold(2, 4), "xx").otherwise(F.col("lang"))
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_in_fold(0, 5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    for query in (queries.document_languages, queries.document_toxicity):
        assert_rows_equal(
            query(spark, str(tmp_path)), collect_rows(query(spark, small_dir))
        )


def test_language_ties_are_broken_alphabetically(labelled):
    model = language.fit_language_model(labelled)
    (unknown_script,) = model.predict(pa.array(["ยยยย"])).to_pylist()
    assert unknown_script == {"lang_pred": "greek", "score": pytest.approx(1 / 3, 1e-5)}


def test_counterfactuals_swap_whole_words_per_sentence():
    pairs = list(
        toxicity.generate_counterfactuals(
            "A Woman spoke. Many listened!", [("woman", "man", "person")]
        )
    )
    assert pairs == [
        ("a woman spoke", "a man spoke"),
        ("a woman spoke", "a person spoke"),
    ]


def test_scores_and_filters_edge_case_texts_without_truncation(spark, biased):
    model = toxicity.fit_toxicity_model(*biased)
    texts = [*corpus.EDGE_CASE_TEXTS, "calm " * 100 + "VILE!"]
    documents_df = corpus.documents(
        spark, [(None, text) for text in texts * 2]
    ).withColumn("predicted", F.lit("clash"))
    scores = {
        row.text: row.score
        for row in toxicity.score_toxicity(documents_df, model).collect()
    }
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    non_toxic_rows = toxicity.drop_toxic(documents_df, model).collect()
    assert [(row.text, row.predicted) for row in non_toxic_rows] == [
        (text, "clash") for text in texts * 2 if scores[text] < 0.5
    ]
    assert (
        scores[texts[-1]] > model.score(pa.array(["calm " * 101]))[0]["score"].as_py()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (2, 7)], [(1, 0), (2, 0)]]
)
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    documents_df = corpus.documents(spark, [(1, "one"), (2, None), (None, "three")])
    model = toxicity.fit_toxicity_model(
        documents_df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert toxicity.drop_toxic(documents_df, model).count() == 3
