import functools
import os
import random
import re
import time
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.llm import arrays, queries, unigram, word_pieces
from patronage.llm.trie import NO_NODE, ROOT, DoubleArrayTrie
from patronage.llm.vocabulary import (
    DEFAULT_MODEL_FILE,
    WORD_BOUNDARY_MARKER,
    Vocabulary,
    read_vocabulary,
)
from patronage.sources.local import create_local_dataframe
from tests.llm import corpus

PIECES = st.lists(st.text("abc", min_size=1, max_size=4), max_size=12, unique=True)
# These thresholds cover three cases: fully vectorized, scalar fallback for the last words, and fully scalar.
FEW_WORDS = st.sampled_from([0, 2, 64])


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return unigram.UnigramTokenizer(vocabulary)


def count_greedy_pieces(word: str, pieces: set[str]) -> int:
    """Count the pieces in ``word`` using longest-match-first, or return 0 if matching fails."""
    count, prefix = 0, ""
    while word:
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in pieces), 0
        )
        if not length:
            return 0
        count, word, prefix = count + 1, word[length:], "##"
    return count


@given(PIECES, st.text("abcd", max_size=5))
def test_trie_contains_exactly_the_inserted_keys(keys, lookup_key):
    trie = DoubleArrayTrie({key: index for index, key in enumerate(keys)})
    node = ROOT
    for char in lookup_key:
        node = (
            node
            if node == NO_NODE
            else trie.step(np.array([node]), trie.labels(np.array([ord(char)])))[0]
        )
    assert (NO_NODE if node == NO_NODE else trie.value[node]) == (
        keys.index(lookup_key) if lookup_key in keys else NO_NODE
    )


@settings(max_examples=300, deadline=None)
@given(
    PIECES, PIECES, st.lists(st.text("aaabbc .d", max_size=14), max_size=5), FEW_WORDS
)
def test_automaton_counts_match_greedy_matching(
    initial_pieces, continuation_pieces, texts, scalar_threshold
):
    pieces = {*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)}
    with mock.patch.object(arrays, "FEW_WORDS", scalar_threshold):
        actual = (
            word_pieces.WordPieceCounter(sorted(pieces))
            .count(pa.array(texts, pa.string()))
            .to_pylist()
        )
    for text, row in zip(texts, actual, strict=True):
        counts = [
            count_greedy_pieces(word, pieces) for word in re.findall(r"\w+|\.", text)
        ]
        assert tuple(row.values()) == (
            len(counts),
            sum(max(count, 1) for count in counts),
            counts.count(0),
        )


def test_token_counts_match_reference_wordpiece_tokenizer(spark, small_dir, vocabulary):
    ids = {
        piece: token_id
        for token_id, piece in enumerate(
            ["[UNK]", *word_pieces.to_word_pieces(vocabulary)]
        )
    }
    reference = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(
            ids, unk_token="[UNK]", max_input_chars_per_word=10**6
        )
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    counts = dict(
        queries.document_token_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == {
        row["doc_id"]: len(reference.encode(row["text"]).ids) for row in rows
    }


def test_counts_tokens_in_edge_case_texts(spark):
    counter = word_pieces.WordPieceCounter(["a", "##a", "long", "te", "##xt"])
    documents_df = corpus.documents(
        spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS]
    ).withColumn("n_tokens", F.lit("clash"))
    rows = word_pieces.count_tokens(documents_df, counter).collect()
    counts = {row.text: (row.n_words, row.n_tokens, row.n_unknown) for row in rows}
    assert counts[None] == counts[""] == counts[" "] == (0, 0, 0)
    assert counts["12 34 !!"] == (4, 4, 4)
    assert counts["a" * 3000] == (1, 3000, 0)
    assert counts["long text " * 60_000] == (120_000, 180_000, 0)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text(f"ab{WORD_BOUNDARY_MARKER}", min_size=1, max_size=4),
        st.floats(-9, -1),
        max_size=10,
    ),
    st.lists(st.text("aab c", max_size=12), max_size=4),
    FEW_WORDS,
)
def test_viterbi_finds_optimal_segmentation(piece_scores, texts, scalar_threshold):
    pieces = {piece: index + 1 for index, piece in enumerate(piece_scores)}
    scores = np.array(
        [
            min([0, *piece_scores.values()]) - unigram.UNKNOWN_PENALTY,
            *piece_scores.values(),
        ]
    )

    @functools.cache
    def best_score(suffix: str) -> float:
        candidates = [
            score + best_score(suffix[len(piece) :])
            for piece, score in piece_scores.items()
            if suffix.startswith(piece)
        ]
        return (
            max(
                candidates
                + [scores[0] + best_score(suffix[1:])] * (suffix[0] not in piece_scores)
            )
            if suffix
            else 0.0
        )

    with mock.patch.object(arrays, "FEW_WORDS", scalar_threshold):
        encoded = unigram.UnigramTokenizer(Vocabulary(pieces, scores, 0)).encode(
            pa.array(texts, pa.string())
        )
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        assert scores[ids].sum() == pytest.approx(
            best_score(f" {text}".replace(" ", WORD_BOUNDARY_MARKER)) if text else 0
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text(), max_size=4))
def test_encode_decode_round_trips_any_text(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_token_ids_decode_with_sentencepiece_and_score_at_least_as_well(
    spark, small_dir, vocabulary
):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL_FILE}"
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    encoded = queries.document_tokens(spark, small_dir).collect()
    assert {row.doc_id: reference.decode(row.token_ids) for row in encoded} == texts
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )
    scores = vocabulary.log_scores
    assert all(
        scores[row.token_ids].sum()
        >= scores[reference.encode(texts[row.doc_id])].sum() - 1e-6
        for row in encoded
    )


def test_edge_case_texts_round_trip_through_spark(spark, tokenizer):
    documents_df = corpus.documents(
        spark, enumerate(corpus.EDGE_CASE_TEXTS)
    ).withColumn("token_ids", F.lit("clash"))
    encoded_df = unigram.encode_documents(documents_df, tokenizer).drop("text")
    decoded = (
        unigram.decode_documents(encoded_df, tokenizer).orderBy("doc_id").collect()
    )
    assert [row.text for row in decoded] == corpus.EDGE_CASE_TEXTS
    assert [(row.token_ids, row.n_tokens) for row in decoded[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert all(row.round_trips for row in decoded)


@pytest.mark.parametrize("few", [0, 64])
def test_viterbi_breaks_ties_by_shorter_first_piece(monkeypatch, few):
    monkeypatch.setattr(arrays, "FEW_WORDS", few)
    uniform_vocabulary = Vocabulary(
        {WORD_BOUNDARY_MARKER: 1, "a": 2, "ab": 3, "bc": 4, "c": 5}, np.full(6, -1.5), 0
    )
    assert unigram.UnigramTokenizer(uniform_vocabulary).encode(
        pa.array(["abc"])
    ).to_pylist() == [[1, 2, 4]]


def test_megabyte_word_tokenizes_within_time_limit_and_matches_brute_force(
    vocabulary, tokenizer
):
    word = "".join(
        random.Random(1).choices(["the", "ing", "q", "é", "Z", "aaaa", "7"], k=2**19)
    )
    pieces = set(word_pieces.to_word_pieces(vocabulary))
    counter = word_pieces.WordPieceCounter(sorted(pieces))
    start_time = time.process_time()
    actual_counts, (ids,) = (
        counter.count(pa.array([word])),
        tokenizer.encode(pa.array([word])).to_pylist(),
    )
    assert time.process_time() - start_time < 10

    offset, count = 0, 0
    while offset < len(word):
        prefix = "##" if offset else ""
        offset += next(
            n for n in range(16, 0, -1) if prefix + word[offset : offset + n] in pieces
        )
        count += 1
    assert actual_counts.to_pylist() == [
        {"n_words": 1, "n_tokens": count, "n_unknown": 0}
    ]
    scores = {
        piece: float(vocabulary.log_scores[token_id])
        for piece, token_id in vocabulary.pieces.items()
    }
    text = WORD_BOUNDARY_MARKER + word
    best_scores = [0.0] + [-np.inf] * (len(word) + 1)
    piece_prefixes = {
        piece[:length] for piece in scores for length in range(len(piece) + 1)
    }
    for start in range(len(text)):
        stop = start + 1
        while stop <= len(text) and (piece := text[start:stop]) in piece_prefixes:
            best_scores[stop], stop = (
                max(best_scores[stop], best_scores[start] + scores.get(piece, -np.inf)),
                stop + 1,
            )
    assert vocabulary.log_scores[ids].sum() == pytest.approx(best_scores[-1], abs=1e-3)
    assert tokenizer.decode(pa.array([ids])).to_pylist() == [word]


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary()


def test_decode_skips_control_tokens_and_replaces_invalid_ids(
    spark, tokenizer, vocabulary
):
    word_id = vocabulary.pieces[f"{WORD_BOUNDARY_MARKER}the"]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    encoded_df = create_local_dataframe(
        spark,
        [([1, word_id, 2],), ([word_id, 10**6, None],), ([lead_byte_id],)],
        "token_ids array<int>",
    )
    decoded = unigram.decode_documents(encoded_df, tokenizer).collect()
    assert [row.text for row in decoded] == ["the", "the ⁇  ⁇ ", "\ufffd"]
