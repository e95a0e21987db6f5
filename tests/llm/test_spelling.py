import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patronage.llm import queries, queries_sql, spelling
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if word == other or len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(os.path.commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_corrections(counts: dict[str, int], dominance: int = 10) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_words_df(spark, counts: dict):
    return create_local_dataframe(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


def test_spelling_variants_match_sql_without_python_udfs(spark, sample_dir):
    variants_df = queries.spelling_variants(spark, sample_dir)
    corpus.assert_matches_sql(
        variants_df, queries_sql.SPELLING_VARIANTS_SQL, sample_dir
    )
    assert variants_df.filter("form IS NOT NULL").count() > 0
    assert "Python" not in variants_df._jdf.queryExecution().toString()


@pytest.mark.parametrize("capacity", [1, 10_000])
def test_splitting_oversized_buckets_counts_each_pair_exactly_once(spark, capacity):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aé\U0001f600", [4, 2, 1], k=rng.randint(1, 9)))
        for _ in range(1200)
    }
    counts = {word: rng.choice([1, 1, 2, 3, 4, 9, 27, 81]) for word in sorted(words)}
    variants_df = spelling.group_variants(
        make_words_df(spark, counts), 1, 1, dominance=3, capacity=capacity
    )
    assert_rows_equal(variants_df, brute_force_corrections(counts, dominance=3))


def test_shared_chunk_does_not_produce_quadratic_candidate_pairs(spark):
    words_df = create_local_dataframe(
        spark,
        [(f"sharedchunk{word}", 2) for word in corpus.words(1, 6000)],
        "word string, n long",
    )
    assert spelling.candidate_pairs(words_df).count() < 6000


def test_handles_ties_correction_chains_and_dominance_boundary(spark, either_join):
    counts = {
        "abcdefg": 2,
        "abcdefh": 20,
        "abcdexh": 200,
        "abcdyxh": 2000,
        "abcdyxhs": 20_000,
    }
    counts |= {"tiedword": 3, "tiedwoéd": 30, "tiedwozd": 30}
    counts |= {"almostten": 3, "almosttan": 29, "swapepd": 2, "swapped": 90}
    variants_df = spelling.group_variants(
        make_words_df(spark, counts | {"abcdef": 50, "abcdefx": 1, None: 5}), capacity=2
    )
    assert_rows_equal(variants_df, brute_force_corrections(counts))
    assert ("abcdefg", "abcdefh", "abcdyxhs", 2, 1, 20) in brute_force_corrections(
        counts
    )
    assert ("tiedword", "tiedwozd", "tiedwozd", 3, 2, 30) in brute_force_corrections(
        counts
    )


def test_handles_edge_case_documents(spark):
    long_word = "".join(corpus.words(2, 800))
    texts = [*corpus.EDGE_CASE_TEXTS, "ÉLÉPHANT,Éléphant2éléphant ×÷×÷×÷× naïvetéŒuvre"]
    texts += [f"{long_word} {long_word[:99]}{long_word[100:]}"]
    documents_df = corpus.documents(
        spark, [(None, text) for text in texts * 2]
    ).withColumns({"word": F.lit(1), "n": F.lit(2)})
    words = [
        "a" * 3000,
        "ÉlÉphant",
        "Éléphant",
        "éléphant",
        "×÷×÷×÷×",
        "naïveté",
        "stanbul",
        "literal",
    ]
    expected = brute_force_corrections(
        dict.fromkeys([*words, long_word, long_word[:99] + long_word[100:]], 2)
    )
    assert_rows_equal(
        spelling.group_variants(spelling.word_occurrences(documents_df)), expected
    )


def test_binary_search_verification_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_LEVENSHTEIN_LENGTH", -1)
    rng = random.Random(2)
    words = {
        "".join(rng.choices("aé\U0001f600", [4, 2, 1], k=rng.randint(1, 11)))
        for _ in range(900)
    }
    counts = dict.fromkeys(words, 1)
    assert_rows_equal(
        spelling.group_variants(make_words_df(spark, counts), 1, 1, capacity=10_000),
        brute_force_corrections(counts),
    )


def test_long_repeated_character_runs_are_paired_once_per_chunk(spark):
    run = "a" * 1_000_000
    counts = {
        run: 4,
        run[1:]: 2,
        f"{run[:700_000]}é{run[700_001:]}": 2,
        f"{run[2:]}bb": 2,
    }
    assert (
        spelling.candidate_pairs(
            create_local_dataframe(spark, counts.items(), "word string, n long")
        ).count()
        <= 2 * 6
    )
    assert_rows_equal(
        spelling.group_variants(make_words_df(spark, counts), dominance=2),
        brute_force_corrections(counts, dominance=2),
    )


def test_rejects_dominance_that_allows_correction_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(make_words_df(spark, {}), dominance=1)
