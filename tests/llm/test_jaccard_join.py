import itertools
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.llm import jaccard_join, queries, queries_sql, voronoi
from patronage.llm.components import connected_components
from patronage.sources.local import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm import corpus


def brute_force_jaccard_join(
    rows: list[tuple], similarity: str = "0.8", width: int = 5
) -> list[tuple]:
    shingle_sets, threshold = [], Fraction(similarity)
    for _, text in rows:
        words = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min({doc_ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(doc_ids, map(len, shingle_sets), component_ids, degrees, strict=True)
    )


def make_near_duplicates(
    seed: int, num_texts: int, num_words: int, max_edits: int
) -> list[str]:
    """Generate near-duplicates by editing a random earlier text, so pairwise distances vary widely."""
    rng = random.Random(seed)
    texts = [corpus.words(seed, num_words)]
    while len(texts) < num_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(num_words)] = f"edit{rng.randrange(10**6)}"
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    corpus.assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        queries_sql.NEAR_DUPLICATES_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(
    ("capacity", "similarity", "width"),
    [(512, "0.8", 5), (12, "0.8", 5), (40, "0.6", 2)],
)
def test_splitting_regions_does_not_drop_or_duplicate_edges(
    spark, capacity, similarity, width
):
    texts = (
        make_near_duplicates(1, 160, 120, 4)
        + make_near_duplicates(2, 60, 30, 2)
        + make_near_duplicates(3, 4, 9000, 300)
    )
    texts += [
        f"{corpus.make_text(4, 60)} {corpus.make_text(seed, seed % 17)}"
        for seed in range(100, 140)
    ] + texts[:20]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    components_df = jaccard_join.near_duplicate_components(
        corpus.documents(spark, rows), float(similarity), width, capacity
    )
    assert_rows_equal(components_df, brute_force_jaccard_join(rows, similarity, width))


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of shingle sets assigned to join tiles and the resulting number of candidate pairs."""
    totals = {}
    original_into_tiles = voronoi._into_tiles

    def spy_into_tiles(rows, capacity):
        tiles_df = original_into_tiles(rows, capacity)
        tile_sizes = (
            tiles_df.groupBy("region", "row", "column")
            .agg(F.count_if("home"), F.count_if(~F.col("home")))
            .collect()
        )
        totals["sets"] = sum(
            primaries + replicas for *_, primaries, replicas in tile_sizes
        )
        totals["pairs"] = sum(
            primaries * (replicas + (a == b) * (primaries - 1) / 2)
            for _, a, b, primaries, replicas in tile_sizes
        )
        return tiles_df

    monkeypatch.setattr(voronoi, "_into_tiles", spy_into_tiles)
    return totals


def test_boilerplate_texts_avoid_all_pairs_comparison(spark, tiled):
    rng = random.Random(1)
    paragraphs = [corpus.make_text(seed, 40) for seed in range(24)]
    rows = [(doc_id, " ".join(rng.sample(paragraphs, 4))) for doc_id in range(1200)]
    expected = brute_force_jaccard_join(rows)
    assert_rows_equal(
        jaccard_join.near_duplicate_components(
            corpus.documents(spark, rows), capacity=64
        ),
        expected,
    )
    assert sum(degree for *_, degree in expected) > 100
    assert tiled["pairs"] < 0.1 * 1200 * 1199 / 2 and tiled["sets"] < 6 * 1200


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, tiled):
    rows = [
        (doc_id, f"{corpus.make_text(7, 100)} {corpus.make_text(doc_id, 1)}")
        for doc_id in range(100, 700)
    ]
    rows += [
        (doc_id, f"{corpus.make_text(7, 100)} {corpus.make_text(doc_id, doc_id)}")
        for doc_id in range(20, 26)
    ] + rows[:9]
    assert_rows_equal(
        jaccard_join.near_duplicate_components(corpus.documents(spark, rows)),
        brute_force_jaccard_join(rows),
    )
    assert 0 < tiled["pairs"] <= 6 * 606


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = corpus.words(5, 400)
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[:67])),
    ]
    rows += [
        (100 - step, " ".join(words[150 + 4 * step : 200 + 4 * step]))
        for step in range(40)
    ]
    components_df = jaccard_join.near_duplicate_components(
        corpus.documents(spark, rows)
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3), *((n, 61) for n in range(61, 101))],
    )


def test_edge_case_rows_match_brute_force(spark, either_join):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), *enumerate(corpus.EDGE_CASE_TEXTS, 100)]
    rows += [
        (200, "One Two"),
        (201, "one\ntwo "),
        (202, "one two three"),
        (203, "É"),
        (204, "é"),
        (205, "two one"),
    ]
    rows += [
        (None, "same"),
        (None, "same"),
        (None, "one two"),
        (7, "again"),
        (7, "again"),
        *[(300, "crowd")] * 50,
    ]
    documents_df = corpus.documents(spark, rows).withColumns(
        {"shingles": F.lit(1), "digest": F.lit(2), "node": F.lit(3)}
    )
    assert_rows_equal(
        jaccard_join.near_duplicate_components(documents_df),
        brute_force_jaccard_join(rows),
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = corpus.make_text(6, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, ""),
    ]
    rows += [(None, "a"), (None, "A")]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        corpus.documents(spark, rows).withColumn("kept", F.lit("clash"))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "clash") for doc_id in (3, 8, 9, None)],
    )


def test_dense_cluster_forms_one_component_with_salted_shingles(spark, no_broadcast):
    rows = [
        (doc_id, f"{corpus.make_text(7, 40)} {corpus.make_text(doc_id, 1)}")
        for doc_id in range(100, 160)
    ]
    rows += [(1, corpus.make_text(8, 40))]
    assert_rows_equal(
        jaccard_join.near_duplicate_components(corpus.documents(spark, rows)),
        brute_force_jaccard_join(rows),
    )


def test_salting_handles_high_degree_nodes_with_min_or_max_id(spark, no_broadcast):
    edges = [
        *((0, leaf) for leaf in range(1, 70)),
        *((500, leaf) for leaf in range(69, 140)),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    )
    assert_rows_equal(components_df, [(node, 0) for node in [*range(1, 140), 500]])


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    )
    assert_rows_equal(
        components_df,
        [
            *((node, 0) for node in range(1, 300)),
            *((node, 1000) for node in [*range(1001, 1100), 2000]),
        ],
    )
