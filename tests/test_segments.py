from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from patronage.operators import (
    kmeans,
    kmeans_start,
    segment_quality,
    segment_reports,
    segments,
)
from patronage.operators.likelihood import ConvergenceError
from patronage.operators.rfm import MEASURES
from patronage.operators.segments import ScaledCustomers, SegmentModel, elbow
from patronage.plans import segments as plans
from patronage.plans.customers import rfm_history
from patronage.plans.customers_sql import WHOLE_HISTORY_MEASURES
from patronage.plans.segments_sql import MEASURES_BY_COUNTRY
from patronage.sources.local import create_local_dataframe
from tests.brute_force import assert_converged, query, standardize, squared_distances
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

CUSTOMER_SCHEMA = (
    "customer_id string, recency bigint, frequency bigint, monetary decimal(38,3)"
)


def get_expected_measures(data_dir: str) -> pd.DataFrame:
    return query(data_dir, WHOLE_HISTORY_MEASURES).set_index("customer_id").sort_index()


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def make_customers_df(spark, points):
    rows = [(f"c{i}", r, f, Decimal(str(m))) for i, (r, f, m) in enumerate(points)]
    return create_local_dataframe(spark, rows, CUSTOMER_SCHEMA)


def test_segmentation_covers_all_customers_and_converges(spark, data_dir):
    result = plans.customer_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), WHOLE_HISTORY_MEASURES, data_dir)
    customers = result.toPandas()
    assert_converged(standardize(customers), customers.segment)


def test_segments_are_independent_of_input_partitioning(spark, sample_dir):
    customers = rfm_history(spark, sample_dir)
    first, second = (
        collect_rows(segments.segment(customers.repartition(partitions)))
        for partitions in (1, 7)
    )
    assert_rows_equal(first, second)


def test_recovers_synthetic_clusters_ordered_by_spend(spark):
    points = [
        (1000 * (n % 3) + n % 7, 1 + 50 * ((n + 1) % 3), 900 * (n % 3) + n % 5)
        for n in range(90)
    ]
    result = segments.segment(make_customers_df(spark, points))
    assert_rows_equal(
        result.select("customer_id", "segment"), [(f"c{n}", n % 3) for n in range(90)]
    )


@pytest.mark.parametrize(
    "points",
    [
        [(5, 1, 0.1)],
        [(5, 1, 0.1)] * 30,
        [(5, 1, 0.1)] * 30 + [(6, 1, 0.1)] * 7,
        [(5, 1, 0.1)] * 500 + [(5, 1, 0.101), (5, 1, 10**13)],
    ],
    ids=["one customer", "all equal", "two points", "three lopsided points"],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, points):
    customers = segments.segment(make_customers_df(spark, points)).toPandas()
    assert_converged(standardize(customers), customers.segment)


def test_converges_at_double_precision_limit(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 10)
    points = [
        (0, 1, amount)
        for amount in (0.317, 0.954, 1.486, 2.873, 3.529, 4.218, 4.761, 49 * 10**12)
    ]
    customers = make_customers_df(spark, points).selectExpr("*", "'X' AS country")
    segmented = to_pandas_by_customer(
        segments.segment_per_group(customers, ["country"])
    )
    assert list(segmented.segment) == [0, 0, 0, 1, 1, 1, 1, 2]


@pytest.mark.parametrize(
    "analysis", [plans.segments_per_country, plans.customer_segments]
)
def test_raises_when_fit_does_not_converge(spark, small_dir, monkeypatch, analysis):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 0)
    with pytest.raises(ConvergenceError):
        analysis(spark, small_dir)


def test_density_grid_bins_collinear_points(spark):
    points = [(i, 1, 100 - i) for i in range(101)]
    grid = segment_reports.build_density_grid(
        make_customers_df(spark, points).selectExpr("*", "0 AS segment"), bins=2
    )
    cells = grid.where("x_measure = 'recency' AND y_measure = 'monetary'")
    expected = [(0, 1.0, 1, 50.0, 50), (1, 50.0, 1, 50.0, 1), (1, 50.0, 0, 1.0, 50)]
    assert_rows_equal(
        cells.select("x_bin", "x_from", "y_bin", "y_from", "customers"), expected
    )
    assert_rows_equal(
        grid.where("x_measure = 'frequency'").select("x_bin", "customers"),
        [(0, 50), (0, 51)],
    )


def test_profile_returns_sizes_and_means_in_segment_order(spark, sample_dir):
    profile = plans.segment_profile(spark, sample_dir).toPandas()
    customers = get_expected_measures(sample_dir)
    means = profile[[f"mean_{name}" for name in MEASURES]].to_numpy()
    nearest = squared_distances(
        standardize(customers), means / customers.std().to_numpy()
    ).argmin(axis=1)
    assert list(profile.segment) == [0, 1, 2]
    assert profile.customers @ means / len(customers) == pytest.approx(
        customers.mean().to_numpy()
    )
    assert np.abs(np.bincount(nearest) - profile.customers).max() <= 0.03 * len(
        customers
    )


def test_plot_points_are_capped_sample_per_segment(spark, sample_dir):
    sample = to_pandas_by_customer(
        segment_reports.sample_plot_points(
            rfm_history(spark, sample_dir), per_segment=40
        )
    )
    customers = get_expected_measures(sample_dir)
    centroids = sample.groupby("segment").centre.first().tolist()
    nearest = pd.Series(
        squared_distances(standardize(customers), centroids).argmin(axis=1),
        customers.index,
    )
    assert_converged(standardize(customers), nearest)
    assert (sample.segment == nearest[sample.index]).all()
    assert (sample.segment_size == sample.segment.map(nearest.value_counts())).all()
    assert Counter(sample.segment) == {
        segment_id: min(40, size) for segment_id, size in Counter(nearest).items()
    }


def test_silhouettes_match_pairwise_computation(spark, data_dir):
    result = to_pandas_by_customer(plans.segment_silhouette(spark, data_dir))
    points = standardize(get_expected_measures(data_dir))
    labels = result.segment.to_numpy()
    assert_converged(points, labels)
    distances = squared_distances(points, points)
    for i, label in enumerate(labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[i, labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[i, labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        expected = (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if num_peers else 0
        )
        assert result.silhouette.iloc[i] == pytest.approx(expected, abs=1e-7)


def test_silhouette_is_zero_with_only_one_segment(spark):
    scaled = ScaledCustomers(make_customers_df(spark, [(5, 1, 2)] * 3))
    scored = segment_quality.with_silhouettes(scaled.customers, scaled.fit())
    assert_rows_equal(scored.select("silhouette"), [(0.0,)] * 3)


def test_stability_orders_labels_by_spend_and_computes_agreement(spark, data_dir):
    result = to_pandas_by_customer(plans.segment_stability(spark, data_dir))
    customers = get_expected_measures(data_dir)
    assignments = np.array(result.segments.tolist())
    assert assignments.shape == (len(customers), 5)
    for labels in assignments.T:
        assert_converged(standardize(customers), labels)
        assert customers.monetary.groupby(labels).mean().is_monotonic_increasing
    assert list(result.agreement) == [
        max(Counter(row).values()) / 5 for row in assignments
    ]


def test_cost_curve_has_converged_centroids_and_correct_costs(spark, data_dir):
    curve = plans.segment_count_elbow(spark, data_dir).collect()
    points = standardize(get_expected_measures(data_dir))
    assert [row.k for row in curve] == list(range(2, 10))
    for row in curve:
        distances = squared_distances(points, row.centres)
        assert row.cost == pytest.approx(distances.min(axis=1).sum())
        assert_converged(points, distances.argmin(axis=1), row.k)
    assert [row.k for row in curve if row.chosen] == [
        elbow({row.k: row.cost for row in curve})
    ]


@pytest.mark.parametrize(
    ("costs", "chosen"),
    [
        ([100, 60, 40, 30, 25], 3),
        ([100, 90, 50, 45, 43], 4),
        ([100, 90, 80, 70, 60], 5),
        ([100, 110, 50, 40], 2),
        ([100, 50], 2),
    ],
)
def test_elbow_selects_k_where_improvement_first_drops(costs, chosen):
    assert elbow(dict(enumerate(costs, start=2))) == chosen


def test_k_sweep_shares_scans_across_fits(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(kmeans_start, "OVERSAMPLING", 400)
    scaled = ScaledCustomers(rfm_history(spark, sample_dir))
    ks_per_pass = []
    lloyd_pass = kmeans._lloyd_pass

    def spy_lloyd_pass(points, *args, **kwargs):
        ks_per_pass.append({row.k for row in points.select("k").distinct().collect()})
        return lloyd_pass(points, *args, **kwargs)

    monkeypatch.setattr(kmeans, "_lloyd_pass", spy_lloyd_pass)
    fits = scaled.fit_each_k(range(2, 16))
    points = standardize(get_expected_measures(sample_dir))
    assert (
        ks_per_pass[0] == set(fits)
        and set.intersection(*ks_per_pass)
        and len(ks_per_pass) < len(fits)
    )
    for k, fit in fits.items():
        assert_converged(
            points, squared_distances(points, fit.model.centres).argmin(axis=1), k
        )


def test_groups_converge_when_initialized_from_small_sample(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(kmeans_start, "OVERSAMPLING", 30)
    for _, customers in (
        plans.segments_per_country(spark, small_dir)
        .toPandas()
        .groupby("country", dropna=False)
    ):
        assert_converged(standardize(customers), customers.segment)


def test_cost_curve_rejects_too_small_max_k(spark, small_dir):
    with pytest.raises(ValueError, match="max_k"):
        plans.segment_count_elbow(spark, small_dir, max_k=2)


def test_outliers_are_excluded_from_scaling_and_clustering(spark, data_dir):
    customers = plans.segments_without_outliers(spark, data_dir).toPandas()
    above_p99 = [
        customers[name] > sorted(customers[name])[-(-99 * len(customers) // 100) - 1]
        for name in ("frequency", "monetary")
    ]
    assert (customers.is_outlier == (above_p99[0] | above_p99[1])).all()
    assert (customers.segment.isna() == customers.is_outlier).all()
    inliers = customers[~customers.is_outlier]
    assert_converged(standardize(inliers), inliers.segment)


def test_segments_converge_per_country(spark, data_dir):
    result = plans.segments_per_country(spark, data_dir)
    assert_matches_sql(result.drop("segment"), MEASURES_BY_COUNTRY, data_dir)
    for _, customers in result.toPandas().groupby("country", dropna=False):
        assert_converged(standardize(customers), customers.segment)


def test_groups_converge_without_broadcast_joins(spark, odd_dir, no_broadcast):
    for _, customers in (
        plans.segments_per_country(spark, odd_dir)
        .toPandas()
        .groupby("country", dropna=False)
    ):
        assert_converged(standardize(customers), customers.segment)


def test_warm_start_matches_twenty_lloyd_iterations(spark, data_dir):
    model = SegmentModel.standard()
    points = get_expected_measures(data_dir).to_numpy(dtype=float) / model.divisors
    centroids = np.array(model.centres, dtype=float)
    for _ in range(20):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        for segment_id in set(nearest):
            centroids[segment_id] = points[nearest == segment_id].mean(axis=0)
    sizes = np.bincount(
        squared_distances(points, centroids).argmin(axis=1), minlength=3
    )
    expected = [
        (segment_id, *centroids[segment_id].tolist(), int(sizes[segment_id]))
        for segment_id in range(3)
    ]
    assert_rows_equal(plans.segment_warm_start(spark, data_dir), expected)


def test_empty_cluster_keeps_centroid_and_ties_use_lowest_index(spark):
    model = SegmentModel((1, 1, 1), ((0, 0, 0), (2, 0, 0), (99, 99, 99)))
    refined, sizes = segments.refine_model(
        make_customers_df(spark, [(1, 0, 0), (5, 0, 0)]), model, passes=1
    )
    assert (refined.centres, sizes) == (((1, 0, 0), (5, 0, 0), (99, 99, 99)), [1, 1, 0])


def test_model_save_load_round_trip(spark, tmp_path):
    model = SegmentModel((0.1, 0.0, 3e9), ((1 / 3, 0.0, -2.5),))
    model.save(spark, str(tmp_path / "model.json"))
    assert SegmentModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    ("analysis", "rows"),
    [
        (plans.customer_segments, 0),
        (plans.segment_profile, 0),
        (plans.segment_plot_points, 0),
        (plans.segment_silhouette, 0),
        (plans.segment_stability, 0),
        (plans.segments_without_outliers, 0),
        (plans.segments_per_country, 0),
        (plans.segment_count_elbow, 8),
        (plans.segment_warm_start, 3),
    ],
)
def test_handles_empty_input(spark, empty_dir, analysis, rows):
    assert len(analysis(spark, empty_dir).collect()) == rows
