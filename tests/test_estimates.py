"""Test approximate aggregations and k-means clustering against exact or reference results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldmark.operators import activity, clustering
from fieldmark.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    regions,
    regions_sql,
)
from tests.support import as_dicts, as_tuples, assert_same_rows, run_sql

CENTROID_COLUMNS = ["centre_latitude", "centre_longitude"]


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def reference_kmeans_cost(points, k=8):
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(60):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments.tolist())
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_well_clustered(pdf):
    points = pdf[["latitude", "longitude"]].to_numpy()
    assigned_centroids = pdf[CENTROID_COLUMNS].to_numpy()
    costs = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert set(pdf.geo_cluster) == set(range(8))
    assert np.allclose(
        costs,
        squared_distances(points, np.unique(assigned_centroids, axis=0)).min(axis=1),
    )
    cluster_means = (
        pdf.groupby("geo_cluster")[["latitude", "longitude"]]
        .transform("mean")
        .to_numpy()
    )
    assert (
        np.hypot(*(cluster_means - assigned_centroids).T).max() <= clustering.TOLERANCE
    )
    assert costs.sum() <= 1.15 * reference_kmeans_cost(points)


def test_approx_observer_counts_match_exact_counts(spark, data_dir):
    exact = run_sql(exploration_sql.OBSERVERS_BY_PERIOD, data_dir).rename_columns(
        {"n_observers": "approx_observers"}
    )
    assert_same_rows(exploration.approx_observers(spark, data_dir), exact)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "id AS user_id", "concat('202', id % 2, '-01-0', id % 3 + 1) AS observed_on"
    )
    baseline_df, duplicated_df = (
        activity.roll_up_sketches(activity.daily_sketches(d))
        for d in (df, df.union(df).repartition(5))
    )
    assert all(
        abs(estimate / n - 1) < 0.03
        for n, estimate in as_tuples(baseline_df, "n_observations", "approx_observers")
    )
    assert as_tuples(baseline_df, "period", "approx_observers") == as_tuples(
        duplicated_df, "period", "approx_observers"
    )


def test_binned_auroc_approximates_exact_auroc(spark, data_dir):
    exact = [
        row | {"n": row["n_positive"] + row["n_negative"], "auroc": row["auroc_direct"]}
        for row in as_dicts(run_sql(evaluation_sql.ORIENTED_AUROC, data_dir))
    ]
    assert_same_rows(evaluation.approx_auroc(spark, data_dir), exact, tolerance=0.001)


def test_geo_clusters_over_all_observations(spark, sample_dir, outputs):
    clusters_df = regions.geo_clusters(spark, sample_dir, outputs.folder)
    assignments_df = regions.nearest_centroid(
        spark, sample_dir, regions.load_centroids(outputs)
    )
    cluster_stats_df = assignments_df.groupBy("geo_cluster").agg(
        count("*").alias("n_points"), F.sum("squared_distance").alias("cost")
    )
    assert_same_rows(cluster_stats_df, as_dicts(clusters_df))
    assert (
        assignments_df.count()
        == run_sql(regions_sql.NEAREST_CENTROIDS, sample_dir).num_rows
    )
    assert_well_clustered(assignments_df.join(clusters_df, "geo_cluster").toPandas())


@pytest.mark.parametrize(
    "places, n_regions", [([], 0), (range(7), 0), ([0.1] * 5 + [2.0] * 3, 2)]
)
def test_geo_clusters_with_few_points(spark, tables, places, n_regions):
    data_dir = tables(
        observations=[
            {"latitude": float(latitude), "longitude": 0.3} for latitude in places
        ]
    )
    assert (
        as_tuples(regions.geo_clusters(spark, data_dir), "cost") == [(0.0,)] * n_regions
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_geo_clusters_per_sheet(spark, data_dir):
    for _, sheet_pdf in (
        regions.geo_clusters_per_sheet(spark, data_dir).toPandas().groupby("sheet_file")
    ):
        assert_well_clustered(sheet_pdf)


def test_clustering_is_disabled_when_k_is_zero(spark, sample_dir):
    df = regions.geo_clusters_per_sheet(spark, sample_dir, k=0)
    assert set(as_tuples(df, "geo_cluster", *CENTROID_COLUMNS)) == {(None,) * 3}


def test_grouped_clustering_handles_dispersed_dense_and_undersized_groups(
    like_a_cluster, frame
):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.uniform(-80, 80, (9000, 2)),
        "tight_with_outliers": np.vstack(
            [rng.normal(-23, 0.001, (9000, 2)), [[80, 170], [-80, -170]]]
        ),
        "too_few": rng.normal(0, 1, (7, 2)),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points = frame("name string, latitude double, longitude double", rows)
    results_by_group = dict(
        list(clustering.with_clusters(points, "name", 8).toPandas().groupby("name"))
    )
    assert (
        len(results_by_group["too_few"]) == 7
        and results_by_group["too_few"].geo_cluster.isna().all()
    )
    assert_well_clustered(results_by_group["wide"])
    assert_well_clustered(results_by_group["tight_with_outliers"])


def test_selects_initialization_with_lowest_cost_over_all_points(frame, monkeypatch):
    # Both initializations are stable on the corners of a wide rectangle, but only the second splits its long side.
    initial_centroids = [np.array([[0.0, 5], [1, 5]]), np.array([[0.4, 1], [0.6, 9]])]
    monkeypatch.setattr(clustering, "starting_centres", lambda *_: initial_centroids)
    corners_df = frame(
        "name string, latitude double, longitude double",
        [("a", y, x) for y in (0, 1) for x in (0, 10)],
    )
    assert set(
        as_tuples(clustering.with_clusters(corners_df, "name", 2), *CENTROID_COLUMNS)
    ) == {(0.5, 0), (0.5, 10)}
