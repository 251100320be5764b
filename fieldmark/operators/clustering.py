"""Geographic k-means per group of points, scaling with both the number and the size of the groups.

Restarts multiply the passes that k-means makes over the data, and MLlib fits one model at a time. Here each distributed
Lloyd iteration over the distinct points updates all runs of all groups, and the run with the lowest cost on the full
data is selected. To converge in few iterations, each run is initialized on a summary of its group, aggregated into a
few thousand weighted grid cells.
"""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    hypot,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fieldmark.functions.chance import DEFAULT_SEED
from fieldmark.functions.geo import COORDINATE_COLUMNS, squared_distances
from fieldmark.functions.vectors import argmin
from fieldmark.kernels.kmeans import starting_centres
from fieldmark.operators.joins import join_group_stats
from fieldmark.runtime import materialize

CENTROID_COLUMNS = ("centre_latitude", "centre_longitude")

# Approximate maximum number of grid cells per group. The coarsest grid (4 degrees) always stays below it.
MAX_GRID_CELLS = 5_000
_CELLS_PER_DEGREE = [4.0**level for level in range(8, -2, -1)]

# A run has converged once every centroid is within this many degrees of the mean of its points.
TOLERANCE = 0.01

_INIT_CENTROIDS_SCHEMA = "start int, latitudes array<double>, longitudes array<double>"


def with_nearest_centroid(
    points_df: DataFrame, centroids: Sequence[tuple[float, float]]
) -> DataFrame:
    """Add ``geo_cluster``, the index of the nearest centroid (lowest on ties), and the ``squared_distance`` to it."""
    return _with_nearest_cluster(points_df, squared_distances(centroids))


def with_clusters(
    points_df: DataFrame,
    group_col: str,
    k: int,
    n_init: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means per group and add ``geo_cluster``, ``squared_distance`` and the ``CENTROID_COLUMNS``.

    The added columns are null for groups with fewer than ``k`` points, and for all rows if ``k`` is 0.
    """
    if k <= 0:
        null_cols = dict.fromkeys(
            ("squared_distance", *CENTROID_COLUMNS), lit(None).cast("double")
        )
        return points_df.withColumns(
            {"geo_cluster": lit(None).cast("int"), **null_cols}
        )
    distances = squared_distances(
        [(get("latitudes", index), get("longitudes", index)) for index in range(k)]
    )
    places = materialize(
        points_df.groupBy(group_col, *COORDINATE_COLUMNS).agg(
            count("*").alias("weight")
        )
    )
    converged_df = _iterate_until_converged(
        _init_centroids(
            _aggregate_to_grid(places, group_col), group_col, k, n_init, seed
        ),
        places,
        group_col,
        distances,
    )
    best_run = min_by(
        struct("latitudes", "longitudes"), struct(col("cost").cast("float"), "start")
    )
    centroids_df = (
        converged_df.groupBy(group_col)
        .agg(best_run.alias("best"))
        .select(group_col, "best.*")
    )
    assigned_df = _assign_clusters(
        join_group_stats(points_df, centroids_df, [group_col]), distances
    )
    return assigned_df.select(
        *points_df.columns, "geo_cluster", "squared_distance", *CENTROID_COLUMNS
    )


def _with_nearest_cluster(points_df: DataFrame, distances: Column) -> DataFrame:
    nearest_cols = {
        "geo_cluster": argmin("_distances"),
        "squared_distance": array_min("_distances"),
    }
    return (
        points_df.withColumn("_distances", distances)
        .withColumns(nearest_cols)
        .drop("_distances")
    )


def _assign_clusters(points_df: DataFrame, distances: Column) -> DataFrame:
    """Assign each point to the nearest centroid in its ``latitudes`` and ``longitudes`` arrays."""
    centroid_cols = {
        name: get(f"{axis}s", "geo_cluster")
        for name, axis in zip(CENTROID_COLUMNS, COORDINATE_COLUMNS)
    }
    return _with_nearest_cluster(points_df, distances).withColumns(centroid_cols)


def _aggregate_to_grid(points_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate each group's weighted points to the finest grid with at most about ``MAX_GRID_CELLS`` occupied cells.

    Groups already within the limit keep their exact points.
    """

    def within_cell_limit(*cell_keys: Column | str) -> Column:
        return approx_count_distinct(xxhash64(*cell_keys), 0.1) <= MAX_GRID_CELLS

    resolution = when(within_cell_limit(*COORDINATE_COLUMNS), None)
    for scale in _CELLS_PER_DEGREE[:-1]:
        resolution = resolution.when(
            within_cell_limit(
                *[floor(col(axis) * scale) for axis in COORDINATE_COLUMNS]
            ),
            scale,
        )
    scales_df = points_df.groupBy(group_col).agg(
        resolution.otherwise(_CELLS_PER_DEGREE[-1]).alias("scale")
    )

    is_exact = col("scale").isNull()
    cell_keys = [
        coalesce(floor(col(axis) * col("scale")), col(axis)).alias(f"cell_{axis}")
        for axis in COORDINATE_COLUMNS
    ]
    cell_means = [
        when(is_exact, F.min(axis)).otherwise(avg(axis)).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]
    grouped_by_cell = join_group_stats(points_df, scales_df, [group_col]).groupBy(
        group_col, "scale", *cell_keys
    )
    return grouped_by_cell.agg(*cell_means, F.sum("weight").alias("weight")).select(
        group_col, *COORDINATE_COLUMNS, "weight"
    )


def _init_centroids(
    cells_df: DataFrame, group_col: str, k: int, n_init: int, seed: int
) -> DataFrame:
    """Compute up to ``k`` initial centroids for each run (``start``) of every group with at least ``k`` points."""
    schema = StructType(
        [cells_df.schema[group_col], *StructType.fromDDL(_INIT_CENTROIDS_SCHEMA)]
    )

    def fit_group(cells_pdf: pd.DataFrame) -> pd.DataFrame:
        if cells_pdf["weight"].sum() < k:
            return pd.DataFrame(columns=schema.names)
        cells_pdf = cells_pdf.sort_values(list(COORDINATE_COLUMNS))
        initial_centroids = starting_centres(
            cells_pdf[list(COORDINATE_COLUMNS)].to_numpy(),
            cells_pdf["weight"].to_numpy(),
            k,
            n_init,
            seed,
        )
        rows = [
            [cells_pdf[group_col].iloc[0], run_id, *centroids.T]
            for run_id, centroids in enumerate(initial_centroids)
        ]
        return pd.DataFrame(rows, columns=schema.names)

    # Grid summaries are small but expensive to fit, so stop AQE from coalescing them into a single partition.
    n_partitions = int(cells_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cells_df.repartition(n_partitions, group_col)
        .groupBy(group_col)
        .applyInPandas(fit_group, schema)
    )


def _iterate_until_converged(
    active_runs_df: DataFrame, places: DataFrame, group_col: str, distances: Column
) -> DataFrame:
    """Repeat Lloyd iterations until every run converges, which is guaranteed because each iteration lowers the cost."""
    converged_dfs, n_active = [], None
    while n_active != 0:
        runs_by_group_df = active_runs_df.groupBy(group_col).agg(
            collect_list(struct("start", "latitudes", "longitudes")).alias("starts")
        )
        exploded_df = join_group_stats(
            places, runs_by_group_df, [group_col], "inner"
        ).select(*places.columns, inline("starts"))
        updated_df = materialize(
            _lloyd_step(_assign_clusters(exploded_df, distances), group_col)
        )
        n_converged, n_active = updated_df.agg(
            count_if("settled"), count_if(~col("settled"))
        ).first()
        if n_converged or not n_active:
            converged_dfs.append(updated_df.where("settled"))
        active_runs_df = updated_df.where(~col("settled"))
    return reduce(DataFrame.union, converged_dfs)


def _lloyd_step(assigned_df: DataFrame, group_col: str) -> DataFrame:
    """Update each centroid to the weighted mean of its points, reporting each run's ``cost`` before the update.

    A run whose centroids would all shift by at most ``TOLERANCE`` keeps them and is marked ``settled``.
    """
    weight = col("weight")
    means_df = assigned_df.groupBy(
        group_col, "start", "geo_cluster", *CENTROID_COLUMNS
    ).agg(
        *[
            (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis)
            for axis in COORDINATE_COLUMNS
        ],
        F.sum(weight * col("squared_distance")).alias("cost"),
    )
    shift = hypot(
        *[
            col(mean_col) - col(centroid_col)
            for mean_col, centroid_col in zip(COORDINATE_COLUMNS, CENTROID_COLUMNS)
        ]
    )
    runs_df = means_df.groupBy(group_col, "start").agg(
        (F.max(shift) <= TOLERANCE).alias("settled"),
        F.sum("cost").alias("cost"),
        sort_array(
            collect_list(struct("geo_cluster", *CENTROID_COLUMNS, *COORDINATE_COLUMNS))
        ).alias("clusters"),
    )
    clusters = col("clusters")
    coordinates = [
        when(col("settled"), clusters[centroid_col])
        .otherwise(clusters[mean_col])
        .alias(f"{mean_col}s")
        for mean_col, centroid_col in zip(COORDINATE_COLUMNS, CENTROID_COLUMNS)
    ]
    return runs_df.select(group_col, "start", *coordinates, "settled", "cost")
