"""Geographic clustering of observations and labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fieldmark.functions.geo import (
    COORDINATE_COLUMNS,
    is_valid_coordinate,
    parse_coordinates,
)
from fieldmark.operators.clustering import (
    CENTROID_COLUMNS,
    with_clusters,
    with_nearest_centroid,
)
from fieldmark.operators.sheets import SHEET_ROW_KEY
from fieldmark.runtime import materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table

N_REGIONS = 8

# Latitude and longitude of eight regions of eastern Brazil.
REGION_CENTROIDS = (
    (-23.0, -47.0),
    (-22.5, -43.0),
    (-19.5, -44.0),
    (-20.0, -40.5),
    (-13.0, -40.0),
    (-7.0, -36.5),
    (-16.0, -48.5),
    (-26.5, -49.5),
)


def _read_geolocated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "observations")
        .select("id", *COORDINATE_COLUMNS)
        .filter(is_valid_coordinate())
    )


def geo_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_REGIONS
) -> DataFrame:
    """Cluster all observations into ``k`` regions and save the centroids to ``centres`` for assigning new ones.

    Returns each cluster's centroid, point count and sum of squared distances, with distances measured in degrees.
    """
    points = with_clusters(
        _read_geolocated_observations(spark, data_dir).withColumn("scope", lit("all")),
        "scope",
        k,
    )
    clusters = points.groupBy("geo_cluster", *CENTROID_COLUMNS).agg(
        count("squared_distance").alias("n_points"),
        F.sum("squared_distance").alias("cost"),
    )
    return (
        Outputs(spark, out_dir, "geo_clusters")
        .table("centres")
        .replace(clusters.filter("n_points > 0"))
        .read()
    )


def load_centroids(outputs: Outputs) -> list[tuple[float, float]]:
    """Load the ``k`` centroids saved by ``geo_clusters`` in the format that ``nearest_centroid`` expects."""
    clusters = sorted(outputs.table("centres").read().collect())
    return [(cluster.centre_latitude, cluster.centre_longitude) for cluster in clusters]


def nearest_centroid(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[tuple[float, float]] = REGION_CENTROIDS,
) -> DataFrame:
    """Assign each geolocated observation to its nearest centroid without a shuffle."""
    return with_nearest_centroid(
        _read_geolocated_observations(spark, data_dir), centres
    )


def geo_clusters_per_sheet(
    spark: SparkSession, data_dir: str, k: int = N_REGIONS
) -> DataFrame:
    """Cluster the geolocated rows of each label sheet into ``k`` regions; ``k=0`` disables clustering.

    Rows in a sheet with fewer than ``k`` geolocated rows are not assigned a cluster.
    """
    sheet_rows = read_table(spark, data_dir, "label_sheets").select(
        *SHEET_ROW_KEY, *COORDINATE_COLUMNS
    )
    points = materialize(
        sheet_rows.withColumns(parse_coordinates()).filter(is_valid_coordinate())
    )
    return with_clusters(points, "sheet_file", k).drop("squared_distance")
