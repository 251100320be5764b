"""Column expressions for coordinates in decimal degrees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from fieldmark.functions import ColumnOrName
from fieldmark.functions.text import decimal_number

COORDINATE_COLUMNS = ("latitude", "longitude")


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Return true for coordinates in [-90, 90] and [-180, 180], false if out of range or NaN, and null if missing."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def parse_coordinates() -> dict[str, Column]:
    """Parse the ``latitude`` and ``longitude`` string columns as doubles."""
    return {
        col_name: decimal_number(col(col_name).cast("string"))
        for col_name in COORDINATE_COLUMNS
    }


def squared_distances(
    centres: Sequence[tuple[Column | float, Column | float]],
) -> Column:
    """List a row's squared Euclidean distances to (latitude, longitude) centres. Longitudes do not wrap."""
    deltas = [(col("latitude") - lat, col("longitude") - lon) for lat, lon in centres]
    return array(*[d_lat * d_lat + d_lon * d_lon for d_lat, d_lon in deltas])
