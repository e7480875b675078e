"""Geospatial distance and grid indexing functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_195.0

CELL_ID_STRIDE = 1_000_000_000


def distance_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) * 0.5)
    lon_term = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) * 0.5)
    haversine = lat_term * lat_term + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * (lon_term * lon_term)
    half_angle = F.nanvl(F.asin(F.sqrt(haversine)), F.asin(F.lit(1.0)))
    return half_angle * (2 * EARTH_RADIUS_KM)


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Floor a coordinate with six decimal places to its grid index.

    Uses whole microdegrees to avoid floating-point error: as a double, 112.29 * 100 is slightly less than 11229.
    """
    return F.floor(
        F.rint(as_column(degrees) * 1e6) / (1_000_000 // cells_per_degree)
    ).cast("int")


def zone(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return the key of the 0.1-degree grid cell containing a position, e.g. `1123:334`."""
    return F.concat_ws(":", grid_index(lon, 10), grid_index(lat, 10))


def cell_at(lon: ColumnOrName, lat: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the numeric id of the grid cell containing a position. Ids sort west to east, then south to north."""
    return grid_index(lon, cells_per_degree).cast(
        "bigint"
    ) * CELL_ID_STRIDE + grid_index(lat, cells_per_degree)


def cell_indexes(cell_id: ColumnOrName) -> tuple[Column, Column]:
    """Decode a cell id into its grid indexes, `cell_x` and `cell_y`."""
    cell_id = as_column(cell_id)
    cell_x = F.rint(cell_id / CELL_ID_STRIDE).cast("bigint")
    return cell_x.cast("int").alias("cell_x"), (cell_id - cell_x * CELL_ID_STRIDE).cast(
        "int"
    ).alias("cell_y")


def neighbouring_cells(cell_id: ColumnOrName) -> Column:
    """Return the ids of a cell and its eight neighbours."""
    cell_id = as_column(cell_id)
    return F.array(
        *(
            cell_id + (dx * CELL_ID_STRIDE + dy)
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
        )
    )
