"""Column expressions for longitudes and latitudes in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName, as_column, clamp

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.195

# Invalid coordinates beyond this many degrees are clamped to the outermost grid cells.
_GRID_LIMIT = 256.0


def format_coordinate(degrees: ColumnOrName, decimals: int) -> Column:
    """Format a coordinate, rounding half away from zero and trimming trailing zeros down to one decimal place.

    With two decimals, 32.719 becomes ``32.72``, 32.702 becomes ``32.7`` and -117.001 becomes ``-117.0``.
    """
    padded = F.when(F.isnotnull(degrees), F.format_string(f"%.{decimals}f", degrees))
    return F.regexp_replace(padded, r"(\.\d+?)0+\z", "$1")


def is_valid_coordinate(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return whether the longitude and latitude are within their valid ranges."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def grid_cell(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the coordinate's grid column or row index. The mapping is monotonically non-decreasing."""
    return F.floor(clamp(degrees, -_GRID_LIMIT, _GRID_LIMIT) * cells_per_degree)


def z_order(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Return a Z-order (Morton) key that sorts nearby points together by interleaving their grid index bits."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        """Insert a zero between the bits of the grid index by parsing its binary digits as base 4."""
        return F.conv(
            F.bin(grid_cell(degrees, 1024) + int(_GRID_LIMIT) * 1024), 4, 10
        ).cast("bigint")

    return 2 * spread_bits(lon) + spread_bits(lat)


def cartesian_km(lon: ColumnOrName, lat: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian (x, y, z) coordinates in kilometres."""
    lon, lat = F.radians(lon), F.radians(lat)
    parallel_radius = F.cos(lat) * EARTH_RADIUS_KM
    return (
        parallel_radius * F.cos(lon),
        parallel_radius * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_KM,
    )


def great_circle_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Return the haversine distance between two points with finite coordinates, or null if any input is null."""

    def haversine(a: ColumnOrName, b: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(a) - as_column(b)) / 2), 2)

    hav_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_a, lon_b)
    # For antipodal points, floating-point error can push the haversine just above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(F.abs(hav_angle))), F.pi() / 2) * (2 * EARTH_RADIUS_KM)
