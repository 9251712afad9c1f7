"""Geospatial functions for WGS-84 coordinates in degrees: bounding boxes, grid cells, map tiles and distances."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.functions.numbers import to_scaled_integer

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
_SECOND_ECCENTRICITY_SQUARED = 1 / (1 - FLATTENING) ** 2 - 1

CELL = ("cell_y", "cell_x")


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    latitude: ColumnOrName
    longitude: ColumnOrName


PICKUP = Point("pickup_latitude", "pickup_longitude")
DESTINATION = Point("destination_latitude", "destination_longitude")
POSITION = Point("latitude", "longitude")


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Point, *others: Point) -> Column:
        """Check whether all points are in the box. Never true for null or NaN. Supports Parquet predicate pushdown."""
        latitude, longitude = map(as_column, point)
        in_bounds = latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )
        return in_bounds & self.contains(*others) if others else in_bounds


SERVICE_AREA = BoundingBox(south=40.30, north=40.55, west=-3.85, east=-3.55)
GLOBE = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)
CITY_CENTRE = (40.42, -3.70)
APPROX_DISTANCE_ERROR = 5e-5


def grid_cell(
    point: Point, cell_degrees: float, output_cols: tuple[str, str] = CELL
) -> list[Column]:
    """Return the row and column indices of the square grid cell containing a point with valid coordinates.

    Integer micro-degrees avoid floating-point error on cell boundaries: 40.44 / 0.01 is just under 4044.
    """
    cell_size = round(cell_degrees * 1e6)
    if cell_size < 1:
        raise ValueError(
            f"A cell must be at least one micro-degree wide, not {cell_degrees}."
        )
    return [
        F.floor(to_scaled_integer(degrees, 6) / cell_size).cast("int").alias(name)
        for degrees, name in zip(point, output_cols, strict=True)
    ]


def map_tile(point: Point, zoom: int) -> list[Column]:
    """Return `tile_x` and `tile_y` of the Web Mercator tile containing a point."""
    x = (as_column(point.longitude) + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians(point.latitude))) / math.pi) / 2
    return [
        F.floor(x * 2**zoom).cast("int").alias("tile_x"),
        F.floor(y * 2**zoom).cast("int").alias("tile_y"),
    ]


def km_per_degree(latitude: float) -> tuple[float, float]:
    """Return the km per degree of latitude and per degree of longitude at the given latitude."""
    cos_lat = math.cos(math.radians(latitude))
    radius_ratio = 1 + _SECOND_ECCENTRICITY_SQUARED * cos_lat**2
    prime_vertical_km_per_degree = math.radians(
        EQUATORIAL_RADIUS_KM / (1 - FLATTENING) / math.sqrt(radius_ratio)
    )
    return (
        prime_vertical_km_per_degree / radius_ratio,
        prime_vertical_km_per_degree * cos_lat,
    )


def rough_km(start: Point, end: Point) -> Column:
    """Approximate a geodesic distance in the service area without trigonometry, to within `APPROX_DISTANCE_ERROR`."""
    start_lat, start_lon, end_lat, end_lon = map(as_column, (*start, *end))
    south = SERVICE_AREA.south
    north = SERVICE_AREA.north
    lat_scale, lon_scale = km_per_degree((south + north) / 2)
    lon_scale_slope = (km_per_degree(north)[1] - km_per_degree(south)[1]) / (
        north - south
    )
    local_lon_scale = lon_scale + (start_lat + end_lat - (south + north)) * (
        lon_scale_slope / 2
    )
    dy_km = (end_lat - start_lat) * lat_scale
    dx_km = (end_lon - start_lon) * local_lon_scale
    return F.sqrt(dy_km * dy_km + dx_km * dx_km)


def geodesic_km(start: Point, end: Point) -> Column:
    """Return the geodesic distance on the WGS-84 ellipsoid between two points in the same region.

    Uses Gauss's mid-latitude formula with third-order terms. It needs one sine and no iteration, and agrees
    with Vincenty's method to a micrometre across a city and to a decimetre over 500 km.
    """
    start_lat, start_lon, end_lat, end_lon = map(as_column, (*start, *end))
    dlat = F.radians(end_lat - start_lat)
    dlon = F.radians(end_lon - start_lon)
    dlat_sq, dlon_sq = F.pow(dlat, 2), F.pow(dlon, 2)
    sin_lat_sq = F.pow(F.sin(F.radians(start_lat + end_lat) / 2), 2)

    # Ratio of the prime vertical (east-west) to the meridional (north-south) radius of curvature.
    ratio = (
        1 + _SECOND_ECCENTRICITY_SQUARED
    ) - _SECOND_ECCENTRICITY_SQUARED * sin_lat_sq
    scaled_dlat_sq = dlat_sq / F.pow(ratio, 2)
    lon_terms = (
        scaled_dlat_sq * (ratio - 9 * _SECOND_ECCENTRICITY_SQUARED * sin_lat_sq)
        - dlon_sq * sin_lat_sq
    )
    lat_terms = (
        scaled_dlat_sq
        * (3 * _SECOND_ECCENTRICITY_SQUARED)
        * (ratio * (1 + 3 * sin_lat_sq) - 5 * sin_lat_sq)
    )
    lat_terms -= dlon_sq * (3 * sin_lat_sq + 2 * ratio * (1 - sin_lat_sq))

    dx_sq = dlon_sq * (1 - sin_lat_sq) * F.pow(1 + lon_terms / 24, 2)
    dy_sq = dlat_sq * F.pow((1 + lat_terms / 24) / ratio, 2)
    return EQUATORIAL_RADIUS_KM / (1 - FLATTENING) * F.sqrt((dx_sq + dy_sq) / ratio)
