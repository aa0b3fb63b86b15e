"""Geospatial coordinate and distance helpers."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, degrees, radians, sin, sqrt

from spokehouse.functions import ColumnOrName

KM_PER_DEGREE = 111.045
EARTH_RADIUS_KM = math.degrees(KM_PER_DEGREE)
AXES = ("x", "y", "z")


def has_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null; 0 is a valid coordinate."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def has_finite_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both finite."""
    return F.abs("latitude") + F.abs("longitude") < math.inf


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null.

    The haversine formula stays accurate over the few hundred metres between neighbouring
    stations and returns exactly 0 for identical points.
    """
    phi_a, phi_b = radians(lat_a), radians(lat_b)
    lat_term = F.pow(sin((phi_b - phi_a) / 2), 2)
    lon_term = F.pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)
    haversine = lat_term + cos(phi_a) * cos(phi_b) * lon_term
    # Rounding can push the value just outside [0, 1]; abs avoids NaN and still propagates nulls.
    angle = 2 * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    return degrees(angle) * KM_PER_DEGREE


def cartesian_km() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Cartesian x, y and z.

    This avoids discontinuities at the poles and the antimeridian.
    """
    phi = radians("latitude")
    lam = radians("longitude")
    unit_vector = (cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi))
    return {
        axis: coord * EARTH_RADIUS_KM
        for axis, coord in zip(AXES, unit_vector, strict=True)
    }


def arc_km(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Compute great-circle distances between arrays of Cartesian points, for use on executors."""
    chord = np.linalg.norm(points_a - points_b, axis=-1)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_KM), 1))
