"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius, in kilometres, used for every distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees.

    The square root is clamped to 1 so that float error near antipodes cannot
    turn ``asin`` into NaN; nulls propagate.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    s_lat = F.sin(dphi / 2)
    s_lon = F.sin(dlmb / 2)
    a = s_lat * s_lat + F.cos(phi1) * F.cos(phi2) * s_lon * s_lon
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0) * F.asin(clamped) * F.lit(EARTH_RADIUS_KM)
