"""Distances and distance bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_DEGREE = 111.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_block_km(lat1, lon1, lat2, lon2) -> Column:
    """City-block distance: 111 * (|dlat| + |dlon|) km."""
    return F.lit(KM_PER_DEGREE) * (F.abs(_col(lat1) - _col(lat2)) + F.abs(_col(lon1) - _col(lon2)))


# Distance bands of the city master: upper bounds exclusive, label, order.
# The first band is '< 150' but is labelled 100-150 km.
DISTANCE_BANDS = [
    (150, "100-150 km", 1),
    (200, "150-200 km", 2),
    (250, "200-250 km", 3),
    (300, "250-300 km", 4),
]
TOP_BAND = ("300+ km", 5)
UNKNOWN_BAND = ("Unknown", 9)


def distance_band(c) -> Column:
    d = _col(c)
    expr = F.when(d.isNull(), F.lit(UNKNOWN_BAND[0]))
    for upper, label, _ in DISTANCE_BANDS:
        expr = expr.when(d < upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND[0]))


def band_order(c) -> Column:
    d = _col(c)
    expr = F.when(d.isNull(), F.lit(UNKNOWN_BAND[1]))
    for upper, _, order in DISTANCE_BANDS:
        expr = expr.when(d < upper, F.lit(order))
    return expr.otherwise(F.lit(TOP_BAND[1]))


# Seven bands of the older dashboard: unmapped distance, then upper bounds
# (exclusive) with their labels, then the open top band.
SEVEN_BANDS = [
    (150, "100-150 km"),
    (200, "150-200 km"),
    (250, "200-250 km"),
    (350, "250-350 km"),
    (500, "350-500 km"),
]
SEVEN_TOP = "500+ km"
SEVEN_UNMAPPED = "Distance not mapped"


def distance_band_seven(c) -> Column:
    d = _col(c)
    expr = F.when(d.isNull(), F.lit(SEVEN_UNMAPPED))
    for upper, label in SEVEN_BANDS:
        expr = expr.when(d < upper, F.lit(label))
    return expr.otherwise(F.lit(SEVEN_TOP))
