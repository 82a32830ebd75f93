"""Rates and scores of stations and zones.

Division comes before the multiplication by 100 and a zero or NULL
denominator gives NULL. No rate is clamped: stations that report a stale,
too small capacity legitimately show rates above 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockwatch.functions.columns import as_column


def percent(part, whole) -> Column:
    """``part / whole * 100`` as double; NULL when either is NULL or ``whole`` is 0."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double")) * F.lit(100.0)


def occupancy_rate(bikes, capacity) -> Column:
    """Bikes present over dock capacity, in percent."""
    return percent(bikes, capacity)


def free_dock_rate(docks, capacity) -> Column:
    """Free docks over dock capacity, in percent; not necessarily 100 minus occupancy."""
    return percent(docks, capacity)


def zone_occupancy(total_bikes, total_capacity) -> Column:
    """A zone's total bikes over its total capacity, in percent (a ratio of sums)."""
    return percent(total_bikes, total_capacity)


def ebike_ratio(ebike, mechanical) -> Column:
    """Electric bikes per mechanical bike, smoothed: ``ebike / (mechanical + 1)``."""
    return F.try_divide(as_column(ebike).cast("double"), as_column(mechanical).cast("double") + F.lit(1.0))


# Weights of the zone performance score: occupancy, then bikes per station.
PERFORMANCE_WEIGHTS = (0.4, 0.6)


def performance_score(occupancy, total_bikes, stations, weights=PERFORMANCE_WEIGHTS) -> Column:
    """``w0 * occupancy + w1 * (total bikes / stations)``, without normalisation."""
    w_occ, w_bikes = weights
    per_station = F.try_divide(as_column(total_bikes).cast("double"), as_column(stations).cast("double"))
    return F.lit(float(w_occ)) * as_column(occupancy) + F.lit(float(w_bikes)) * per_station
