"""Station-level reports: mean bikes, availability rates and rankings.

Stations are grouped by their label (``name``), optionally with the zone, as
the feed gives them: no trimming, case folding or Unicode normalisation, and
NULL is a value of its own. Namesakes in different zones merge when grouping
by name alone. Grouping aggregates partially on each task before the
shuffle, so a hub station that reports far more often than the rest adds
no more than one partial row per task to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import ebike_ratio, occupancy_rate
from dockwatch.operators.ordering import asc, ranking, top
from dockwatch.operators.snapshots import installed_only

STATION_KEYS = (C.NAME, C.ZONE)


def station_stats(obs: DataFrame, keys: Sequence[str] = STATION_KEYS) -> DataFrame:
    """Per station (name and zone by default), over installed observations.

    ``moy_velos`` mean bikes, ``max_velos`` peak bikes, ``capacite_moyenne``
    mean capacity, ``mechanical`` and ``ebike`` mean bikes of each kind, and
    ``ratio_ebike`` = ebike / (mechanical + 1) of those means.
    """
    stats = installed_only(obs).groupBy(*keys).agg(
        F.avg(C.BIKES).alias("moy_velos"),
        F.max(C.BIKES).alias("max_velos"),
        F.avg(C.CAPACITY).alias("capacite_moyenne"),
        F.avg(C.MECHANICAL).alias("mechanical"),
        F.avg(C.EBIKE).alias("ebike"),
    )
    return stats.withColumn("ratio_ebike", ebike_ratio(F.col("ebike"), F.col("mechanical")))


def top_stations(obs: DataFrame, k: int = 10) -> DataFrame:
    """Report 1: the ``k`` (name, zone) pairs with the most bikes on average."""
    stats = station_stats(obs).select(*STATION_KEYS, "moy_velos", "max_velos", "capacite_moyenne")
    return top(stats, ["moy_velos"], list(STATION_KEYS), k)


def station_rates(obs: DataFrame, keys: Sequence[str] = (C.NAME,)) -> DataFrame:
    """Per station name: mean availability rate and number of observations.

    ``taux_moyen_dispo`` is the mean of bikes / capacity x 100 over installed
    rows where it is defined; ``nb_mesures`` counts every installed row.
    """
    rate = occupancy_rate(F.col(C.BIKES), F.col(C.CAPACITY))
    return installed_only(obs).groupBy(*keys).agg(
        F.avg(rate).alias("taux_moyen_dispo"),
        F.count(F.lit(1)).alias("nb_mesures"),
    )


def station_zone_rates(obs: DataFrame) -> DataFrame:
    """Availability rates per (name, zone), so namesakes in different zones stay apart."""
    return station_rates(obs, keys=STATION_KEYS)


def positive_rates(rates: DataFrame) -> DataFrame:
    """Keep stations whose mean rate is above 0 (drops 0 and NULL)."""
    return rates.filter(F.col("taux_moyen_dispo") > 0)


def top_availability(obs: DataFrame, k: int = 15) -> DataFrame:
    """Report 3: the ``k`` station names with the highest positive mean availability rate."""
    return top(positive_rates(station_rates(obs)), ["taux_moyen_dispo"], [C.NAME], k)


def over_capacity(rates: DataFrame, above: float = 100.0) -> DataFrame:
    """Data-quality alert: stations whose mean rate is strictly above ``above`` percent."""
    return rates.filter(F.col("taux_moyen_dispo") > F.lit(above))


def station_bike_range(stations: DataFrame, lo: float = 0, hi: float = 100, zone: str | None = None) -> DataFrame:
    """Stations whose mean bikes lies in ``[lo, hi]``; optionally one zone (exact match)."""
    kept = stations.filter(F.col("moy_velos").between(F.lit(lo), F.lit(hi)))
    if zone is not None:
        kept = kept.filter(F.col(C.ZONE) == F.lit(zone))
    return kept


def watch_list(stations: DataFrame, n: int = 5, ranked: int = 20) -> DataFrame:
    """The last ``n`` of the first ``ranked`` stations by mean bikes, still descending.

    ``position`` is the 1-based place in the ranking. The window runs over
    the ``ranked`` rows left after the limit, never over the full table.
    """
    head = top(stations, ["moy_velos"], list(STATION_KEYS), ranked)
    whole = Window.partitionBy()
    placed = head.withColumn(
        "position", F.row_number().over(Window.orderBy(*ranking(["moy_velos"], list(STATION_KEYS))))
    ).withColumn("_m", F.count(F.lit(1)).over(whole))
    tail = placed.filter(F.col("position") > F.col("_m") - F.lit(n))
    return tail.select(
        F.col("position").cast("int"), C.NAME, C.ZONE, "moy_velos", "capacite_moyenne"
    ).orderBy("position")


def ebike_ratio_leaders(stations: DataFrame, k: int = 10, lo: float = 0, hi: float = 100) -> DataFrame:
    """E-bike ratio of the ``k`` stations with most bikes on average, within ``[lo, hi]``.

    The ranking is by mean bikes, not by ratio.
    """
    leaders = top(station_bike_range(stations, lo, hi), ["moy_velos"], list(STATION_KEYS), k)
    return leaders.select(C.NAME, C.ZONE, "moy_velos", "mechanical", "ebike", "ratio_ebike")


def label_totals(df: DataFrame, label: str = C.NAME, value: str = "moy_velos") -> DataFrame:
    """Sum a measure per label, smallest first (bar-chart data)."""
    return df.groupBy(label).agg(F.sum(value).alias(value)).orderBy(asc(value), asc(label))


def top_station_bike_totals(obs: DataFrame, k: int = 10) -> DataFrame:
    """Mean bikes of the top-``k`` stations summed per name, smallest first."""
    return label_totals(top_stations(obs, k), C.NAME, "moy_velos")


def namesake_stations(df: DataFrame) -> DataFrame:
    """Station names carried by at least two station codes, which per-name reports merge.

    ``n_codes`` distinct codes and ``n_zones`` distinct non-null zones per name.
    Distinct (name, code, zone) triples are formed first, so the heavy rows
    collapse map-side before the per-name counting.
    """
    triples = df.filter(F.col(C.NAME).isNotNull()).select(C.NAME, C.STATIONCODE, C.ZONE).distinct()
    named = triples.groupBy(C.NAME).agg(
        F.count_distinct(C.STATIONCODE).alias("n_codes"),
        F.count_distinct(C.ZONE).alias("n_zones"),
    )
    return named.filter(F.col("n_codes") >= 2)


def station_capacity_view(stations: DataFrame) -> DataFrame:
    """Station name with mean bikes, mean capacity and peak bikes, as the station tables show them."""
    return stations.select(C.NAME, "moy_velos", "capacite_moyenne", "max_velos")


def stale_capacity_stations(obs: DataFrame) -> DataFrame:
    """Stations whose stated capacity looks stale: bikes above it, or it changes over time.

    Over installed observations with readable bikes and capacity, per
    station code: ``n_obs``, ``n_over_capacity`` (bikes above capacity),
    ``pct_over_capacity``, the smallest and largest capacity and the number
    of distinct capacities. Returns the stations with at least one
    observation over capacity or more than one capacity, most affected first.
    """
    rows = installed_only(obs).filter(F.col(C.BIKES).isNotNull() & F.col(C.CAPACITY).isNotNull())
    per = rows.groupBy(C.STATIONCODE).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col(C.BIKES) > F.col(C.CAPACITY)).alias("n_over_capacity"),
        F.min(C.CAPACITY).alias("min_capacity"),
        F.max(C.CAPACITY).alias("max_capacity"),
        F.count_distinct(C.CAPACITY).alias("n_capacities"),
    )
    flagged = per.filter((F.col("n_over_capacity") > 0) | (F.col("n_capacities") > 1))
    return flagged.select(
        C.STATIONCODE,
        "n_obs",
        "n_over_capacity",
        (F.lit(100.0) * F.col("n_over_capacity") / F.col("n_obs")).alias("pct_over_capacity"),
        "min_capacity",
        "max_capacity",
        "n_capacities",
    ).orderBy(F.col("pct_over_capacity").desc(), asc(C.STATIONCODE))


def rebalancing_priority(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations most often empty or full, where rebalancing helps most.

    Over installed observations with readable bikes and free docks, per
    station code: ``n_obs``, ``pct_empty`` (no bike), ``pct_full`` (no free
    dock) and ``priority`` = pct_empty + pct_full.
    """
    rows = installed_only(obs).filter(F.col(C.BIKES).isNotNull() & F.col(C.DOCKS).isNotNull())
    per = rows.groupBy(C.STATIONCODE).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col(C.BIKES) == 0).alias("_empty"),
        F.count_if(F.col(C.DOCKS) == 0).alias("_full"),
    )
    scored = per.select(
        C.STATIONCODE,
        "n_obs",
        (F.lit(100.0) * F.col("_empty") / F.col("n_obs")).alias("pct_empty"),
        (F.lit(100.0) * F.col("_full") / F.col("n_obs")).alias("pct_full"),
    ).withColumn("priority", F.col("pct_empty") + F.col("pct_full"))
    return top(scored, ["priority"], [C.STATIONCODE], k)
