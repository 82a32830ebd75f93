"""Zone-level reports: zone statistics, occupancy, scores, shares and KPIs.

A zone is the municipality label ``nom_arrondissement_communes`` as given;
NULL is one zone. One zone may hold more than half of all stations; every
aggregate here combines partially before the shuffle, so that zone costs
one partial row per task, and the exact distinct count of names runs as a
two-step aggregate on (zone, name) first. Reports derived from the zone
table (KPIs, bands, shares) work on one row per zone and stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import occupancy_rate, percent, performance_score, zone_occupancy
from dockwatch.functions.timeparts import utc_date
from dockwatch.operators.ordering import asc, desc, ranking, top
from dockwatch.operators.snapshots import installed_only

ZONE_REPORT_COLUMNS = (
    C.ZONE,
    "nb_stations",
    "capacite_totale",
    "moy_velos_disponibles",
    "total_velos_disponibles",
)


def _zone_aggregates():
    return [
        F.count_distinct(C.NAME).alias("nb_stations"),
        F.sum(C.CAPACITY).alias("capacite_totale"),
        F.avg(C.BIKES).alias("moy_velos_disponibles"),
        F.sum(C.BIKES).alias("total_velos_disponibles"),
    ]


def zone_stats(obs: DataFrame) -> DataFrame:
    """Per zone over installed observations, unordered.

    ``nb_stations`` distinct non-null names; ``capacite_totale`` and
    ``total_velos_disponibles`` sum over observations, so a station observed
    n times counts n times; ``moy_velos_disponibles`` mean bikes.
    """
    return installed_only(obs).groupBy(C.ZONE).agg(*_zone_aggregates())


def zone_report(obs: DataFrame) -> DataFrame:
    """Report 2: ``zone_stats`` ordered by total bikes, most first."""
    return zone_stats(obs).orderBy(desc("total_velos_disponibles"), asc(C.ZONE))


def daily_zone_report(obs: DataFrame) -> DataFrame:
    """``zone_stats`` per UTC calendar day of the event time (rows without one are dropped)."""
    dated = installed_only(obs).withColumn("day", utc_date(F.col(C.EVENT_TIME)))
    per_day = dated.groupBy("day", C.ZONE).agg(*_zone_aggregates(), F.max(C.EVENT_TIME).alias("_t"))
    # The group of rows without event time is dropped after the aggregate,
    # on an aggregate value, so each event time is parsed once.
    return per_day.filter(F.col("_t").isNotNull()).drop("_t")


def zone_overview(zones: DataFrame) -> DataFrame:
    """The zone table plus ``taux_occupation`` (total bikes / total capacity x 100)
    and ``score_performance`` (0.4 x occupancy + 0.6 x bikes per station)."""
    occupancy = zone_occupancy(F.col("total_velos_disponibles"), F.col("capacite_totale"))
    return zones.select(*ZONE_REPORT_COLUMNS, occupancy.alias("taux_occupation")).withColumn(
        "score_performance",
        performance_score(F.col("taux_occupation"), F.col("total_velos_disponibles"), F.col("nb_stations")),
    )


def network_kpis(zones: DataFrame) -> DataFrame:
    """Headline figures: total bikes, total stations, zone count, mean of zone mean bikes.

    ``mean_zone_bikes`` weighs every zone the same and is a bike count.
    """
    return zones.agg(
        F.sum("total_velos_disponibles").alias("total_bikes"),
        F.sum("nb_stations").alias("total_stations"),
        F.count(F.lit(1)).alias("nb_zones"),
        F.avg("moy_velos_disponibles").alias("mean_zone_bikes"),
    )


def network_efficiency(zones: DataFrame) -> DataFrame:
    """All bikes over all capacity, in percent: a ratio of sums, not a mean of rates."""
    return zones.agg(percent(F.sum("total_velos_disponibles"), F.sum("capacite_totale")).alias("efficiency"))


def occupancy_bands(overview: DataFrame, low: float = 30, good: float = 50, high: float = 70) -> DataFrame:
    """Zones strictly below ``low``, above ``good`` and above ``high`` percent occupancy.

    The bands overlap and leave ``[low, good]`` uncounted, as the dashboard shows them.
    """
    occ = F.col("taux_occupation")
    return overview.agg(
        F.count_if(occ < F.lit(low)).alias(f"zones_below_{low:g}"),
        F.count_if(occ > F.lit(good)).alias(f"zones_above_{good:g}"),
        F.count_if(occ > F.lit(high)).alias(f"zones_above_{high:g}"),
    )


def underperforming_zones(overview: DataFrame, below: float = 30) -> DataFrame:
    """Zones with occupancy strictly below ``below`` percent."""
    return overview.filter(F.col("taux_occupation") < F.lit(below)).select(C.ZONE, "taux_occupation", "nb_stations")


def overperforming_zones(overview: DataFrame, above: float = 70) -> DataFrame:
    """Zones with occupancy strictly above ``above`` percent."""
    return overview.filter(F.col("taux_occupation") > F.lit(above)).select(C.ZONE, "taux_occupation", "nb_stations")


def leading_zones(zones: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` zones by total bikes, NULLs last, ties by zone."""
    return top(zones, ["total_velos_disponibles"], [C.ZONE], n)


def zone_ranking(overview: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest performance score."""
    ranked = top(overview, ["score_performance"], [C.ZONE], k)
    return ranked.select(C.ZONE, "taux_occupation", "total_velos_disponibles", "nb_stations", "score_performance")


def distinct_zones(obs: DataFrame) -> DataFrame:
    """Zones offered by the zone selector: distinct zones of installed observations."""
    return installed_only(obs).select(C.ZONE).distinct()


def share_of_leading(zones: DataFrame, measure: str, n: int) -> DataFrame:
    """Each of the first ``n`` zones by total bikes, with its share of the summed ``measure``.

    The ranking is by bikes whatever the measure, and the shares are relative
    to the rows returned. The share window spans only those ``n`` rows.
    """
    leading = leading_zones(zones, n)
    total = F.sum(measure).over(Window.partitionBy())
    shares = leading.select(C.ZONE, measure, "total_velos_disponibles", percent(F.col(measure), total).alias("share"))
    return shares.orderBy(*ranking(["total_velos_disponibles"], [C.ZONE])).select(C.ZONE, measure, "share")


def occupancy_share(overview: DataFrame, n: int = 8) -> DataFrame:
    """Pie data: the first ``n`` zones' shares of their summed occupancy rates."""
    return share_of_leading(overview, "taux_occupation", n)


def filter_zones(zones: DataFrame, min_stations: int = 0, min_bikes: int = 0) -> DataFrame:
    """Zones with at least ``min_stations`` stations and ``min_bikes`` bikes (NULL fails)."""
    return zones.filter(
        (F.col("nb_stations") >= F.lit(min_stations)) & (F.col("total_velos_disponibles") >= F.lit(min_bikes))
    )


def zone_bike_share(zones: DataFrame, n: int = 8, min_stations: int = 0, min_bikes: int = 0) -> DataFrame:
    """Pie data: bike shares of the first ``n`` zones passing both minimum filters (inclusive)."""
    return share_of_leading(filter_zones(zones, min_stations, min_bikes), "total_velos_disponibles", n)


def station_share(zones: DataFrame, n: int = 10) -> DataFrame:
    """Pie data: the first ``n`` zones' shares of their summed station counts."""
    return share_of_leading(zones, "nb_stations", n)


def capacity_share(zones: DataFrame, n: int = 10) -> DataFrame:
    """Pie data: the first ``n`` zones' shares of their summed dock capacity."""
    return share_of_leading(zones, "capacite_totale", n)


def zone_monitor_stats(obs: DataFrame) -> DataFrame:
    """Monitoring statistics per zone over installed observations, unordered.

    ``nb_stations`` counts rows, not stations; means of bikes, free docks and
    occupancy (where defined); totals of mechanical and electric bikes.
    Every aggregate is incremental, so the same definition runs on a stream.
    """
    rate = occupancy_rate(F.col(C.BIKES), F.col(C.CAPACITY))
    return installed_only(obs).groupBy(C.ZONE).agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.avg(C.BIKES).alias("avg_bikes"),
        F.avg(C.DOCKS).alias("avg_docks"),
        F.avg(rate).alias("avg_occupation_rate"),
        F.sum(C.MECHANICAL).alias("total_mechanical"),
        F.sum(C.EBIKE).alias("total_ebike"),
    )


def live_zone_stats(obs: DataFrame) -> DataFrame:
    """``zone_monitor_stats`` ordered by mean occupancy, highest first."""
    return zone_monitor_stats(obs).orderBy(desc("avg_occupation_rate"), asc(C.ZONE))


def approx_zone_station_count(obs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per zone: exact row count and a HyperLogLog++ estimate of distinct names.

    The sketches merge across tasks, so the dominant zone never gathers its
    names in one place. ``rsd`` is the target relative standard deviation.
    """
    return installed_only(obs).groupBy(C.ZONE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(C.NAME, rsd).alias("nb_stations_approx"),
    )


def approx_rate_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: approximate quartiles of the observation-level occupancy rate.

    Quantile sketches (relative rank error 1 / ``accuracy``) merge across
    tasks, so no zone's rates are ever held together.
    """
    rate = occupancy_rate(F.col(C.BIKES), F.col(C.CAPACITY))
    rated = installed_only(obs).select(C.ZONE, rate.alias("rate")).filter(F.col("rate").isNotNull())
    q = rated.groupBy(C.ZONE).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(C.ZONE, "n_obs", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def zone_capacity_view(overview: DataFrame) -> DataFrame:
    """Zone, stations, capacity, bikes and occupancy: the data behind the capacity scatter plots."""
    return overview.select(C.ZONE, "nb_stations", "capacite_totale", "total_velos_disponibles", "taux_occupation")


def last_of_day(obs: DataFrame) -> DataFrame:
    """Each station's last observation of each UTC day, if it is installed then.

    Ties go to the greatest bikes, docks, capacity, installed flag and zone.
    """
    last = F.max(F.struct(C.EVENT_TIME, C.BIKES, C.DOCKS, C.CAPACITY, C.INSTALLED, C.ZONE)).alias("last")
    kept = obs.groupBy(C.STATIONCODE, utc_date(F.col(C.EVENT_TIME)).alias("day")).agg(last).filter(F.col("day").isNotNull())
    return kept.select(C.STATIONCODE, "day", "last.*").filter(F.col(C.INSTALLED) == F.lit("OUI"))


def daily_occupancy(obs: DataFrame) -> DataFrame:
    """Occupancy per UTC day and zone, each station counting once with its last observation of the day.

    A day without an installed station in a zone has no row.
    """
    per_zone = last_of_day(obs).groupBy("day", C.ZONE).agg(
        F.count(F.lit(1)).alias("nb_stations"),
        F.sum(C.CAPACITY).alias("capacite_totale"),
        F.sum(C.BIKES).alias("total_velos_disponibles"),
    )
    return per_zone.withColumn("taux_occupation", occupancy_rate(F.col("total_velos_disponibles"), F.col("capacite_totale")))


def daily_changes(obs: DataFrame) -> DataFrame:
    """The network's headline figures per UTC day, with their change in percent since the day before.

    Each station counts once a day (``last_of_day``). ``new_stations`` were on no
    earlier day. A change is NULL without a row for the previous calendar day.
    """
    first = F.min("day").over(Window.partitionBy(C.STATIONCODE))
    zone_days = last_of_day(obs).withColumn("is_new", F.col("day") == first).groupBy("day", C.ZONE).agg(
        F.sum(C.BIKES).alias("bikes"), F.count(F.lit(1)).alias("n"), F.count_if("is_new").alias("n_new"), F.avg(C.BIKES).alias("mean")
    )
    days = zone_days.groupBy("day").agg(
        F.sum("bikes").alias("total_velos"), F.sum("n").alias("nb_stations"), F.sum("n_new").alias("new_stations"),
        F.count(F.lit(1)).alias("nb_zones"), F.avg("mean").alias("moy_velos"),
    )
    before = Window.orderBy("day")  # one row a day

    def change(name: str) -> Column:
        earlier = F.when(F.lag("day").over(before) == F.date_sub("day", 1), F.lag(name).over(before))
        return percent(F.col(name) - earlier, earlier).alias(f"{name}_change")

    return days.select(
        "day", "total_velos", change("total_velos"), "nb_stations", "new_stations", "nb_zones", "moy_velos", change("moy_velos")
    )


def zone_day_summaries(obs: DataFrame) -> DataFrame:
    """Per UTC day and zone of installed observations: their number and a sketch of the distinct names.

    Sketches of any days combine into one for all of them (``stations_between``),
    in which a name seen on several days counts once. Each is at most a few
    kilobytes, whatever the number of names.
    """
    dated = installed_only(obs).withColumn("day", utc_date(F.col(C.EVENT_TIME)))
    per_day = dated.groupBy("day", C.ZONE).agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(C.NAME, F.lit(12)).alias("names"))
    return per_day.filter(F.col("day").isNotNull())


def stations_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per zone, from its daily summaries: observations and about how many names from ``start`` to ``end``, both included."""
    within = summaries.filter(F.col("day").between(F.lit(start), F.lit(end)))
    return within.groupBy(C.ZONE).agg(F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("names")).alias("nb_stations_approx"))
