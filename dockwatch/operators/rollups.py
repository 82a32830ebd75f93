"""The batch job's three reports from one small table of totals.

A single pass over the observations leaves one row for each station label, zone
and run. Every report follows from those rows, whatever the number of
observations, for one run or for many at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions import columns as C
from dockwatch.functions.metrics import occupancy_rate
from dockwatch.operators.ordering import asc, desc, ranking, top
from dockwatch.operators.stations import STATION_KEYS, positive_rates


def report_totals(obs: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Sums and counts by run, name, zone and whether the observation was installed.

    ``n`` counts all observations; adding it up gives the job's input rows.
    """
    rate = occupancy_rate(C.BIKES, C.CAPACITY)
    measures = {"bikes": F.col(C.BIKES), "docks": F.col(C.CAPACITY), "rate": rate}
    sums = [f(value).alias(f"{name}_{part}") for name, value in measures.items() for part, f in (("sum", F.sum), ("n", F.count))]
    installed = F.col(C.INSTALLED).eqNullSafe("OUI").alias("installed")
    return obs.groupBy(*runs, *STATION_KEYS, installed).agg(F.count(F.lit(1)).alias("n"), F.max(C.BIKES).alias("max_velos"), *sums)


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n)


def _leading(df: DataFrame, runs: Sequence[str], by: str, ties: Sequence[str], k: int) -> DataFrame:
    if not runs:
        return top(df, [by], ties, k)
    place = F.row_number().over(Window.partitionBy(*runs).orderBy(*ranking([by], ties)))
    return df.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def top_stations(totals: DataFrame, runs: Sequence[str] = (), k: int = 10) -> DataFrame:
    """Report 1, as ``stations.top_stations``, for each run."""
    means = totals.where("installed").select(
        *runs, *STATION_KEYS, _mean(F.col("bikes_sum"), F.col("bikes_n")).alias("moy_velos"), "max_velos",
        _mean(F.col("docks_sum"), F.col("docks_n")).alias("capacite_moyenne"),
    )
    return _leading(means, runs, "moy_velos", STATION_KEYS, k)


def zone_report(totals: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Report 2, as ``zones.zone_report``, for each run. A name has one row in a zone, so counting rows counts names."""
    zones = totals.where("installed").groupBy(*runs, C.ZONE).agg(
        F.count(C.NAME).alias("nb_stations"), F.sum("docks_sum").alias("capacite_totale"),
        _mean(F.sum("bikes_sum"), F.sum("bikes_n")).alias("moy_velos_disponibles"), F.sum("bikes_sum").alias("total_velos_disponibles"),
    )
    return zones.orderBy(*runs, desc("total_velos_disponibles"), asc(C.ZONE))


def top_availability(totals: DataFrame, runs: Sequence[str] = (), k: int = 15) -> DataFrame:
    """Report 3, as ``stations.top_availability``, for each run."""
    rates = totals.where("installed").groupBy(*runs, C.NAME).agg(
        _mean(F.sum("rate_sum"), F.sum("rate_n")).alias("taux_moyen_dispo"), F.sum("n").alias("nb_mesures")
    )
    return _leading(positive_rates(rates), runs, "taux_moyen_dispo", [C.NAME], k)
