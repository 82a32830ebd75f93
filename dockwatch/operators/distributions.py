"""Distributions of station measures: histograms, summaries and box plots.

Exact statistics (median, quartiles) hold a group's values in memory, so
they apply to station aggregates (one value per station), never to raw
observations; observation-level quantiles use the mergeable sketches of
``dockwatch.operators.zones.approx_rate_quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions import columns as C


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null ``value``s over their [min, max].

    ``bin = least(floor((x - lo) / (hi - lo) * bins), bins - 1)``; a constant
    column falls in bin 0. Empty bins are omitted. The bounds are one scalar
    subquery, computed once and inlined as constants, so the binning stays a
    map-side projection followed by a grouped count.
    """
    values = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = values.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    span = hi - lo
    index = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / span * F.lit(bins)), F.lit(bins - 1))
    )
    counts = values.groupBy(index.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = span / F.lit(bins)
    return counts.select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width).alias("bin_end"),
        "n",
    ).orderBy("bin")


def rate_histogram(rates: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of the stations' mean availability rates."""
    return histogram(rates, "taux_moyen_dispo", bins)


def bikes_histogram(stations: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of the stations' mean bikes."""
    return histogram(stations, "moy_velos", bins)


def describe_stations(stations: DataFrame, value: str = "moy_velos") -> DataFrame:
    """Count, mean, exact median, sample standard deviation and maximum of a station measure."""
    x = F.col(value)
    return stations.agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.median(x).alias("median"),
        F.stddev_samp(x).alias("std_dev"),
        F.max(x).cast("double").alias("max"),
    )


def zone_box_stats(stations: DataFrame, value: str = "moy_velos") -> DataFrame:
    """Box-plot data per zone: quartiles, whiskers and outlier count of a station measure.

    Quartiles interpolate linearly at ``p * (n - 1)``; whiskers are the most
    extreme values within 1.5 x IQR of the quartiles; values beyond count as
    outliers. The quartiles (one row per zone) join back on the zone with
    NULL-safe equality.
    """
    x = F.col(value)
    quartiles = stations.groupBy(C.ZONE).agg(
        F.count(x).alias("n"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("q"),
    ).select(
        F.col(C.ZONE).alias("_zone"),
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "*",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high"),
    )
    joined = stations.select(C.ZONE, x.alias("_x")).join(fences, F.col(C.ZONE).eqNullSafe(F.col("_zone")))
    inside_low = F.col("_x") >= F.col("_low")
    inside_high = F.col("_x") <= F.col("_high")
    return joined.groupBy("_zone", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside_low, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside_high, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside_low | ~inside_high).alias("n_outliers"),
    ).select(
        F.col("_zone").alias(C.ZONE), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )
