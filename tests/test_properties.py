"""Properties of the reports that hold on any data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dockwatch.operators import distributions, snapshots, stations, zones
from dockwatch.plans import reports
from dockwatch.sources import tables


def test_shares_sum_to_one_hundred(spark, sf001):
    for job in (reports.occupancy_share, reports.zone_bike_share, reports.station_share, reports.capacity_share):
        shares = [r["share"] for r in job(spark, sf001).collect() if r["share"] is not None]
        assert math.isclose(sum(shares), 100.0, rel_tol=1e-9)


def test_histogram_counts_every_value(spark, sf001):
    rates = stations.station_rates(reports.snapshot_rows(spark, sf001))
    hist = distributions.rate_histogram(rates)
    total = hist.agg(F.sum("n")).first()[0]
    assert total == rates.filter(F.col("taux_moyen_dispo").isNotNull()).count()
    assert {r["bin"] for r in hist.collect()} <= set(range(20))


def test_top_k_is_a_prefix_of_the_full_ranking(spark, sf001):
    obs = reports.snapshot_rows(spark, sf001)
    full = stations.station_stats(obs).orderBy(
        F.col("moy_velos").desc_nulls_last(), F.col("name").asc_nulls_first(),
        F.col("nom_arrondissement_communes").asc_nulls_first(),
    ).select("name", "nom_arrondissement_communes", "moy_velos", "max_velos", "capacite_moyenne")
    assert [tuple(r) for r in stations.top_stations(obs).collect()] == [tuple(r) for r in full.limit(10).collect()]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = tables.station_snapshots(spark, sf001)
    spread = raw.repartition(13)
    for op in (zones.zone_report, stations.top_availability):
        a = [tuple(r) for r in op(snapshots.enrich(raw)).collect()]
        b = [tuple(r) for r in op(snapshots.enrich(spread)).collect()]
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            for x, y in zip(ra, rb):
                assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9))
