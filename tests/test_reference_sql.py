"""Each named job against its reference SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from dockwatch.plans import reference_sql as R
from dockwatch.plans import exports, loading, reports

CASES = [
    ("station_directory", reports.station_directory, R.STATION_DIRECTORY_SQL),
    ("station_hourly_state", reports.station_hourly_state, R.STATION_HOURLY_STATE_SQL),
    ("rebalancing_plan", reports.rebalancing_plan, R.REBALANCING_PLAN_SQL),
    ("load_snapshots", loading.load_snapshots, R.LOAD_SNAPSHOTS_SQL),
    ("batch_results", exports.batch_results, R.BATCH_RESULTS_SQL),
    ("live_export_comparison", reports.live_export_comparison, R.LIVE_EXPORT_COMPARISON_SQL),
    ("nearest_alternatives", reports.nearest_alternatives, R.NEAREST_ALTERNATIVES_SQL),
    ("station_forecast", reports.station_forecast, R.STATION_FORECAST_SQL),
    ("station_capacity_view", reports.station_capacity_view, R.STATION_CAPACITY_VIEW_SQL),
    ("zone_capacity_view", reports.zone_capacity_view, R.ZONE_CAPACITY_VIEW_SQL),
    ("station_service_level", reports.station_service_level, R.STATION_SERVICE_LEVEL_SQL),
    ("station_unmet_demand", reports.station_unmet_demand, R.STATION_UNMET_DEMAND_SQL),
    ("area_shortages", reports.area_shortages, R.AREA_SHORTAGES_SQL),
    ("daily_network_changes", reports.daily_network_changes, R.DAILY_NETWORK_CHANGES_SQL),
    ("dashboard_data", exports.dashboard_data, R.DASHBOARD_DATA_SQL),
    ("record_count", reports.record_count, R.RECORD_COUNT_SQL),
    ("enrich_snapshots", reports.enrich_snapshots, R.ENRICH_SNAPSHOTS_SQL),
    ("zone_report", reports.zone_report, R.ZONE_REPORT_SQL),
    ("zone_overview", reports.zone_overview, R.ZONE_OVERVIEW_SQL),
    ("daily_zone_report", reports.daily_zone_report, R.DAILY_ZONE_REPORT_SQL),
    ("zone_monitor_stats", reports.zone_monitor_stats, R.ZONE_MONITOR_STATS_SQL),
    ("network_kpis", reports.network_kpis, R.NETWORK_KPIS_SQL),
    ("network_efficiency", reports.network_efficiency, R.NETWORK_EFFICIENCY_SQL),
    ("occupancy_bands", reports.occupancy_bands, R.OCCUPANCY_BANDS_SQL),
    ("underperforming_zones", reports.underperforming_zones, R.UNDERPERFORMING_ZONES_SQL),
    ("overperforming_zones", reports.overperforming_zones, R.OVERPERFORMING_ZONES_SQL),
    ("leading_zones", reports.leading_zones, R.LEADING_ZONES_SQL),
    ("zone_ranking", reports.zone_ranking, R.ZONE_RANKING_SQL),
    ("distinct_zones", reports.distinct_zones, R.DISTINCT_ZONES_SQL),
    ("occupancy_share", reports.occupancy_share, R.OCCUPANCY_SHARE_SQL),
    ("zone_bike_share", reports.zone_bike_share, R.ZONE_BIKE_SHARE_SQL),
    ("station_share", reports.station_share, R.STATION_SHARE_SQL),
    ("capacity_share", reports.capacity_share, R.CAPACITY_SHARE_SQL),
    ("station_stats", reports.station_stats, R.STATION_STATS_SQL),
    ("top_stations", reports.top_stations, R.TOP_STATIONS_SQL),
    ("station_rates", reports.station_rates, R.STATION_RATES_SQL),
    ("station_zone_rates", reports.station_zone_rates, R.STATION_ZONE_RATES_SQL),
    ("top_availability", reports.top_availability, R.TOP_AVAILABILITY_SQL),
    ("over_capacity_stations", reports.over_capacity_stations, R.OVER_CAPACITY_STATIONS_SQL),
    ("watch_list", reports.watch_list, R.WATCH_LIST_SQL),
    ("ebike_ratio_leaders", reports.ebike_ratio_leaders, R.EBIKE_RATIO_LEADERS_SQL),
    ("top_station_bike_totals", reports.top_station_bike_totals, R.TOP_STATION_BIKE_TOTALS_SQL),
    ("station_bike_range", reports.station_bike_range, R.STATION_BIKE_RANGE_SQL),
    ("namesake_stations", reports.namesake_stations, R.NAMESAKE_STATIONS_SQL),
    ("rate_histogram", reports.rate_histogram, R.RATE_HISTOGRAM_SQL),
    ("station_bikes_histogram", reports.station_bikes_histogram, R.STATION_BIKES_HISTOGRAM_SQL),
    ("station_bike_summary", reports.station_bike_summary, R.STATION_BIKE_SUMMARY_SQL),
    ("zone_bike_boxplot", reports.zone_bike_boxplot, R.ZONE_BIKE_BOXPLOT_SQL),
    ("empty_stations", reports.empty_stations, R.EMPTY_STATIONS_SQL),
    ("full_stations", reports.full_stations, R.FULL_STATIONS_SQL),
    ("ebike_stations", reports.ebike_stations, R.EBIKE_STATIONS_SQL),
    ("out_of_service_stations", reports.out_of_service_stations, R.OUT_OF_SERVICE_STATIONS_SQL),
    ("top_observations", reports.top_observations, R.TOP_OBSERVATIONS_SQL),
    ("snapshot_quality_report", reports.snapshot_quality_report, R.SNAPSHOT_QUALITY_REPORT_SQL),
    ("late_snapshots", reports.late_snapshots, R.LATE_SNAPSHOTS_SQL),
    ("file_top_observations", reports.file_top_observations, R.FILE_TOP_OBSERVATIONS_SQL),
    ("file_zone_stats", reports.file_zone_stats, R.FILE_ZONE_STATS_SQL),
    ("feed_file_lag", reports.feed_file_lag, R.FEED_FILE_LAG_SQL),
    ("hourly_series", reports.hourly_series, R.HOURLY_SERIES_SQL),
    ("zone_hourly_series", reports.zone_hourly_series, R.ZONE_HOURLY_SERIES_SQL),
    ("hourly_series_between", reports.hourly_series_between, R.HOURLY_SERIES_BETWEEN_SQL),
    ("date_bounds", reports.date_bounds, R.DATE_BOUNDS_SQL),
    ("hour_of_day_profile", reports.hour_of_day_profile, R.HOUR_OF_DAY_PROFILE_SQL),
    ("hourly_heatmap", reports.hourly_heatmap, R.HOURLY_HEATMAP_SQL),
    ("station_hour_profile", reports.station_hour_profile, R.STATION_HOUR_PROFILE_SQL),
    ("station_latest_status", reports.station_latest_status, R.STATION_LATEST_STATUS_SQL),
    ("station_availability_changes", reports.station_availability_changes, R.STATION_AVAILABILITY_CHANGES_SQL),
    ("station_daily_turnover", reports.station_daily_turnover, R.STATION_DAILY_TURNOVER_SQL),
    ("station_outage_periods", reports.station_outage_periods, R.STATION_OUTAGE_PERIODS_SQL),
    ("stale_capacity_stations", reports.stale_capacity_stations, R.STALE_CAPACITY_STATIONS_SQL),
    ("rebalancing_priority", reports.rebalancing_priority, R.REBALANCING_PRIORITY_SQL),
    ("export_file_health", reports.export_file_health, R.EXPORT_FILE_HEALTH_SQL),
]

# Jobs whose row order is part of the result (ties are broken on keys).
ORDERED = {
    "zone_report", "top_stations", "top_availability", "watch_list", "top_observations", "hourly_series",
    "rate_histogram", "rebalancing_priority",
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(spark_rows(job(spark, sf001)), duck_rows(con, sql), ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name, job, sql):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    assert_same(spark_rows(job(spark, odd)), duck_rows(odd_con, sql), ordered=name in ORDERED)


def test_approx_zone_station_count_within_tolerance(spark, sf001, con):
    names, rows = spark_rows(reports.approx_zone_station_count(spark, sf001))
    _, exact = duck_rows(con, R.APPROX_ZONE_STATION_COUNT_SQL)
    exact_by_zone = {r[0]: r for r in exact}
    assert len(rows) == len(exact)
    for zone, n_rows, approx in rows:
        _, e_rows, e_count = exact_by_zone[zone]
        assert n_rows == e_rows
        assert abs(approx - e_count) <= max(2, 0.1 * e_count)


def test_approx_rate_quantiles_within_rank_error(spark, sf001, con):
    _, rows = spark_rows(reports.approx_rate_quantiles(spark, sf001))
    rates = con.execute(
        R.OBS + " SELECT nom_arrondissement_communes, rate FROM obs WHERE is_installed = 'OUI' AND rate IS NOT NULL"
    ).fetchall()
    by_zone: dict = {}
    for zone, rate in rates:
        by_zone.setdefault(zone, []).append(rate)
    assert {r[0] for r in rows} == set(by_zone)
    for zone, n_obs, *qs in rows:
        values = by_zone[zone]
        assert n_obs == len(values)
        e = 0.01 * n_obs + 1
        for p, v in zip((0.25, 0.5, 0.75), qs):
            assert v in values
            assert sum(x <= v for x in values) >= p * n_obs - e
            assert sum(x >= v for x in values) >= (1 - p) * n_obs - e
