"""Named jobs over a table folder.

Each function takes a session and the folder holding the tables
(``station_snapshots``, ``live_snapshots``, ``feed_files``) and returns the
job's result as a lazy DataFrame. They wire the sources to the operators with
the dashboard's and reports' default parameters; the operators themselves
take DataFrames and can be reused on any source, batch or stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockwatch.functions import columns as C
from dockwatch.operators import distributions, history, monitoring, planning, seasonal, service, snapshots, stations, temporal, zones
from dockwatch.sources import tables


def snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The historical export, enriched (arrival time is the export file's landing time)."""
    return snapshots.enrich(tables.station_snapshots(spark, base_dir))


def live_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live feed rows, enriched, with the landing-folder file name first."""
    return snapshots.enrich(tables.live_snapshots(spark, base_dir), keep=[C.FILE_NAME])


# --- snapshot table -------------------------------------------------------


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the export, before any filter."""
    return snapshots.record_count(tables.station_snapshots(spark, base_dir))


def enrich_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row with typed counts and the nine derived columns."""
    return snapshot_rows(spark, base_dir)


def snapshot_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed column: missing values and values that cannot be read."""
    return snapshots.quality_report(tables.station_snapshots(spark, base_dir))


def late_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that reached the export more than three hours after their event time."""
    return snapshots.late_snapshots(tables.station_snapshots(spark, base_dir))


# --- stations -------------------------------------------------------------


def station_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's station table: per (name, zone), bikes, capacity and e-bike ratio."""
    return stations.station_stats(snapshot_rows(spark, base_dir))


def top_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 1: the ten (name, zone) pairs with the most bikes on average."""
    return stations.top_stations(snapshot_rows(spark, base_dir))


def station_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station name: mean availability rate and number of observations."""
    return stations.station_rates(snapshot_rows(spark, base_dir))


def station_zone_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability rates per (name, zone), keeping namesakes apart."""
    return stations.station_zone_rates(snapshot_rows(spark, base_dir))


def top_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 3: the fifteen names with the highest positive mean availability rate."""
    return stations.top_availability(snapshot_rows(spark, base_dir))


def over_capacity_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names whose mean availability rate is above 100 percent."""
    return stations.over_capacity(stations.station_rates(snapshot_rows(spark, base_dir)))


def watch_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last five of the top-20 station ranking by mean bikes."""
    return stations.watch_list(stations.station_stats(snapshot_rows(spark, base_dir)))


def ebike_ratio_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-bike ratio of the ten stations with most bikes, within the default range."""
    return stations.ebike_ratio_leaders(stations.station_stats(snapshot_rows(spark, base_dir)))


def top_station_bike_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bikes of the top-ten stations summed per name, smallest first."""
    return stations.top_station_bike_totals(snapshot_rows(spark, base_dir))


def station_bike_range(spark: SparkSession, base_dir: str, lo: float = 0, hi: float = 100, zone: str | None = None) -> DataFrame:
    """Stations whose mean bikes lies in an inclusive range, optionally in one zone."""
    return stations.station_bike_range(stations.station_stats(snapshot_rows(spark, base_dir)), lo, hi, zone)


def namesake_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names carried by more than one station code."""
    return stations.namesake_stations(tables.station_snapshots(spark, base_dir))


# --- zones ----------------------------------------------------------------


def zone_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report 2: per zone, stations, capacity and bikes, most bikes first."""
    return zones.zone_report(snapshot_rows(spark, base_dir))


def _zone_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone table with occupancy and score, from the export."""
    return zones.zone_overview(zones.zone_stats(snapshot_rows(spark, base_dir)))


def zone_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone table with occupancy rate and performance score."""
    return _zone_overview(spark, base_dir)


def daily_zone_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone report per UTC day of the event time."""
    return zones.daily_zone_report(snapshot_rows(spark, base_dir))


def zone_monitor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring statistics per zone, highest mean occupancy first."""
    return zones.live_zone_stats(snapshot_rows(spark, base_dir))


def network_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: total bikes, stations, zones and mean zone bikes."""
    return zones.network_kpis(zones.zone_stats(snapshot_rows(spark, base_dir)))


def network_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """All bikes over all capacity, in percent."""
    return zones.network_efficiency(zones.zone_stats(snapshot_rows(spark, base_dir)))


def occupancy_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones below 30, above 50 and above 70 percent occupancy."""
    return zones.occupancy_bands(_zone_overview(spark, base_dir))


def underperforming_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones with occupancy below 30 percent."""
    return zones.underperforming_zones(_zone_overview(spark, base_dir))


def overperforming_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones with occupancy above 70 percent."""
    return zones.overperforming_zones(_zone_overview(spark, base_dir))


def leading_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten zones with the most bikes, with occupancy."""
    return zones.leading_zones(_zone_overview(spark, base_dir).drop("score_performance"))


def zone_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten zones with the highest performance score."""
    return zones.zone_ranking(_zone_overview(spark, base_dir))


def distinct_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones offered by the zone selector."""
    return zones.distinct_zones(tables.station_snapshots(spark, base_dir))


def occupancy_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of summed occupancy among the eight leading zones."""
    return zones.occupancy_share(_zone_overview(spark, base_dir))


def zone_bike_share(spark: SparkSession, base_dir: str, min_stations: int = 0, min_bikes: int = 0) -> DataFrame:
    """Shares of bikes among the eight leading zones passing the minimum filters."""
    return zones.zone_bike_share(zones.zone_stats(snapshot_rows(spark, base_dir)), 8, min_stations, min_bikes)


def station_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of stations among the ten leading zones."""
    return zones.station_share(zones.zone_stats(snapshot_rows(spark, base_dir)))


def capacity_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of capacity among the ten leading zones."""
    return zones.capacity_share(zones.zone_stats(snapshot_rows(spark, base_dir)))


def approx_zone_station_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, a sketch estimate of distinct station names."""
    return zones.approx_zone_station_count(snapshot_rows(spark, base_dir))


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, approximate quartiles of the observation-level occupancy rate."""
    return zones.approx_rate_quantiles(snapshot_rows(spark, base_dir))


# --- distributions --------------------------------------------------------


def _stations_in_default_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station table rows with mean bikes between 0 and 100."""
    return stations.station_bike_range(stations.station_stats(snapshot_rows(spark, base_dir)))


def rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the names' mean availability rates, twenty bins."""
    return distributions.rate_histogram(stations.station_rates(snapshot_rows(spark, base_dir)))


def station_bikes_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the stations' mean bikes in the default range, twenty bins."""
    return distributions.bikes_histogram(_stations_in_default_range(spark, base_dir))


def station_bike_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, median, standard deviation and maximum of stations' mean bikes."""
    return distributions.describe_stations(_stations_in_default_range(spark, base_dir))


def zone_bike_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: quartiles, whiskers and outliers of stations' mean bikes."""
    return distributions.zone_box_stats(_stations_in_default_range(spark, base_dir))


# --- monitoring on the export ---------------------------------------------


def empty_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installed observations with no bike, newest arrival first."""
    return monitoring.empty_stations(snapshot_rows(spark, base_dir))


def full_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installed observations with no free dock, newest arrival first."""
    return monitoring.full_stations(snapshot_rows(spark, base_dir))


def ebike_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installed observations with electric bikes, most first."""
    return monitoring.ebike_stations(snapshot_rows(spark, base_dir))


def out_of_service_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations not installed, not renting or not returning."""
    return monitoring.out_of_service_stations(snapshot_rows(spark, base_dir))


def top_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty installed observations with the most bikes."""
    return monitoring.top_observations(snapshot_rows(spark, base_dir))


# --- live feed, as stored -------------------------------------------------


def file_top_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed live file, its ten rows with the most bikes."""
    return monitoring.file_top_observations(live_rows(spark, base_dir))


def file_zone_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed live file and zone: rows, mean bikes and mean occupancy."""
    return monitoring.file_zone_stats(live_rows(spark, base_dir))


def feed_file_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed live file: rows, newest event time and landing lag."""
    return monitoring.feed_file_lag(tables.feed_files(spark, base_dir), tables.live_snapshots(spark, base_dir))


# --- time -----------------------------------------------------------------


def hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network totals per UTC hour from each station's latest observation."""
    return temporal.hourly_series(snapshot_rows(spark, base_dir))


def zone_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly network series split by zone."""
    return temporal.hourly_series(snapshot_rows(spark, base_dir), by_zone=True)


# Default range of the time page's date filter in the shipped example.
EXAMPLE_START = dt.date(2025, 3, 24)
EXAMPLE_END = dt.date(2025, 3, 30)


def hourly_series_between(
    spark: SparkSession, base_dir: str, start: dt.date | None = EXAMPLE_START, end: dt.date | None = EXAMPLE_END
) -> DataFrame:
    """The hourly series restricted to a date range (both ends inclusive)."""
    rows = temporal.reported_between(snapshot_rows(spark, base_dir), start, end)
    return temporal.filter_dates(temporal.hourly_series(rows), start, end)


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date of the hourly series."""
    return temporal.date_bounds(hourly_series(spark, base_dir))


def hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of day: mean network bikes and mean full stations."""
    return temporal.hour_of_day_profile(hourly_series(spark, base_dir))


def hourly_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bikes by hour of day and rounded number of full stations."""
    return temporal.hourly_heatmap(hour_of_day_profile(spark, base_dir))


def station_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and local hour: observations, mean bikes and percent empty."""
    return temporal.station_hour_profile(snapshot_rows(spark, base_dir))


# --- station history ------------------------------------------------------


def station_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's most recent observation by event time."""
    rows = snapshots.enrich(tables.station_snapshots(spark, base_dir), keep=[C.LANDED_AT])
    return history.latest_status(rows)


def station_availability_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the change in bikes between consecutive observations."""
    return history.availability_changes(snapshot_rows(spark, base_dir))


def station_daily_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day: changes, bikes taken out and bikes returned."""
    return history.daily_turnover(history.availability_changes(snapshot_rows(spark, base_dir)))


def station_outage_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods during which a station stayed empty or stayed full."""
    return history.outage_periods(snapshot_rows(spark, base_dir))


def station_silence_periods(spark: SparkSession, base_dir: str, threshold_seconds: int = 10_800) -> DataFrame:
    """Per station, the periods without any observation that are longer than a threshold."""
    return history.silence_periods(snapshot_rows(spark, base_dir), threshold_seconds)


def zone_daily_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and zone, occupancy from each station's last observation of the day."""
    return zones.daily_occupancy(snapshot_rows(spark, base_dir))


# --- further operational checks -------------------------------------------------


def stale_capacity_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose stated capacity looks stale."""
    return stations.stale_capacity_stations(snapshot_rows(spark, base_dir))


def rebalancing_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty stations most often empty or full."""
    return stations.rebalancing_priority(snapshot_rows(spark, base_dir))


def export_file_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: rows, late rows, rows without event time, deliveries."""
    return snapshots.export_file_health(tables.station_snapshots(spark, base_dir))


def station_capacity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station its mean and peak bikes beside its mean capacity, for the station page's table."""
    return stations.station_capacity_view(station_stats(spark, base_dir))


def zone_capacity_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone its stations, capacity, bikes and occupancy, for the zone page's scatter plots."""
    return zones.zone_capacity_view(zone_overview(spark, base_dir))


# --- planning -------------------------------------------------------------


def station_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station its usual name, zone, municipality code, capacity and position."""
    return planning.station_directory(snapshot_rows(spark, base_dir))


def station_hourly_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's last known counts at every hour."""
    return planning.hourly_state(snapshot_rows(spark, base_dir))


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which bikes to move now, from which station to which in the same zone."""
    return planning.rebalancing_plan(station_latest_status(spark, base_dir), station_directory(spark, base_dir))


def nearest_alternatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each station that is now empty or full, the nearest one where a bike can be taken or returned."""
    return planning.nearest_alternatives(station_latest_status(spark, base_dir), station_directory(spark, base_dir))


def live_export_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live observation beside the same station's latest export observation up to that time."""
    return history.beside_latest(live_rows(spark, base_dir), snapshot_rows(spark, base_dir))


#: The last week of the export is forecast from the weeks before it.
FORECAST_FROM = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)


def station_forecast(spark: SparkSession, base_dir: str, cut: dt.datetime = FORECAST_FROM) -> DataFrame:
    """The bikes forecast for each observation from the cut on, beside those observed."""
    return seasonal.forecast(snapshot_rows(spark, base_dir), cut)


# --- service in time ------------------------------------------------------


def station_service_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, the share of time in which riders found both a bike and a free dock."""
    return service.service_level(snapshot_rows(spark, base_dir))


def station_unmet_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and hour of day, an estimate of the rides lost because no bike was there."""
    return service.unmet_demand(snapshot_rows(spark, base_dir))


def area_shortages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which riders found no bike within walking distance of a station."""
    return service.area_shortages(station_hourly_state(spark, base_dir), station_directory(spark, base_dir))


def daily_network_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The home page's headline figures per day, with their change since the day before."""
    return zones.daily_changes(snapshot_rows(spark, base_dir))
