"""Reference SQL of the named jobs, for DuckDB.

Each constant states what one job of ``dockwatch.plans.reports`` returns, as
plain SQL over the stored tables (``station_snapshots``, ``live_snapshots``,
``feed_files``) registered as views. The tests run both and compare. The
SQL reads the text values the same way the jobs do: counts as digits with
an optional dropped decimal part, event times as ISO 8601 with ``Z`` or an
offset, flags as exactly ``OUI``.
"""

from __future__ import annotations

# DuckDB expressions that read one text value of the feed.
_COUNT = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)"
_EVENT_TIME = (
    r"CASE WHEN regexp_full_match(duedate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    r"(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN try_strptime(replace(duedate, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END"
)
_NUMBER = (
    r"TRY_CAST(NULLIF(regexp_extract({t}, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '')"
    r" AS DOUBLE)"
)
_LON_TEXT = "CASE WHEN strpos(coordonnees_geo, ',') > 0 THEN substr(coordonnees_geo, strpos(coordonnees_geo, ',') + 1) END"


def _typed(table: str, extra: str) -> str:
    counts = ",\n    ".join(
        f"{_COUNT.format(c=c)} AS {c}" for c in ("capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike")
    )
    return f"""
  SELECT stationcode, name, is_installed,
    {counts},
    is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune,
    landed_at AS "timestamp",
    {_EVENT_TIME.format()} AS duedate_parsed,
    {_NUMBER.format(t="split_part(coordonnees_geo, ',', 1)")} AS latitude,
    {_NUMBER.format(t=_LON_TEXT)} AS longitude,
    {extra}
  FROM {table}"""


def _live_typed() -> str:
    return f"""
  SELECT stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable, mechanical, ebike,
    is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune,
    landed_at AS "timestamp",
    {_EVENT_TIME.format()} AS duedate_parsed,
    {_NUMBER.format(t="split_part(coordonnees_geo, ',', 1)")} AS latitude,
    {_NUMBER.format(t=_LON_TEXT)} AS longitude,
    file_name, landed_at
  FROM live_snapshots"""


# Typed snapshot rows with the occupancy rate, as a CTE named obs.
OBS = f"""WITH obs0 AS ({_typed("station_snapshots", "source_file, landed_at")}
), obs AS (
  SELECT *, numbikesavailable::DOUBLE / NULLIF(capacity, 0) * 100 AS rate FROM obs0
)"""

ZONE_AGGREGATES = """count(DISTINCT name) AS nb_stations,
    CAST(sum(capacity) AS BIGINT) AS capacite_totale,
    avg(numbikesavailable) AS moy_velos_disponibles,
    CAST(sum(numbikesavailable) AS BIGINT) AS total_velos_disponibles"""

ZONES = f"""{OBS}, zones AS (
  SELECT nom_arrondissement_communes, {ZONE_AGGREGATES}
  FROM obs WHERE is_installed = 'OUI' GROUP BY nom_arrondissement_communes
), overview AS (
  SELECT *, total_velos_disponibles::DOUBLE / NULLIF(capacite_totale, 0) * 100 AS taux_occupation,
    0.4 * (total_velos_disponibles::DOUBLE / NULLIF(capacite_totale, 0) * 100)
      + 0.6 * (total_velos_disponibles::DOUBLE / NULLIF(nb_stations, 0)) AS score_performance
  FROM zones
)"""

STATIONS = f"""{OBS}, stations AS (
  SELECT name, nom_arrondissement_communes,
    avg(numbikesavailable) AS moy_velos, max(numbikesavailable) AS max_velos, avg(capacity) AS capacite_moyenne,
    avg(mechanical) AS mechanical, avg(ebike) AS ebike,
    avg(ebike) / (avg(mechanical) + 1) AS ratio_ebike
  FROM obs WHERE is_installed = 'OUI' GROUP BY name, nom_arrondissement_communes
), in_range AS (
  SELECT * FROM stations WHERE moy_velos BETWEEN 0 AND 100
), rates AS (
  SELECT name, avg(rate) AS taux_moyen_dispo, count(*) AS nb_mesures
  FROM obs WHERE is_installed = 'OUI' GROUP BY name
)"""

RECORD_COUNT_SQL = "SELECT count(*) AS n_rows FROM station_snapshots"

ENRICH_SNAPSHOTS_SQL = f"""{OBS}
SELECT stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable, mechanical, ebike,
  is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune,
  "timestamp", rate AS taux_occupation, numdocksavailable::DOUBLE / NULLIF(capacity, 0) * 100 AS taux_disponibilite,
  latitude, longitude, coalesce(is_installed = 'OUI', false) AS is_installed_bool,
  coalesce(is_renting = 'OUI', false) AS is_renting_bool, coalesce(is_returning = 'OUI', false) AS is_returning_bool,
  duedate_parsed
FROM obs"""

ZONE_REPORT_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, nb_stations, capacite_totale, moy_velos_disponibles, total_velos_disponibles
FROM zones ORDER BY total_velos_disponibles DESC NULLS LAST, nom_arrondissement_communes ASC NULLS FIRST"""

ZONE_OVERVIEW_SQL = f"""{ZONES}
SELECT * FROM overview"""

DAILY_ZONE_REPORT_SQL = f"""{OBS}
SELECT CAST(duedate_parsed AT TIME ZONE 'UTC' AS DATE) AS day, nom_arrondissement_communes, {ZONE_AGGREGATES}
FROM obs WHERE is_installed = 'OUI' AND duedate_parsed IS NOT NULL
GROUP BY 1, 2"""

ZONE_MONITOR_STATS_SQL = f"""{OBS}
SELECT nom_arrondissement_communes, count(*) AS nb_stations, avg(numbikesavailable) AS avg_bikes,
  avg(numdocksavailable) AS avg_docks, avg(rate) AS avg_occupation_rate,
  CAST(sum(mechanical) AS BIGINT) AS total_mechanical, CAST(sum(ebike) AS BIGINT) AS total_ebike
FROM obs WHERE is_installed = 'OUI' GROUP BY 1
ORDER BY avg_occupation_rate DESC NULLS LAST, nom_arrondissement_communes NULLS FIRST"""

NETWORK_KPIS_SQL = f"""{ZONES}
SELECT CAST(sum(total_velos_disponibles) AS BIGINT) AS total_bikes, CAST(sum(nb_stations) AS BIGINT) AS total_stations,
  count(*) AS nb_zones, avg(moy_velos_disponibles) AS mean_zone_bikes
FROM zones"""

NETWORK_EFFICIENCY_SQL = f"""{ZONES}
SELECT sum(total_velos_disponibles)::DOUBLE / NULLIF(sum(capacite_totale), 0) * 100 AS efficiency FROM zones"""

OCCUPANCY_BANDS_SQL = f"""{ZONES}
SELECT count(*) FILTER (WHERE taux_occupation < 30) AS zones_below_30,
  count(*) FILTER (WHERE taux_occupation > 50) AS zones_above_50,
  count(*) FILTER (WHERE taux_occupation > 70) AS zones_above_70
FROM overview"""

UNDERPERFORMING_ZONES_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, taux_occupation, nb_stations FROM overview WHERE taux_occupation < 30"""

OVERPERFORMING_ZONES_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, taux_occupation, nb_stations FROM overview WHERE taux_occupation > 70"""

LEADING_ZONES_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, nb_stations, capacite_totale, moy_velos_disponibles, total_velos_disponibles,
  taux_occupation
FROM overview ORDER BY total_velos_disponibles DESC NULLS LAST, nom_arrondissement_communes ASC NULLS FIRST LIMIT 10"""

ZONE_RANKING_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, taux_occupation, total_velos_disponibles, nb_stations, score_performance
FROM overview ORDER BY score_performance DESC NULLS LAST, nom_arrondissement_communes ASC NULLS FIRST LIMIT 10"""

DISTINCT_ZONES_SQL = """SELECT DISTINCT nom_arrondissement_communes FROM station_snapshots WHERE is_installed = 'OUI'"""


def _share(measure: str, n: int, source: str, where: str = "TRUE") -> str:
    return f"""{ZONES}, lead_zones AS (
  SELECT * FROM {source} WHERE {where}
  ORDER BY total_velos_disponibles DESC NULLS LAST, nom_arrondissement_communes ASC NULLS FIRST LIMIT {n}
)
SELECT nom_arrondissement_communes, {measure},
  {measure}::DOUBLE / NULLIF((SELECT sum({measure}) FROM lead_zones), 0) * 100 AS share
FROM lead_zones"""


OCCUPANCY_SHARE_SQL = _share("taux_occupation", 8, "overview")
ZONE_BIKE_SHARE_SQL = _share("total_velos_disponibles", 8, "zones", "nb_stations >= 0 AND total_velos_disponibles >= 0")
STATION_SHARE_SQL = _share("nb_stations", 10, "zones")
CAPACITY_SHARE_SQL = _share("capacite_totale", 10, "zones")

STATION_STATS_SQL = f"""{STATIONS}
SELECT * FROM stations"""

TOP_STATIONS_SQL = f"""{STATIONS}
SELECT name, nom_arrondissement_communes, moy_velos, max_velos, capacite_moyenne FROM stations
ORDER BY moy_velos DESC NULLS LAST, name ASC NULLS FIRST, nom_arrondissement_communes ASC NULLS FIRST LIMIT 10"""

STATION_RATES_SQL = f"""{STATIONS}
SELECT * FROM rates"""

STATION_ZONE_RATES_SQL = f"""{OBS}
SELECT name, nom_arrondissement_communes, avg(rate) AS taux_moyen_dispo, count(*) AS nb_mesures
FROM obs WHERE is_installed = 'OUI' GROUP BY 1, 2"""

TOP_AVAILABILITY_SQL = f"""{STATIONS}
SELECT * FROM rates WHERE taux_moyen_dispo > 0
ORDER BY taux_moyen_dispo DESC NULLS LAST, name ASC NULLS FIRST LIMIT 15"""

OVER_CAPACITY_STATIONS_SQL = f"""{STATIONS}
SELECT * FROM rates WHERE taux_moyen_dispo > 100"""

WATCH_LIST_SQL = f"""{STATIONS}, ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY moy_velos DESC NULLS LAST, name ASC NULLS FIRST,
    nom_arrondissement_communes ASC NULLS FIRST) AS INTEGER) AS position, name, nom_arrondissement_communes,
    moy_velos, capacite_moyenne
  FROM stations
), head AS (SELECT * FROM ranked WHERE position <= 20)
SELECT * FROM head WHERE position > (SELECT count(*) FROM head) - 5 ORDER BY position"""

EBIKE_RATIO_LEADERS_SQL = f"""{STATIONS}
SELECT name, nom_arrondissement_communes, moy_velos, mechanical, ebike, ratio_ebike FROM in_range
ORDER BY moy_velos DESC NULLS LAST, name ASC NULLS FIRST, nom_arrondissement_communes ASC NULLS FIRST LIMIT 10"""

TOP_STATION_BIKE_TOTALS_SQL = f"""{STATIONS}, top10 AS (
  SELECT * FROM stations
  ORDER BY moy_velos DESC NULLS LAST, name ASC NULLS FIRST, nom_arrondissement_communes ASC NULLS FIRST LIMIT 10
)
SELECT name, sum(moy_velos) AS moy_velos FROM top10 GROUP BY name ORDER BY moy_velos ASC NULLS FIRST, name"""

STATION_BIKE_RANGE_SQL = f"""{STATIONS}
SELECT * FROM in_range"""

NAMESAKE_STATIONS_SQL = """SELECT name, count(DISTINCT stationcode) AS n_codes, count(DISTINCT nom_arrondissement_communes) AS n_zones
FROM station_snapshots WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT stationcode) >= 2"""


def _histogram(values: str) -> str:
    return f""", v AS ({values}), b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((x - b.lo) / (b.hi - b.lo) * 20) AS INTEGER), 19) END AS bin
  FROM v, b
)
SELECT CAST(bin AS INTEGER) AS bin, any_value(b.lo) + bin * ((any_value(b.hi) - any_value(b.lo)) / 20) AS bin_start,
  any_value(b.lo) + (bin + 1) * ((any_value(b.hi) - any_value(b.lo)) / 20) AS bin_end, count(*) AS n
FROM binned, b GROUP BY bin ORDER BY bin"""


RATE_HISTOGRAM_SQL = STATIONS + _histogram("SELECT taux_moyen_dispo::DOUBLE AS x FROM rates WHERE taux_moyen_dispo IS NOT NULL")
STATION_BIKES_HISTOGRAM_SQL = STATIONS + _histogram("SELECT moy_velos::DOUBLE AS x FROM in_range")

STATION_BIKE_SUMMARY_SQL = f"""{STATIONS}
SELECT count(moy_velos) AS n, avg(moy_velos) AS mean, median(moy_velos) AS median, stddev_samp(moy_velos) AS std_dev,
  max(moy_velos) AS max
FROM in_range"""

ZONE_BIKE_BOXPLOT_SQL = f"""{STATIONS}, q AS (
  SELECT nom_arrondissement_communes, count(*) AS n, quantile_cont(moy_velos, 0.25) AS q1,
    quantile_cont(moy_velos, 0.5) AS median, quantile_cont(moy_velos, 0.75) AS q3
  FROM in_range GROUP BY 1
)
SELECT q.nom_arrondissement_communes, q.n, q.q1, q.median, q.q3,
  min(s.moy_velos) FILTER (WHERE s.moy_velos >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(s.moy_velos) FILTER (WHERE s.moy_velos <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE s.moy_velos < q.q1 - 1.5 * (q.q3 - q.q1) OR s.moy_velos > q.q3 + 1.5 * (q.q3 - q.q1))
    AS n_outliers
FROM q JOIN in_range s ON s.nom_arrondissement_communes IS NOT DISTINCT FROM q.nom_arrondissement_communes
GROUP BY q.nom_arrondissement_communes, q.n, q.q1, q.median, q.q3"""

EMPTY_STATIONS_SQL = f"""{OBS}
SELECT stationcode, name, numbikesavailable, nom_arrondissement_communes, "timestamp"
FROM obs WHERE is_installed = 'OUI' AND numbikesavailable = 0 ORDER BY "timestamp" DESC"""

FULL_STATIONS_SQL = f"""{OBS}
SELECT stationcode, name, numdocksavailable, nom_arrondissement_communes, "timestamp"
FROM obs WHERE is_installed = 'OUI' AND numdocksavailable = 0 ORDER BY "timestamp" DESC"""

EBIKE_STATIONS_SQL = f"""{OBS}
SELECT stationcode, name, ebike, mechanical, numbikesavailable, nom_arrondissement_communes, "timestamp"
FROM obs WHERE is_installed = 'OUI' AND ebike > 0 ORDER BY ebike DESC"""

OUT_OF_SERVICE_STATIONS_SQL = f"""{OBS}
SELECT stationcode, name, is_installed, is_renting, is_returning, nom_arrondissement_communes, "timestamp"
FROM obs WHERE NOT (coalesce(is_installed = 'OUI', false) AND coalesce(is_renting = 'OUI', false)
  AND coalesce(is_returning = 'OUI', false))
ORDER BY "timestamp" DESC"""

TOP_OBSERVATIONS_SQL = f"""{OBS}
SELECT stationcode, name, numbikesavailable, mechanical, ebike, nom_arrondissement_communes, rate AS taux_occupation,
  "timestamp"
FROM obs WHERE is_installed = 'OUI'
ORDER BY numbikesavailable DESC NULLS LAST, stationcode NULLS FIRST, duedate NULLS FIRST, name NULLS FIRST,
  mechanical NULLS FIRST, ebike NULLS FIRST, nom_arrondissement_communes NULLS FIRST, taux_occupation NULLS FIRST,
  "timestamp" NULLS FIRST
LIMIT 20"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH t AS (
  SELECT *, {_EVENT_TIME.format()} AS ev,
    {_NUMBER.format(t="split_part(coordonnees_geo, ',', 1)")} AS lat,
    {_NUMBER.format(t=_LON_TEXT)} AS lon
  FROM station_snapshots
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_COUNT.format(c=c)} IS NULL)"
        if c in ("capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike")
        else f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ('OUI', 'NON'))"
        if c in ("is_installed", "is_renting", "is_returning")
        else f"count(*) FILTER (WHERE {c} IS NOT NULL AND ev IS NULL)"
        if c == "duedate"
        else f"count(*) FILTER (WHERE {c} IS NOT NULL AND (lat IS NULL OR lon IS NULL))"
        if c == "coordonnees_geo"
        else "CAST(0 AS BIGINT)"
    )
    + " AS n_invalid FROM t"
    for c in (
        "stationcode", "name", "is_installed", "capacity", "numdocksavailable", "numbikesavailable", "mechanical",
        "ebike", "is_renting", "is_returning", "duedate", "coordonnees_geo", "nom_arrondissement_communes",
        "code_insee_commune",
    )
)

LATE_SNAPSHOTS_SQL = f"""{OBS}, d AS (
  SELECT stationcode, duedate_parsed, source_file, landed_at,
    CAST(floor((epoch_us(landed_at) - epoch_us(duedate_parsed)) / 1000000) AS BIGINT) AS delay_seconds
  FROM obs WHERE duedate_parsed IS NOT NULL
)
SELECT * FROM d WHERE delay_seconds > 10800"""

DEDUP_SNAPSHOTS_SQL = """SELECT stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable, mechanical,
  ebike, is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune,
  source_file, min(landed_at) AS landed_at
FROM station_snapshots GROUP BY ALL"""

APPROX_ZONE_STATION_COUNT_SQL = f"""{OBS}
SELECT nom_arrondissement_communes, count(*) AS n_rows, count(DISTINCT name) AS nb_stations_approx
FROM obs WHERE is_installed = 'OUI' GROUP BY 1"""

# Exact quartiles (the job's approximate quartiles must lie within the stated rank error of these).
APPROX_RATE_QUANTILES_SQL = f"""{OBS}
SELECT nom_arrondissement_communes, count(*) AS n_obs, quantile_disc(rate, 0.25) AS p25,
  quantile_disc(rate, 0.5) AS p50, quantile_disc(rate, 0.75) AS p75
FROM obs WHERE is_installed = 'OUI' AND rate IS NOT NULL GROUP BY 1"""

LIVE = f"""WITH live0 AS ({_live_typed()}
), live AS (
  SELECT *, numbikesavailable::DOUBLE / NULLIF(capacity, 0) * 100 AS taux_occupation,
    numdocksavailable::DOUBLE / NULLIF(capacity, 0) * 100 AS taux_disponibilite,
    coalesce(is_installed = 'OUI', false) AS is_installed_bool,
    coalesce(is_renting = 'OUI', false) AS is_renting_bool,
    coalesce(is_returning = 'OUI', false) AS is_returning_bool
  FROM live0
)"""

_ENRICHED = """stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable, mechanical, ebike,
  is_renting, is_returning, duedate, coordonnees_geo, nom_arrondissement_communes, code_insee_commune,
  "timestamp", taux_occupation, taux_disponibilite, latitude, longitude, is_installed_bool, is_renting_bool,
  is_returning_bool, duedate_parsed"""

FILE_TOP_OBSERVATIONS_SQL = f"""{LIVE}, ranked AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY numbikesavailable DESC NULLS LAST,
    stationcode NULLS FIRST, duedate NULLS FIRST, name NULLS FIRST, is_installed NULLS FIRST, capacity NULLS FIRST,
    numdocksavailable NULLS FIRST, mechanical NULLS FIRST, ebike NULLS FIRST, is_renting NULLS FIRST,
    is_returning NULLS FIRST, coordonnees_geo NULLS FIRST, nom_arrondissement_communes NULLS FIRST,
    code_insee_commune NULLS FIRST, "timestamp" NULLS FIRST, taux_occupation NULLS FIRST,
    taux_disponibilite NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, is_installed_bool NULLS FIRST,
    is_renting_bool NULLS FIRST, is_returning_bool NULLS FIRST, duedate_parsed NULLS FIRST) AS INTEGER) AS position,
    {_ENRICHED}
  FROM live
)
SELECT * FROM ranked WHERE position <= 10"""

FILE_ZONE_STATS_SQL = f"""{LIVE}
SELECT file_name, nom_arrondissement_communes, count(*) AS nb_stations, avg(numbikesavailable) AS avg_bikes,
  avg(taux_occupation) AS avg_occupation
FROM live GROUP BY 1, 2"""

FEED_FILE_LAG_SQL = f"""{LIVE}, per_file AS (
  SELECT file_name, count(*) AS n_rows, max(duedate_parsed) AS newest_event FROM live GROUP BY 1
)
SELECT f.file_name, f.landed_at, f.size_bytes, coalesce(p.n_rows, 0) AS n_rows, p.newest_event,
  CAST(floor((epoch_us(f.landed_at) - epoch_us(p.newest_event)) / 1000000) AS BIGINT) AS lag_seconds
FROM feed_files f LEFT JOIN per_file p USING (file_name)"""

# One kept observation per (station, UTC hour), as a CTE named kept.
KEPT = f"""{OBS}, kept AS (
  SELECT stationcode, date_trunc('hour', duedate_parsed AT TIME ZONE 'UTC') AS datetime,
    numbikesavailable, numdocksavailable, capacity, is_installed, is_renting, nom_arrondissement_communes, rate
  FROM obs WHERE duedate_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, date_trunc('hour', duedate_parsed AT TIME ZONE 'UTC')
    ORDER BY duedate_parsed DESC, numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST,
      capacity DESC NULLS LAST, is_installed DESC NULLS LAST, is_renting DESC NULLS LAST,
      nom_arrondissement_communes DESC NULLS LAST) = 1
)"""

SERIES_AGGREGATES = """CAST(sum(numbikesavailable) AS BIGINT) AS total_velos,
  count(*) FILTER (WHERE is_renting = 'OUI') AS total_stations_actives,
  avg(rate) AS taux_occupation_moyen,
  count(*) FILTER (WHERE numdocksavailable = 0) AS stations_pleines"""

SERIES = f"""{KEPT}, series AS (
  SELECT datetime, {SERIES_AGGREGATES} FROM kept WHERE is_installed = 'OUI' GROUP BY datetime
)"""

HOURLY_SERIES_SQL = f"""{SERIES}
SELECT * FROM series ORDER BY datetime"""

ZONE_HOURLY_SERIES_SQL = f"""{KEPT}
SELECT datetime, nom_arrondissement_communes AS arrondissement, {SERIES_AGGREGATES}
FROM kept WHERE is_installed = 'OUI' GROUP BY 1, 2"""

HOURLY_SERIES_BETWEEN_SQL = f"""{SERIES}
SELECT * FROM series WHERE datetime >= TIMESTAMP '2025-03-24 00:00:00' AND datetime < TIMESTAMP '2025-03-31 00:00:00'
ORDER BY datetime"""

DATE_BOUNDS_SQL = f"""{SERIES}
SELECT CAST(min(datetime) AS DATE) AS first_date, CAST(max(datetime) AS DATE) AS last_date FROM series"""

PROFILE = f"""{SERIES}, profile AS (
  SELECT CAST(hour(datetime) AS INTEGER) AS heure, avg(total_velos) AS moy_velos,
    avg(stations_pleines) AS moy_stations_pleines
  FROM series GROUP BY 1
)"""

HOUR_OF_DAY_PROFILE_SQL = f"""{PROFILE}
SELECT * FROM profile ORDER BY heure"""

HOURLY_HEATMAP_SQL = f"""{PROFILE}, r AS (
  SELECT heure, CAST(round(moy_stations_pleines) AS INTEGER) AS r, moy_velos FROM profile
), grid AS (
  SELECT h.heure, v.r FROM (SELECT DISTINCT heure FROM r) h CROSS JOIN (SELECT DISTINCT r FROM r) v
)
SELECT g.heure, g.r AS stations_pleines, coalesce(avg(r.moy_velos), 0) AS moy_velos
FROM grid g LEFT JOIN r ON r.heure = g.heure AND r.r = g.r
GROUP BY 1, 2 ORDER BY 1, 2"""

STATION_HOUR_PROFILE_SQL = f"""{OBS}
SELECT stationcode, CAST(hour(timezone('Europe/Paris', duedate_parsed)) AS INTEGER) AS heure, count(*) AS n_obs,
  avg(numbikesavailable) AS moy_velos,
  100.0 * count(*) FILTER (WHERE numbikesavailable = 0) / count(*) AS pct_empty
FROM obs WHERE is_installed = 'OUI' AND duedate_parsed IS NOT NULL AND numbikesavailable IS NOT NULL
GROUP BY 1, 2"""

STATION_LATEST_STATUS_SQL = f"""{OBS}
SELECT stationcode, name, nom_arrondissement_communes, code_insee_commune, duedate_parsed, capacity,
  numbikesavailable, numdocksavailable, mechanical, ebike, is_installed, is_renting, is_returning
FROM obs WHERE duedate_parsed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY duedate_parsed DESC, landed_at DESC,
  name DESC NULLS LAST, nom_arrondissement_communes DESC NULLS LAST, code_insee_commune DESC NULLS LAST,
  capacity DESC NULLS LAST, numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST,
  mechanical DESC NULLS LAST, ebike DESC NULLS LAST, is_installed DESC NULLS LAST, is_renting DESC NULLS LAST,
  is_returning DESC NULLS LAST) = 1"""

CHANGES = f"""{OBS}, o AS (
  SELECT stationcode, duedate_parsed, max(numbikesavailable) AS numbikesavailable
  FROM obs WHERE duedate_parsed IS NOT NULL AND numbikesavailable IS NOT NULL GROUP BY 1, 2
), changes AS (
  SELECT stationcode, duedate_parsed,
    lag(duedate_parsed) OVER w AS prev_duedate_parsed, numbikesavailable,
    lag(numbikesavailable) OVER w AS prev_bikes,
    numbikesavailable - lag(numbikesavailable) OVER w AS delta_bikes
  FROM o WINDOW w AS (PARTITION BY stationcode ORDER BY duedate_parsed)
  QUALIFY lag(duedate_parsed) OVER w IS NOT NULL
)"""

STATION_AVAILABILITY_CHANGES_SQL = f"""{CHANGES}
SELECT * FROM changes"""

STATION_DAILY_TURNOVER_SQL = f"""{CHANGES}
SELECT stationcode, CAST(duedate_parsed AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE delta_bikes <> 0) AS n_changes,
  CAST(coalesce(sum(-delta_bikes) FILTER (WHERE delta_bikes < 0), 0) AS BIGINT) AS bikes_out,
  CAST(coalesce(sum(delta_bikes) FILTER (WHERE delta_bikes > 0), 0) AS BIGINT) AS bikes_in
FROM changes GROUP BY 1, 2"""


def _outage_kind(kind: str, count: str) -> str:
    return f"""
  SELECT stationcode, '{kind}' AS kind, min(t) AS start_time, arg_max_null(next_t, t) AS end_time, count(*) AS n_obs
  FROM (
    SELECT *, sum(CASE WHEN holds AND NOT coalesce(prev_holds, false) THEN 1 ELSE 0 END)
      OVER (PARTITION BY stationcode ORDER BY t) AS run
    FROM (
      SELECT stationcode, t, holds, lag(holds) OVER w AS prev_holds, lead(t) OVER w AS next_t
      FROM (SELECT stationcode, t, (is_installed = 'OUI' AND {count} = 0) AS holds FROM o WHERE {count} IS NOT NULL)
      WINDOW w AS (PARTITION BY stationcode ORDER BY t)
    )
  ) WHERE holds GROUP BY stationcode, run"""


STATION_OUTAGE_PERIODS_SQL = f"""{OBS}, o AS (
  SELECT stationcode, duedate_parsed AS t, numbikesavailable, numdocksavailable, is_installed
  FROM obs WHERE duedate_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, duedate_parsed ORDER BY numbikesavailable DESC NULLS LAST,
    numdocksavailable DESC NULLS LAST, is_installed DESC NULLS LAST) = 1
)
{_outage_kind("empty", "numbikesavailable")}
UNION ALL
{_outage_kind("full", "numdocksavailable")}"""

BATCH_REPORTS_SQL = f"""SELECT 'top_stations' AS report, (SELECT count(*) FROM ({TOP_STATIONS_SQL})) AS n_rows,
  (SELECT count(*) FROM station_snapshots) AS input_rows
UNION ALL
SELECT 'stats_arrondissement', (SELECT count(*) FROM ({ZONE_REPORT_SQL})), (SELECT count(*) FROM station_snapshots)
UNION ALL
SELECT 'taux_disponibilite', (SELECT count(*) FROM ({TOP_AVAILABILITY_SQL})), (SELECT count(*) FROM station_snapshots)"""

ZONE_REPORT_EXPORT_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, nb_stations, capacite_totale, moy_velos_disponibles, total_velos_disponibles,
  taux_occupation
FROM overview"""

STALE_CAPACITY_STATIONS_SQL = f"""{OBS}, per AS (
  SELECT stationcode, count(*) AS n_obs, count(*) FILTER (WHERE numbikesavailable > capacity) AS n_over_capacity,
    min(capacity) AS min_capacity, max(capacity) AS max_capacity, count(DISTINCT capacity) AS n_capacities
  FROM obs WHERE is_installed = 'OUI' AND numbikesavailable IS NOT NULL AND capacity IS NOT NULL GROUP BY 1
)
SELECT stationcode, n_obs, n_over_capacity, 100.0 * n_over_capacity / n_obs AS pct_over_capacity, min_capacity,
  max_capacity, n_capacities
FROM per WHERE n_over_capacity > 0 OR n_capacities > 1
ORDER BY pct_over_capacity DESC, stationcode"""

REBALANCING_PRIORITY_SQL = f"""{OBS}, per AS (
  SELECT stationcode, count(*) AS n_obs,
    100.0 * count(*) FILTER (WHERE numbikesavailable = 0) / count(*) AS pct_empty,
    100.0 * count(*) FILTER (WHERE numdocksavailable = 0) / count(*) AS pct_full
  FROM obs WHERE is_installed = 'OUI' AND numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL GROUP BY 1
)
SELECT *, pct_empty + pct_full AS priority FROM per ORDER BY priority DESC, stationcode LIMIT 20"""

EXPORT_FILE_HEALTH_SQL = f"""{OBS}
SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE floor((epoch_us(landed_at) - epoch_us(duedate_parsed)) / 1000000) > 10800) AS n_late,
  count(*) FILTER (WHERE duedate_parsed IS NULL) AS n_without_event_time,
  count(DISTINCT landed_at) AS n_deliveries, min(landed_at) AS first_landed_at
FROM obs GROUP BY 1"""


def _usual(value: str, name: str, usable: str = "TRUE") -> str:
    """A CTE with each station's most frequent usable value, ties to the smallest."""
    return f"""{name} AS (
  SELECT stationcode, v FROM (SELECT stationcode, {value} AS v FROM obs WHERE {usable}) WHERE v IS NOT NULL
  GROUP BY stationcode, v QUALIFY row_number() OVER (PARTITION BY stationcode ORDER BY count(*) DESC, v) = 1
)"""


def _usual_text(column: str, name: str) -> str:
    return _usual(f"NULLIF(trim(nfc_normalize({column}), ' '), '')", name)


_DIRECTORY = f"""{OBS}, {_usual_text("name", "names")}, {_usual_text("nom_arrondissement_communes", "zones")},
{_usual_text("code_insee_commune", "codes")}, {_usual("capacity", "capacities")},
{_usual("{'a': latitude, 'b': longitude}", "places", "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")},
directory AS (
  SELECT s.stationcode, names.v AS name, zones.v AS nom_arrondissement_communes, codes.v AS code_insee_commune,
    capacities.v AS capacity, places.v.a AS latitude, places.v.b AS longitude
  FROM (SELECT DISTINCT stationcode FROM obs) s LEFT JOIN names USING (stationcode) LEFT JOIN zones USING (stationcode)
  LEFT JOIN codes USING (stationcode) LEFT JOIN capacities USING (stationcode) LEFT JOIN places USING (stationcode)
)"""

STATION_DIRECTORY_SQL = f"""{_DIRECTORY}
SELECT * FROM directory"""

STATION_HOURLY_STATE_SQL = f"""{OBS}, kept AS (
  SELECT *, date_trunc('hour', duedate_parsed AT TIME ZONE 'UTC') AS hour FROM obs WHERE duedate_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, date_trunc('hour', duedate_parsed AT TIME ZONE 'UTC')
    ORDER BY duedate_parsed DESC, numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST,
      capacity DESC NULLS LAST, is_installed DESC NULLS LAST, is_renting DESC NULLS LAST,
      nom_arrondissement_communes DESC NULLS LAST) = 1
), grid AS (
  SELECT stationcode, h.hour FROM (SELECT stationcode, min(hour) AS first FROM kept GROUP BY 1) s
  JOIN (SELECT DISTINCT hour FROM kept) h ON h.hour >= s.first
)
SELECT g.stationcode, g.hour AS datetime, k.duedate_parsed AS observed_at, k.numbikesavailable, k.numdocksavailable,
  k.capacity, k.is_installed, k.hour < g.hour AS carried
FROM grid g ASOF JOIN kept k ON g.stationcode = k.stationcode AND g.hour >= k.hour"""

# Each station holds a range of places in its zone's line; two stations exchange as many bikes as their ranges share.
REBALANCING_PLAN_SQL = f"""{_DIRECTORY}, latest AS ({STATION_LATEST_STATUS_SQL.removeprefix(OBS)}
), needs AS (
  SELECT l.stationcode, d.nom_arrondissement_communes AS zone, numbikesavailable - (7 * l.capacity + 9) // 10 AS surplus,
    (3 * l.capacity + 9) // 10 - numbikesavailable AS missing
  FROM latest l JOIN directory d USING (stationcode)
  WHERE is_installed = 'OUI' AND numbikesavailable IS NOT NULL AND l.capacity > 0
), give AS (
  SELECT *, sum(surplus) OVER (PARTITION BY zone ORDER BY surplus DESC, stationcode) AS last FROM needs WHERE surplus > 0
), take AS (
  SELECT *, sum(missing) OVER (PARTITION BY zone ORDER BY missing DESC, stationcode) AS last FROM needs WHERE missing > 0
)
SELECT g.zone, g.stationcode AS from_code, t.stationcode AS to_code,
  CAST(least(g.last, t.last) - greatest(g.last - surplus, t.last - t.missing) AS BIGINT) AS bikes
FROM (SELECT zone, stationcode, surplus, last FROM give) g JOIN (SELECT zone, stationcode, missing, last FROM take) t
  ON g.zone IS NOT DISTINCT FROM t.zone AND least(g.last, t.last) > greatest(g.last - surplus, t.last - t.missing)"""


def _absent(column: str) -> str:
    return f"CASE WHEN {_COUNT.format(c=column)} IS NULL THEN '{column}' END"


LOAD_SNAPSHOTS_SQL = f"""SELECT *, list_filter([{", ".join(map(_absent, ("capacity", "numdocksavailable", "numbikesavailable", "mechanical", "ebike")))},
  CASE WHEN ({_EVENT_TIME.format()}) IS NULL THEN 'duedate' END], lambda p: p IS NOT NULL) AS problems
FROM ({DEDUP_SNAPSHOTS_SQL})"""

# Per day of deliveries, the three batch reports over the rows that landed on it.
BATCH_RESULTS_SQL = f"""{OBS}, landed AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS run_date FROM obs WHERE is_installed = 'OUI'
), top AS (
  SELECT run_date, name, nom_arrondissement_communes, avg(numbikesavailable) AS moy_velos, max(numbikesavailable) AS max_velos,
    avg(capacity) AS capacite_moyenne
  FROM landed GROUP BY run_date, name, nom_arrondissement_communes QUALIFY row_number() OVER (PARTITION BY run_date
    ORDER BY moy_velos DESC NULLS LAST, name NULLS FIRST, nom_arrondissement_communes NULLS FIRST) <= 10
), zones AS (
  SELECT run_date, nom_arrondissement_communes, {ZONE_AGGREGATES} FROM landed GROUP BY run_date, nom_arrondissement_communes
), rates AS (
  SELECT run_date, name, avg(rate) AS taux_moyen_dispo, count(*) AS nb_mesures FROM landed GROUP BY run_date, name
), availability AS (
  SELECT * FROM rates WHERE taux_moyen_dispo > 0
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY taux_moyen_dispo DESC, name NULLS FIRST) <= 15
), documents AS (
  SELECT 'top_stations' AS report, * FROM top UNION ALL BY NAME SELECT 'stats_arrondissement' AS report, * FROM zones
  UNION ALL BY NAME SELECT 'taux_disponibilite' AS report, * FROM availability
)
SELECT run_date, report, name, nom_arrondissement_communes, moy_velos, max_velos, capacite_moyenne, nb_stations, capacite_totale,
  moy_velos_disponibles, total_velos_disponibles, taux_moyen_dispo, nb_mesures
FROM documents"""

LIVE_EXPORT_COMPARISON_SQL = f"""{OBS}, {LIVE.removeprefix("WITH ")}, ours AS (
  SELECT stationcode, duedate_parsed, max(numbikesavailable) AS live_bikes FROM live
  WHERE duedate_parsed IS NOT NULL AND numbikesavailable IS NOT NULL GROUP BY ALL
), theirs AS (
  SELECT stationcode, duedate_parsed AS export_time, max(numbikesavailable) AS export_bikes FROM obs
  WHERE duedate_parsed IS NOT NULL AND numbikesavailable IS NOT NULL GROUP BY ALL
)
SELECT o.stationcode, o.duedate_parsed, live_bikes, export_time, export_bikes,
  CAST(epoch(o.duedate_parsed) - epoch(export_time) AS BIGINT) AS age_seconds, live_bikes - export_bikes AS delta_bikes
FROM ours o ASOF LEFT JOIN theirs t ON o.stationcode = t.stationcode AND o.duedate_parsed >= t.export_time"""

# Great-circle distance on a sphere of radius 6371 km between the places a and b.
_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEAREST_ALTERNATIVES_SQL = f"""{_DIRECTORY}, latest AS ({STATION_LATEST_STATUS_SQL.removeprefix(OBS)}
), sites AS (
  SELECT l.* EXCLUDE (capacity), d.latitude, d.longitude FROM latest l JOIN directory d USING (stationcode) WHERE is_installed = 'OUI'
), asking AS (
  SELECT *, 'empty' AS kind FROM sites WHERE numbikesavailable = 0 UNION ALL SELECT *, 'full' FROM sites WHERE numdocksavailable = 0
), having_some AS (
  SELECT *, 'empty' AS kind FROM sites WHERE is_renting = 'OUI' AND numbikesavailable > 0
  UNION ALL SELECT *, 'full' FROM sites WHERE is_returning = 'OUI' AND numdocksavailable > 0
)
SELECT a.stationcode, a.kind, b.stationcode AS alternative_code, {_KM} AS distance_km
FROM asking a LEFT JOIN having_some b ON a.kind = b.kind AND a.latitude IS NOT NULL AND b.latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.stationcode, a.kind ORDER BY distance_km, b.stationcode) = 1"""

STATION_FORECAST_SQL = f"""{CHANGES.split(", changes AS")[0]}, past AS (
  SELECT *, hour(timezone('Europe/Paris', duedate_parsed)) AS heure, avg(numbikesavailable) OVER (PARTITION BY stationcode) AS mean
  FROM o WHERE duedate_parsed < '2025-03-31 00:00:00+00'
), hours AS (
  SELECT stationcode, heure, sum(numbikesavailable - mean) / (count(*) + 2) AS away FROM past GROUP BY ALL
)
SELECT o.stationcode, duedate_parsed, numbikesavailable,
  CASE WHEN mean IS NOT NULL THEN greatest(mean + coalesce(away, 0), 0) END AS prediction
FROM o LEFT JOIN (SELECT DISTINCT stationcode, mean FROM past) m ON o.stationcode = m.stationcode
LEFT JOIN hours h ON o.stationcode = h.stationcode AND h.heure = hour(timezone('Europe/Paris', duedate_parsed))
WHERE duedate_parsed >= '2025-03-31 00:00:00+00'"""

# Exact counts; the job's estimates must lie close to them.
ZONE_STATIONS_BETWEEN_SQL = f"""{OBS}
SELECT nom_arrondissement_communes, count(*) AS n_rows, count(DISTINCT name) AS nb_stations_approx FROM obs
WHERE is_installed = 'OUI' AND CAST(timezone('UTC', duedate_parsed) AS DATE) BETWEEN '2025-03-17' AND '2025-03-30' GROUP BY 1"""

STATION_CAPACITY_VIEW_SQL = f"""{STATIONS}
SELECT name, moy_velos, capacite_moyenne, max_velos FROM stations"""

ZONE_CAPACITY_VIEW_SQL = f"""{ZONES}
SELECT nom_arrondissement_communes, nb_stations, capacite_totale, total_velos_disponibles, taux_occupation FROM overview"""

# Observations with the time from which and until which they hold, in seconds since the epoch.
_HELD = f"""{OBS}, seen AS (
  SELECT stationcode, duedate_parsed, numbikesavailable AS bikes, numdocksavailable AS docks, is_installed FROM obs WHERE duedate_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, duedate_parsed
    ORDER BY numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST, is_installed DESC NULLS LAST) = 1
), held AS (
  SELECT *, CAST(epoch(duedate_parsed) AS BIGINT) AS t, CAST(epoch(lead(duedate_parsed) OVER w) AS BIGINT) AS next_t, lead(bikes) OVER w AS next_bikes
  FROM seen WINDOW w AS (PARTITION BY stationcode ORDER BY duedate_parsed)
)"""


def _pieces(seconds: int, usable: str) -> str:
    """The held time cut at multiples of ``seconds``."""
    return f"""pieces AS (
  SELECT *, slot = t // {seconds} AS own, least(until, (slot + 1) * {seconds}) - greatest(t, slot * {seconds}) AS held FROM (
    SELECT *, unnest(range(t // {seconds}, (until - 1) // {seconds} + 1)) AS slot
    FROM (SELECT *, least(next_t, t + 10800) AS until FROM held WHERE is_installed = 'OUI' AND next_t IS NOT NULL AND {usable})
  )
)"""


STATION_SERVICE_LEVEL_SQL = f"""{_HELD}, {_pieces(86400, "bikes IS NOT NULL AND docks IS NOT NULL")}
SELECT stationcode, CAST(DATE '1970-01-01' + CAST(slot AS INTEGER) AS DATE) AS day, CAST(sum(held) AS BIGINT) AS known_seconds,
  CAST(coalesce(sum(held) FILTER (WHERE bikes = 0), 0) AS BIGINT) AS empty_seconds,
  CAST(coalesce(sum(held) FILTER (WHERE docks = 0), 0) AS BIGINT) AS full_seconds,
  100.0 * coalesce(sum(held) FILTER (WHERE bikes <> 0 AND docks <> 0), 0)::DOUBLE / sum(held) AS taux_service
FROM pieces GROUP BY stationcode, slot"""

STATION_UNMET_DEMAND_SQL = f"""{_HELD}, {_pieces(3600, "bikes IS NOT NULL")}, hours AS (
  SELECT stationcode, CAST(hour(timezone('Europe/Paris', to_timestamp(slot * 3600))) AS INTEGER) AS heure,
    CAST(coalesce(sum(held) FILTER (WHERE bikes <> 0), 0) AS BIGINT) AS open_seconds,
    CAST(coalesce(sum(held) FILTER (WHERE bikes = 0), 0) AS BIGINT) AS empty_seconds,
    CAST(coalesce(sum(bikes - next_bikes) FILTER (WHERE own AND next_t <= t + 10800 AND next_bikes < bikes), 0) AS BIGINT) AS departures
  FROM pieces GROUP BY 1, 2
)
SELECT *, departures::DOUBLE / NULLIF(open_seconds, 0) * empty_seconds AS lost_rides FROM hours"""

AREA_SHORTAGES_SQL = f"""{_DIRECTORY}, state AS ({STATION_HOURLY_STATE_SQL.replace(OBS + ",", "WITH")}
), known AS (SELECT * FROM state WHERE is_installed = 'OUI' AND numbikesavailable IS NOT NULL
), near AS (
  SELECT a.stationcode, b.stationcode AS other FROM directory a JOIN directory b ON a.stationcode <> b.stationcode
  WHERE a.latitude IS NOT NULL AND b.latitude IS NOT NULL AND {_KM} <= 0.5
)
SELECT k.stationcode, k.datetime, count(o.stationcode) AS nb_neighbours
FROM known k JOIN directory d ON k.stationcode = d.stationcode AND d.latitude IS NOT NULL
LEFT JOIN near n ON k.stationcode = n.stationcode LEFT JOIN known o ON n.other = o.stationcode AND k.datetime = o.datetime
WHERE k.numbikesavailable = 0 GROUP BY 1, 2 HAVING coalesce(max(o.numbikesavailable), 0) = 0"""

DAILY_NETWORK_CHANGES_SQL = f"""{OBS}, last AS (
  SELECT *, CAST(timezone('UTC', duedate_parsed) AS DATE) AS day FROM obs WHERE duedate_parsed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stationcode, CAST(timezone('UTC', duedate_parsed) AS DATE)
    ORDER BY duedate_parsed DESC, numbikesavailable DESC NULLS LAST, numdocksavailable DESC NULLS LAST, capacity DESC NULLS LAST,
      is_installed DESC NULLS LAST, nom_arrondissement_communes DESC NULLS LAST) = 1
), kept AS (SELECT *, min(day) OVER (PARTITION BY stationcode) AS first_day FROM last WHERE is_installed = 'OUI'
), zone_days AS (
  SELECT day, nom_arrondissement_communes, sum(numbikesavailable) AS bikes, count(*) AS n, count(*) FILTER (WHERE day = first_day) AS n_new,
    avg(numbikesavailable) AS mean FROM kept GROUP BY day, nom_arrondissement_communes
), days AS (
  SELECT day, CAST(sum(bikes) AS BIGINT) AS total_velos, CAST(sum(n) AS BIGINT) AS nb_stations, CAST(sum(n_new) AS BIGINT) AS new_stations,
    count(*) AS nb_zones, avg(mean) AS moy_velos FROM zone_days GROUP BY day
)
SELECT d.day, d.total_velos, (d.total_velos - p.total_velos)::DOUBLE / NULLIF(p.total_velos, 0) * 100 AS total_velos_change, d.nb_stations,
  d.new_stations, d.nb_zones, d.moy_velos, (d.moy_velos - p.moy_velos) / NULLIF(p.moy_velos, 0) * 100 AS moy_velos_change
FROM days d LEFT JOIN days p ON p.day = d.day - 1"""

DASHBOARD_DATA_SQL = f"""WITH datasets AS (
  SELECT 'top_stations' AS dataset, * EXCLUDE (ratio_ebike) FROM ({STATION_STATS_SQL})
  UNION ALL BY NAME SELECT 'stats_arrondissement' AS dataset, * EXCLUDE (score_performance) FROM ({ZONE_OVERVIEW_SQL})
  UNION ALL BY NAME SELECT 'taux_disponibilite' AS dataset, * RENAME (nom_arrondissement_communes AS arrondissement) FROM ({STATION_ZONE_RATES_SQL})
  UNION ALL BY NAME SELECT 'temporal_data' AS dataset, * EXCLUDE (stations_pleines) FROM ({ZONE_HOURLY_SERIES_SQL})
  UNION ALL BY NAME SELECT 'hourly_performance' AS dataset, * FROM ({HOUR_OF_DAY_PROFILE_SQL})
)
SELECT dataset, name, nom_arrondissement_communes, arrondissement, datetime, heure, moy_velos, max_velos, capacite_moyenne, mechanical, ebike,
  nb_stations, capacite_totale, moy_velos_disponibles, total_velos_disponibles, taux_occupation, taux_moyen_dispo, nb_mesures, total_velos,
  total_stations_actives, taux_occupation_moyen, moy_stations_pleines
FROM datasets"""
