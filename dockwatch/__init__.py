"""dockwatch: bike-share station availability analytics on Spark.

Station snapshots (one observation of one station's docks, bikes and status)
are read as tables or as a landing folder of CSV files, cleaned and enriched
with one shared projection, and turned into station rankings, zone
statistics, availability rates, distributions, hourly series and live alerts.
Batch and streaming jobs share the same column expressions.
"""

__version__ = "0.1.0"
