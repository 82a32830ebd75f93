"""Column names of the station feed and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATIONCODE = "stationcode"
NAME = "name"
ZONE = "nom_arrondissement_communes"
MUNICIPALITY = "code_insee_commune"
CAPACITY = "capacity"
DOCKS = "numdocksavailable"
BIKES = "numbikesavailable"
MECHANICAL = "mechanical"
EBIKE = "ebike"
INSTALLED = "is_installed"
RENTING = "is_renting"
RETURNING = "is_returning"
DUEDATE = "duedate"
COORDINATES = "coordonnees_geo"

# The 14 columns of one station observation, in feed order.
FEED_COLUMNS = (
    STATIONCODE,
    NAME,
    INSTALLED,
    CAPACITY,
    DOCKS,
    BIKES,
    MECHANICAL,
    EBIKE,
    RENTING,
    RETURNING,
    DUEDATE,
    COORDINATES,
    ZONE,
    MUNICIPALITY,
)

# The five counts, which the export carries as text.
COUNT_COLUMNS = (CAPACITY, DOCKS, BIKES, MECHANICAL, EBIKE)
FLAG_COLUMNS = (INSTALLED, RENTING, RETURNING)

# Columns that the enrichment appends, in order.
ARRIVAL = "timestamp"
OCCUPANCY = "taux_occupation"
FREE_DOCK_RATE = "taux_disponibilite"
LATITUDE = "latitude"
LONGITUDE = "longitude"
INSTALLED_BOOL = "is_installed_bool"
RENTING_BOOL = "is_renting_bool"
RETURNING_BOOL = "is_returning_bool"
EVENT_TIME = "duedate_parsed"

DERIVED_COLUMNS = (
    ARRIVAL,
    OCCUPANCY,
    FREE_DOCK_RATE,
    LATITUDE,
    LONGITUDE,
    INSTALLED_BOOL,
    RENTING_BOOL,
    RETURNING_BOOL,
    EVENT_TIME,
)
ENRICHED_COLUMNS = FEED_COLUMNS + DERIVED_COLUMNS

# Arrival metadata carried by the tables: export file and landing-folder file.
SOURCE_FILE = "source_file"
FILE_NAME = "file_name"
LANDED_AT = "landed_at"


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c
