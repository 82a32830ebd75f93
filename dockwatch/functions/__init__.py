"""Column expressions of the station feed: readers, rates and calendar parts."""

from dockwatch.functions.metrics import (
    ebike_ratio,
    free_dock_rate,
    occupancy_rate,
    percent,
    performance_score,
    zone_occupancy,
)
from dockwatch.functions.parsing import (
    count_value,
    event_time,
    latitude,
    longitude,
    status_flag,
)
from dockwatch.functions.timeparts import (
    local_hour,
    seconds_between,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "count_value",
    "ebike_ratio",
    "event_time",
    "free_dock_rate",
    "latitude",
    "local_hour",
    "longitude",
    "occupancy_rate",
    "percent",
    "performance_score",
    "seconds_between",
    "status_flag",
    "utc_date",
    "utc_hour_start",
    "zone_occupancy",
]
