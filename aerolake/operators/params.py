"""Default request parameters shared by the query functions and their SQL checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VARIABLE = "cont_otres"
DEFAULT_STATION = "SU2"
ALL_STATIONS = "all_stations"
DEFAULT_START = datetime(2025, 12, 20, 0, 0, 0)
DEFAULT_HOURS = 288
DASHBOARD_START = datetime(2025, 7, 1, 0, 0, 0)
DASHBOARD_HOURS = 4320
MAX_WINDOW_HOURS = 4320

# Fixed availability range; the upper bound is midnight of the last day.
AVAILABILITY_FROM = datetime(2000, 1, 1, 0, 0, 0)
AVAILABILITY_TO = datetime(2025, 12, 31, 0, 0, 0)


def ts(value: datetime | str) -> Column:
    """A `timestamp_ntz` literal (folded at planning, so it reaches the scan)."""
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def sql_ts(value: datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S')}'"
