"""Pollutant definitions and column groups shared by all layers."""

from typing import NamedTuple


class Pollutant(NamedTuple):
    """A pollutant and the names of the columns that hold its values."""

    code: str
    label: str

    @property
    def prefix(self) -> str:
        return self.label.lower()

    @property
    def average(self) -> str:
        return f"{self.prefix}_avg"

    @property
    def average_text(self) -> str:
        return f"{self.prefix}_text"


# Each pollutant's code in the feed and its label in reports. The order breaks
# ties for the prominent pollutant.
POLLUTANTS = (
    Pollutant("PM2.5", "PM25"),
    Pollutant("PM10", "PM10"),
    Pollutant("SO2", "SO2"),
    Pollutant("NO2", "NO2"),
    Pollutant("NH3", "NH3"),
    Pollutant("CO", "CO"),
    Pollutant("OZONE", "O3"),
)
PARTICULATES = POLLUTANTS[:2]
GASES = POLLUTANTS[2:]
CODES = tuple(pollutant.code for pollutant in POLLUTANTS)
LABELS = tuple(pollutant.label for pollutant in POLLUTANTS)
AVERAGES = tuple(pollutant.average for pollutant in POLLUTANTS)
AVERAGE_TEXTS = tuple(pollutant.average_text for pollutant in POLLUTANTS)

# The reading time, taken from the first record of the row's source document.
TIME_COLUMN = "index_record_ts"

# Names are compared exactly, using null-safe equality.
STATE_COLUMNS = ("country", "state")
CITY_COLUMNS = (*STATE_COLUMNS, "city")
STATION_COLUMNS = (*CITY_COLUMNS, "station")
COORDINATE_COLUMNS = ("latitude", "longitude")
PLACE_COLUMNS = (*STATION_COLUMNS, *COORDINATE_COLUMNS)

READING_COLUMNS = ("pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg")
AUDIT_COLUMNS = (
    "_stg_file_name",
    "_stg_file_load_ts",
    "_stg_file_md5",
    "_copy_data_ts",
)
CALENDAR_COLUMNS = ("aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour")
SCORE_COLUMNS = ("prominent_pollutant", "aqi")
STATION_HOUR_COLUMNS = (TIME_COLUMN, *PLACE_COLUMNS, *AVERAGES)

# For each reading time, the document that sorts last by these columns is the current one.
RECENCY_COLUMNS = ("_stg_file_load_ts", "_stg_file_name", "id")
