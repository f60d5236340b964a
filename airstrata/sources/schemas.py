"""Schemas of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from airstrata.columns import (
    AVERAGE_TEXTS,
    AVERAGES,
    CALENDAR_COLUMNS,
    CITY_COLUMNS,
    COORDINATE_COLUMNS,
    READING_COLUMNS,
    STATION_COLUMNS,
    TIME_COLUMN,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
MOMENT = TimestampNTZType()


def _build_schema(*schemas: StructType, **extra_columns: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and append ``extra_columns``."""
    extra_fields = [
        StructField(name, data_type) for name, data_type in extra_columns.items()
    ]
    return StructType(
        [*(field for schema in schemas for field in schema), *extra_fields]
    )


def _uniform_schema(names: tuple[str, ...], data_type: DataType) -> StructType:
    return _build_schema(**dict.fromkeys(names, data_type))


_TIME = _uniform_schema((TIME_COLUMN,), MOMENT)
_CITY = _uniform_schema(CITY_COLUMNS, TEXT)
_STATION = _uniform_schema(STATION_COLUMNS, TEXT)
_POINT = _uniform_schema(COORDINATE_COLUMNS, DecimalType(12, 7))
_READING = _uniform_schema(READING_COLUMNS, TEXT)
_AVERAGES = _uniform_schema(AVERAGES, INTEGER)
_CALENDAR = _uniform_schema(CALENDAR_COLUMNS, INTEGER)
_SCORE = _build_schema(prominent_pollutant=TEXT, aqi=INTEGER)
_AUDIT = _build_schema(
    _stg_file_name=TEXT,
    _stg_file_load_ts=MOMENT,
    _stg_file_md5=TEXT,
    _copy_data_ts=MOMENT,
)

# Bronze
STAGE_FILES = _build_schema(file_name=TEXT, last_modified=MOMENT, content=BinaryType())
RAW_AQI = _build_schema(
    _build_schema(id=INTEGER),
    _build_schema(_TIME, json_data=TEXT, record_count=INTEGER, json_version=TEXT),
    _AUDIT,
)
FILE_HISTORY = _build_schema(
    file_name=TEXT,
    last_modified=MOMENT,
    size_bytes=INTEGER,
    md5=TEXT,
    outcome=TEXT,
    problems=ArrayType(TEXT),
)
LOAD_RUNS = _build_schema(
    run_hour=MOMENT,
    files=INTEGER,
    bad_files=INTEGER,
    first_bad_file=TEXT,
    status=TEXT,
    rows_appended=INTEGER,
    rows_in_table=INTEGER,
)

# Silver. In the warehouse, ``raw_id`` references each row's source document for lineage.
POLLUTANT_READINGS = _build_schema(_TIME, _STATION, _POINT, _READING, _AUDIT)
TRACED_READINGS = _build_schema(POLLUTANT_READINGS, raw_id=INTEGER)
QUARANTINED_RECORDS = _build_schema(
    TRACED_READINGS, record_index=INTEGER, latitude_text=TEXT, longitude_text=TEXT
)
STATION_HOURS = _build_schema(_TIME, _STATION, _POINT, _AVERAGES)
TRACED_HOURS = _build_schema(STATION_HOURS, raw_id=INTEGER)
QUARANTINED_HOURS = _build_schema(
    _TIME, _STATION, _POINT, _uniform_schema(AVERAGE_TEXTS, TEXT), raw_id=INTEGER
)
FILE_VERSIONS = _build_schema(_TIME, raw_id=INTEGER, version_at=MOMENT)
RESTATED_HOURS = _build_schema(STATION_HOURS, restated_at=MOMENT)
RESTATEMENT_LOG = _build_schema(RESTATED_HOURS, received_at=TimestampType())

# Gold
AQI_WIDE = _build_schema(
    _TIME, _CALENDAR, _STATION, _POINT, _AVERAGES, _SCORE, restated_at=MOMENT
)
AIR_QUALITY_FACT = _build_schema(
    _uniform_schema(("aqi_id", "date_id", "location_id"), INTEGER),
    _TIME,
    _POINT,
    _AVERAGES,
    _SCORE,
)
DATE_DIM = _build_schema(
    _build_schema(date_id=INTEGER, measurement_time=MOMENT), _CALENDAR
)
LOCATION_DIM = _build_schema(
    _build_schema(location_id=INTEGER), _POINT, _STATION, first_seen=MOMENT
)
PLACE_ACTIVITY = _build_schema(
    _POINT, _STATION, first_seen=MOMENT, station_rows=INTEGER
)
CITY_HOUR = _build_schema(
    _build_schema(measurement_time=MOMENT),
    _build_schema(_CALENDAR, _CITY, fact_rows=INTEGER),
    _AVERAGES,
    _SCORE,
)
CITY_DAY = _build_schema(
    _build_schema(reading_day=DateType()),
    _build_schema(_CITY, station_rows=INTEGER, hours=INTEGER),
    _AVERAGES,
    _SCORE,
)
AQI_HISTORY = _build_schema(
    _TIME, _STATION, valid_from=MOMENT, valid_to=MOMENT, aqi=INTEGER
)
UNPLACED_FACTS = _build_schema(_TIME, facts=INTEGER)

# Live tables
CURRENT_DOCUMENTS = _build_schema(
    _TIME,
    raw_id=INTEGER,
    _stg_file_name=TEXT,
    _stg_file_load_ts=MOMENT,
    records_found=INTEGER,
    documents_seen=INTEGER,
)
CITY_HOUR_POLLUTANTS = _build_schema(
    _CITY,
    hour_start=MOMENT,
    pollutant_id=TEXT,
    readings=INTEGER,
    mean_value=NUMBER,
    max_value=NUMBER,
)
LATEST_READINGS = _build_schema(
    _build_schema(_STATION, pollutant_id=TEXT), _TIME, value=NUMBER
)
AQI_ALERTS = _build_schema(
    _CITY,
    reading_day=DateType(),
    first_time=MOMENT,
    last_time=MOMENT,
    peak_aqi=INTEGER,
    stations=INTEGER,
    raised_at=TimestampType(),
)

# Operations
STALE_CITIES = _CITY
REFRESH_HISTORY = _build_schema(
    run_at=MOMENT,
    table_name=TEXT,
    target_lag_minutes=INTEGER,
    action=TEXT,
    stale_periods=INTEGER,
    rows_refreshed=INTEGER,
    lag_minutes_before=INTEGER,
    lag_minutes_after=INTEGER,
    files_loaded=INTEGER,
    files_rejected=INTEGER,
)
