"""Bronze, silver and gold table definitions under a common root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstrata.columns import COORDINATE_COLUMNS, STATION_COLUMNS, TIME_COLUMN
from airstrata.functions.documents import allow_duplicate_json_keys
from airstrata.sources import schemas
from airstrata.sources.paths import SharedPath
from airstrata.sources.periods import DEFAULT_GRAIN, Grain, Periods
from airstrata.sources.quarantine import ValidatedTable
from airstrata.sources.table import Table


class Warehouse:
    """Catalog of table names, schemas and partitioning. Creating an instance performs no I/O.

    ``grain`` cannot change once tables exist. A refresh rewrites whole partitions, so choose
    the finest grain at which a partition still fills a few files.
    """

    def __init__(self, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain

        self.raw_aqi = self.table("bronze/raw_aqi", schemas.RAW_AQI)
        self.raw_archive = self.table("bronze/raw_archive", schemas.RAW_AQI)
        self.file_history = self.table(
            "bronze/file_history", schemas.FILE_HISTORY, time="last_modified"
        )
        self.load_runs = self.table("bronze/load_runs", schemas.LOAD_RUNS, time=None)

        self.screened_records = ValidatedTable(
            self.table("silver/clean_aqi", schemas.TRACED_READINGS),
            schemas.QUARANTINED_RECORDS,
        )
        self.clean_aqi = self.screened_records.accepted
        self.quarantined_records = self.screened_records.quarantined
        self.screened_hours = ValidatedTable(
            self.table("silver/station_hours", schemas.TRACED_HOURS),
            schemas.QUARANTINED_HOURS,
        )
        self.station_hours = self.screened_hours.accepted
        self.quarantined_hours = self.screened_hours.quarantined
        self.record_versions = self.table(
            "silver/record_versions", schemas.FILE_VERSIONS, one_row_per_time=True
        )
        self.hour_versions = self.table(
            "silver/hour_versions", schemas.FILE_VERSIONS, one_row_per_time=True
        )
        self.restatements = self.table("silver/restatements", schemas.RESTATEMENT_LOG)

        self.aqi_wide = self.table("gold/aqi_wide", schemas.AQI_WIDE)
        self.air_quality_fact = self.table(
            "gold/air_quality_fact", schemas.AIR_QUALITY_FACT
        )
        self.date_dim = self.table(
            "gold/date_dim",
            schemas.DATE_DIM,
            time="measurement_time",
            one_row_per_time=True,
        )
        self.location_dim = self.table(
            "gold/location_dim",
            schemas.LOCATION_DIM,
            time=None,
            order_by=[*STATION_COLUMNS, *COORDINATE_COLUMNS],
        )
        self.place_activity = self.table(
            "gold/place_activity", schemas.PLACE_ACTIVITY, time="first_seen"
        )
        self.city_hour = self.table(
            "gold/city_hour", schemas.CITY_HOUR, time="measurement_time"
        )
        self.unplaced_facts = self.table(
            "gold/unplaced_facts", schemas.UNPLACED_FACTS, one_row_per_time=True
        )
        city_day_grain = Grain.DAY if grain is Grain.HOUR else grain
        self.city_day = Table(
            spark,
            f"{self.root}/gold/city_day",
            schemas.CITY_DAY,
            city_day_grain,
            "reading_day",
        )
        self.aqi_history = self.table("gold/aqi_history", schemas.AQI_HISTORY)

        self.stale_cities = self.table(
            "operations/stale_cities", schemas.STALE_CITIES, time=None
        )
        self.refresh_history = self.table(
            "operations/refresh_history", schemas.REFRESH_HISTORY, time="run_at"
        )

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Open the warehouse at ``root``, inferring its grain, or return None if there is none."""
        default = cls(spark, root)
        for table in (default.raw_aqi, default.file_history, default.station_hours):
            for name in SharedPath(spark, table.path).children():
                if name.startswith("by_"):
                    return cls(spark, root, Grain(name.partition("=")[0]))
        return None

    def loaded_documents(self, periods: Periods | None = None) -> DataFrame:
        """Read the raw rows for the given periods (default: all), including archived rows."""
        raw_df = self.raw_aqi.read(periods)
        return (
            raw_df.union(self.raw_archive.read(periods))
            if self.raw_archive.periods()
            else raw_df
        )

    def tables(self) -> dict[str, Table]:
        """Return the warehouse's tables, keyed by attribute name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def table(
        self,
        name: str,
        schema: StructType,
        *,
        time: str | None = TIME_COLUMN,
        order_by: Sequence[str] = (),
        one_row_per_time: bool = False,
    ) -> Table:
        """Return the named table, partitioned on the ``time`` column unless it is None."""
        path = f"{self.root}/{name}"
        if time is None:
            return Table(self.spark, path, schema, order_by=order_by)
        return Table(
            self.spark, path, schema, self.grain, time, order_by, one_row_per_time
        )

    def publish(
        self, name: str, df: DataFrame, *, time: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, df.schema, time=time)
        table.replace(df)
        return table.read()

    def by_whole_days(self) -> "Warehouse":
        """Return this warehouse at daily or coarser grain, for tables whose rows span a day."""
        return (
            Warehouse(self.spark, self.root, Grain.DAY)
            if self.grain is Grain.HOUR
            else self
        )
