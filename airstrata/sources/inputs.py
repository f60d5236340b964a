"""Load the input tables for a named query.

The input folder is either a warehouse root or an export with one Parquet file or folder named
after each table. A stage folder can be used in place of the ``stage_files`` table.
"""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airstrata.layers import restatements
from airstrata.sources import schemas
from airstrata.sources.current import current_hours
from airstrata.sources.scratch import new_scratch_path
from airstrata.sources.stage import Stage, temporary_stage
from airstrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMAS = {
    "stage_files": schemas.STAGE_FILES,
    "raw_aqi": schemas.RAW_AQI,
    "pollutant_readings": schemas.POLLUTANT_READINGS,
    "station_hours": schemas.STATION_HOURS,
    "restated_hours": schemas.RESTATED_HOURS,
}

_WAREHOUSE_READERS = {
    "raw_aqi": lambda warehouse: warehouse.loaded_documents(),
    "pollutant_readings": lambda warehouse: warehouse.clean_aqi.read(),
    "station_hours": current_hours,
    "restated_hours": lambda warehouse: restatements.get_latest_deliveries(
        warehouse.restatements.read()
    ),
}


class Inputs:
    """A query's input tables, plus scratch locations in the shared folder for its output."""

    def __init__(
        self, spark: SparkSession, folder: str, stage_folder: str | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._warehouse = Warehouse.find(spark, folder)
        self._stage = Stage(spark, stage_folder) if stage_folder else None

    def table(self, name: str) -> DataFrame:
        """Read an input table. Warehouse station hours use the current version, as in gold."""
        schema = SCHEMAS[name]
        if self._stage and name == "stage_files":
            df = self._stage.read()
        elif self._warehouse and name in _WAREHOUSE_READERS:
            df = _WAREHOUSE_READERS[name](self._warehouse)
        else:
            df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df.select(*schema.names)

    def unrestated_hours(self) -> DataFrame:
        """Return station hours as loaded from the source files, without restatements."""
        if self._warehouse:
            return self._warehouse.station_hours.read().drop("raw_id")
        return self.table("station_hours")

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse with the default partition grain."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        log.info("writing tables under %s", warehouse.root)
        return warehouse

    def empty_stage(self) -> AbstractContextManager[Stage]:
        """Return a context manager for a temporary stage that is deleted on exit."""
        return temporary_stage(self.spark)

    @contextmanager
    def stage(self) -> Iterator[Stage]:
        """Yield the configured stage, or a temporary one populated from ``stage_files``."""
        if self._stage:
            yield self._stage
            return
        with self.empty_stage() as stage:
            stage.restore(self.table("stage_files"))
            yield stage
