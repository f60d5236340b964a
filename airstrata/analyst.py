"""Expose the warehouse as SQL views and functions for ad-hoc queries."""

from pyspark.sql import functions as F

from airstrata.functions.sql_functions import register_functions
from airstrata.layers import bronze
from airstrata.sources.current import current_hours
from airstrata.sources.stage import Stage
from airstrata.sources.warehouse import Warehouse


def attach(warehouse: Warehouse, stage: Stage | None = None) -> None:
    """Register a temp view per table, the scoring functions, and an optional ``stage`` view.

    ``current_hours`` holds the station hours with restatements applied, as used by gold.
    Documents are exposed as variants, so that ``json_data:records[0].city`` works. The views
    are snapshots of the tables; call this again after a refresh.
    """
    views = {name: table.read() for name, table in warehouse.tables().items()}
    views["current_hours"] = current_hours(warehouse)
    if stage is not None:
        views["stage"] = bronze.envelopes(stage.read())
    for name, df in views.items():
        if "json_data" in df.columns:
            df = df.withColumn("json_data", F.try_parse_json("json_data"))
        df.createOrReplaceTempView(name)
    register_functions(warehouse.spark)
