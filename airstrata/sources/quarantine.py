"""Tables that quarantine malformed rows so that one bad value doesn't fail a refresh."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.sources.periods import Periods
from airstrata.sources.table import Table, write_partitions, get_writers_per_period


class ValidatedTable:
    """A pair of ``accepted`` and ``quarantined`` tables, stored as partitions of one folder.

    This lets a single job write both without caching or recomputing any rows.
    """

    def __init__(self, table: Table, quarantine_schema: StructType):
        self._whole = table
        self.spark, self.path = table.spark, table.path
        self.accepted = replace(table, path=f"{table.path}/verdict=accepted")
        self.quarantined = replace(
            table, path=f"{table.path}/verdict=quarantined", schema=quarantine_schema
        )

    def periods(self, candidates: Periods | None = None) -> set[int]:
        return self.accepted.periods(candidates) | self.quarantined.periods(candidates)

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Return the union of both tables with the ``is_bad`` flag that ``replace`` expects."""
        accepted_df = self.accepted.read(periods).withColumn("is_bad", F.lit(False))
        quarantined_df = self.quarantined.read(periods).withColumn(
            "is_bad", F.lit(True)
        )
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)

    def replace(
        self, df: DataFrame, periods: Periods | None = None, *, strict: bool = False
    ) -> None:
        """Overwrite the given periods (default: all) in both tables, routing rows by ``is_bad``.

        If ``strict``, an invalid row raises ``BadDataError`` and neither table is modified.
        """
        tables_by_status = {"accepted": self.accepted, "quarantined": self.quarantined}
        existing_periods = {
            status: table.periods(periods) for status, table in tables_by_status.items()
        }

        partition_column = self._whole.grain.value
        observation = Observation()
        validated_df = self._with_verdict(df, strict)
        observed_df = self._whole.arranged(
            validated_df, writers=get_writers_per_period(periods)
        ).observe(
            observation,
            *(
                F.collect_set(
                    F.when(F.col("verdict") == status, F.col(partition_column))
                ).alias(status)
                for status in tables_by_status
            ),
        )
        write_partitions(
            observed_df, self._whole.path, "overwrite", ["verdict", partition_column]
        )
        for status, table in tables_by_status.items():
            table.empty(existing_periods[status].difference(observation.get[status]))

    def _with_verdict(self, df: DataFrame, strict: bool) -> DataFrame:
        is_bad = F.col("is_bad")
        accepted_columns = self.accepted.schema.names
        quarantine_only_columns = [
            name
            for name in self.quarantined.schema.names
            if name not in accepted_columns
        ]
        on_bad_row = self._refusal() if strict else F.lit("quarantined")
        return df.select(
            *accepted_columns,
            *(
                F.when(is_bad, F.col(name)).alias(name)
                for name in quarantine_only_columns
            ),
            F.when(is_bad, on_bad_row).otherwise("accepted").alias("verdict"),
        )

    def _refusal(self) -> Column:
        row_json = F.to_json(F.struct(*self.quarantined.schema.names))
        return F.raise_error(
            F.concat(F.lit(f"{self._whole.path} can't take this row: "), row_json)
        )
