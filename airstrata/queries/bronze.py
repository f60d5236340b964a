"""Queries that inspect the stage or load the raw table.

Stage queries read ``stage_dir`` if provided, and the ``stage_files`` table otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.audits import stage as stage_audits
from airstrata.columns import AUDIT_COLUMNS, TIME_COLUMN
from airstrata.errors import BadDataError
from airstrata.functions import documents
from airstrata.plans import load
from airstrata.plans.archive import archive_superseded
from airstrata.plans.imports import import_raw
from airstrata.plans.ledger import RawLedger
from airstrata.sources.inputs import Inputs
from airstrata.sources.scratch import eager_checkpoint
from airstrata.streaming import ingest
from airstrata.streaming.replay import split_into_batches

_ENVELOPE_COLUMNS = (TIME_COLUMN, "record_count", "json_version", *AUDIT_COLUMNS[:3])


def stage_listing(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """List every staged file with its size, checksum and upload time.

    Counts byte-identical duplicates and flags the earliest, to identify sources that
    resend unchanged files. Files are not decompressed or parsed.
    """
    with Inputs(spark, data_dir, stage_dir).stage() as stage:
        return stage_audits.flag_duplicate_files(stage.read(stage_audits.digests))


def stage_envelope_preview(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Preview the reading time, record count and version of each staged file without loading it.

    Invalid files never raise: a file that isn't exactly one JSON object is marked unreadable,
    and malformed fields are null.
    """
    with Inputs(spark, data_dir, stage_dir).stage() as stage:
        return eager_checkpoint(stage.read(stage_audits.envelope_preview))


def stage_file_validation(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Validate staged files before a load, and write a report of all problems found.

    A record count mismatch is only a warning; any other problem would abort a strict load.
    Valid files produce no rows.
    """
    inputs = Inputs(spark, data_dir, stage_dir)
    problems = stage_audits.find_file_problems(inputs.table("stage_files"))
    return inputs.new_warehouse().publish("audits/stage_problems", problems)


def stage_load_status(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Reconcile the stage with the raw table by file name and checksum.

    Shows which files can be archived (loaded), which the next load will process (waiting or
    rewritten), and which cannot be reloaded (no longer staged).
    """
    inputs = Inputs(spark, data_dir, stage_dir)
    return stage_audits.get_load_status(
        inputs.table("stage_files"), inputs.table("raw_aqi")
    )


def feed_health_by_day(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Report the file count, invalid file count and maximum delay per feed and day.

    Invalid and late files arrive in bursts from individual sources; this identifies the source.
    """
    return stage_audits.summarize_feed_health(
        Inputs(spark, data_dir, stage_dir).table("stage_files")
    )


def stage_load_dry_run(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Predict which staged files a load would skip or reject, and which would change the results.

    The latest file for a reading time either adds that time or replaces a published document.
    Does not modify the stage or any table.
    """
    inputs = Inputs(spark, data_dir, stage_dir)
    with inputs.stage() as stage:
        return stage_audits.predict_load_outcomes(stage.read(), inputs.table("raw_aqi"))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged files into an empty raw table in strict mode, and return the envelope fields.

    An invalid file aborts the load with nothing appended. The invalid files are then listed
    and the load is retried without them, using the same parsed snapshot.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    with inputs.stage() as stage, load.examine(stage.blocks()) as files:
        try:
            load.commit(warehouse, files, load.OnError.ABORT_LOAD)
        except BadDataError:
            load.commit(warehouse, files.filter("NOT is_bad"), load.OnError.ABORT_LOAD)
    stored_record_count = documents.record_count("json_data").alias("records_kept")
    return warehouse.raw_aqi.read().select(
        "id", *_ENVELOPE_COLUMNS, stored_record_count
    )


def bronze_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid files that have not been loaded yet to an existing raw table.

    A file counts as loaded if a row matches both its name and checksum, so a modified file
    is reloaded. Returns the whole table; ``old_id`` is null for new rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    import_raw(warehouse, inputs.table("raw_aqi"))
    old_id = F.when(F.col("id") <= RawLedger(warehouse).last_id, F.col("id"))
    load.load_files(warehouse, inputs.table("stage_files"))
    return warehouse.raw_aqi.read().select(
        "id", old_id.alias("old_id"), *_ENVELOPE_COLUMNS
    )


def bronze_hourly_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each clock hour's uploads as a single all-or-nothing run.

    Returns the load history, which shows how much data the abort-on-error policy blocks
    and which file caused each failure.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    load.load_files(warehouse, inputs.table("stage_files"), load.OnError.ABORT_HOUR)
    load.write_load_runs(warehouse)
    return warehouse.load_runs.read()


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the stage directory into the raw table with exactly-once semantics.

    Files arrive in batches, and the stream restarts from its checkpoint between batches.
    Invalid files are recorded in the file history. Returns the table's envelope fields.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    with inputs.empty_stage() as stage:
        for batch in split_into_batches(inputs.table("stage_files"), "last_modified"):
            stage.restore(batch)
            ingest.ingest_stage(warehouse, stage)
        ingest.ingest_missed_files(warehouse, stage)
    return warehouse.raw_aqi.read().select(*_ENVELOPE_COLUMNS)


def bronze_archive_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded documents after one day, and compact the raw table's files.

    Runs on a copy of the raw table. Returns every document with the table that now stores it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    import_raw(warehouse, inputs.table("raw_aqi"))
    archive_superseded(warehouse)
    checksum = F.md5("json_data").alias("document_md5")
    raw_df, archived_df = (
        table.read().select(
            "id",
            F.lit(name).alias("stored_in"),
            *_ENVELOPE_COLUMNS,
            AUDIT_COLUMNS[3],
            checksum
        )
        for name, table in (
            ("raw", warehouse.raw_aqi),
            ("archive", warehouse.raw_archive),
        )
    )
    return raw_df.union(archived_df)
