"""Audits that inspect staged files without loading them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import RECENCY_COLUMNS, TIME_COLUMN
from airstrata.functions import clock
from airstrata.layers import bronze
from airstrata.operators.grouping import MergeableAggregate, with_group_totals
from airstrata.operators.joins import null_safe_join
from airstrata.sources.scratch import eager_checkpoint


def digests(files: DataFrame) -> DataFrame:
    """Replace each file's content with its size and checksums."""
    # MD5 collisions can be crafted, so duplicates are detected with SHA-256.
    digest = F.unhex(F.sha2("content", 256))
    return bronze.with_checksums(files).withColumn("digest", digest).drop("content")


def flag_duplicate_files(file_digests: DataFrame) -> DataFrame:
    """Flag byte-identical files in the output of ``digests``, keeping their size and checksum.

    The earliest upload counts as the first copy. A stalled source can fill the stage with
    identical files, so duplicates are counted without shuffling them into one partition. The
    files are read once, eagerly.
    """
    with_counts = with_group_totals(
        eager_checkpoint(file_digests),
        ["digest"],
        spread_by="file_name",
        copies=MergeableAggregate(F.sum, F.lit(1)),
        earliest=MergeableAggregate(F.min, F.struct("last_modified", "file_name")),
    )
    return with_counts.selectExpr(
        "file_name",
        "last_modified",
        "size_bytes",
        "md5",
        "copies",
        "file_name = earliest.file_name AS is_first_copy",
    )


def envelope_preview(files: DataFrame) -> DataFrame:
    """Preview the envelope fields a load would extract; missing or malformed ones are null."""
    return bronze.envelopes(files).drop("size_bytes", "md5", "json_data")


def find_file_problems(files: DataFrame) -> DataFrame:
    """Return one row per file and problem; those that don't abort a strict load are warnings."""
    problem_array = bronze.problem_list({**bronze.LOAD_PROBLEMS, **bronze.WARNINGS})
    problems = bronze.envelopes(files).select(
        "file_name", F.explode(problem_array).alias("problem")
    )
    return problems.withColumn(
        "aborts_load", F.col("problem").isin(*bronze.LOAD_PROBLEMS)
    )


def get_load_status(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each file name as 'loaded', 'rewritten' since loading, 'waiting' or 'not_staged'."""
    staged = bronze.with_checksums(files).selectExpr(
        "file_name", "md5", "true AS staged"
    )
    loads = raw.filter("_stg_file_name IS NOT NULL").selectExpr(
        "_stg_file_name AS file_name",
        "_stg_file_md5 AS md5",
        "false AS staged",
        "_copy_data_ts",
    )
    versions = (
        staged.unionByName(loads, allowMissingColumns=True)
        .groupBy("file_name", "md5")
        .agg(
            F.bool_or("staged").alias("staged"),
            F.count_if(~F.col("staged")).alias("loads"),
            F.max("_copy_data_ts").alias("last_copied"),
        )
    )
    status = (
        F.when(~F.bool_or("staged"), "not_staged")
        .when(F.sum("loads") == 0, "waiting")
        .when(F.bool_or(F.col("staged") & (F.col("loads") > 0)), "loaded")
        .otherwise("rewritten")
    )
    return versions.groupBy("file_name").agg(
        status.alias("status"),
        F.sum("loads").alias("times_loaded"),
        F.max("last_copied").alias("last_copied"),
    )


def predict_load_outcomes(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Dry-run a load into ``raw`` and return each file's outcome. The files are read eagerly.

    A file is 'skipped' if it is loaded already, 'bad', or 'superseded' by a later document for
    its reading time. Otherwise it 'adds' that time, or 'replaces' the raw row ``replaced_id``.
    """
    reading_time = F.when(F.size(bronze.problem_list()) == 0, F.col(TIME_COLUMN)).alias(
        TIME_COLUMN
    )
    loaded_files = raw.selectExpr(
        "_stg_file_name AS file_name", "_stg_file_md5 AS md5", "true AS loaded"
    )
    staged = eager_checkpoint(
        bronze.envelopes(files)
        .select("file_name", "last_modified", "md5", reading_time)
        .join(loaded_files.distinct(), ["file_name", "md5"], "left")
    )

    def recency_key(time_column: str, name_column: str) -> Column:
        return F.struct(
            F.col(time_column).alias("moment"), F.col(name_column).alias("name")
        )

    staged_key = recency_key("last_modified", "file_name")
    latest_pending = (
        staged.filter("loaded IS NULL")
        .groupBy(TIME_COLUMN)
        .agg(F.max(staged_key).alias("best"))
    )
    latest_loaded = raw.groupBy(TIME_COLUMN).agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("current")
    )
    current_key = recency_key("current._stg_file_load_ts", "current._stg_file_name")
    outcome = (
        F.when(F.col("loaded"), "skipped")
        .when(F.isnull(TIME_COLUMN), "bad")
        .when(staged_key < F.greatest("best", current_key), "superseded")
        .when(F.isnull("current"), "adds")
        .otherwise("replaces")
    )
    with_latest_pending = null_safe_join(staged, latest_pending, [TIME_COLUMN], "left")
    return (
        null_safe_join(with_latest_pending, latest_loaded, [TIME_COLUMN], "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "replaced_id", F.when(F.col("outcome") == "replaces", F.col("current.id"))
        )
        .select("file_name", TIME_COLUMN, "outcome", "replaced_id")
    )


def summarize_feed_health(files: DataFrame) -> DataFrame:
    """Summarize file counts, invalid files and delivery delay per feed and upload day.

    A feed is a top-level folder of the stage; files at the root have a null feed. A valid
    file's delay is measured from its reading time to its upload time.
    """
    is_valid = F.size(bronze.problem_list()) == 0
    uploads = bronze.envelopes(files).select(
        F.regexp_substr("file_name", F.lit(r"\A[^/]+(?=/)")).alias("feed"),
        clock.day("last_modified").alias("upload_day"),
        F.when(is_valid, F.col(TIME_COLUMN)).alias("delivered"),
        "last_modified",
        "size_bytes",
    )
    return uploads.groupBy("feed", "upload_day").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.count_if(F.isnull("delivered")).alias("bad_files"),
        F.count_distinct("delivered").alias("reading_times"),
        F.max(clock.seconds_between("delivered", "last_modified")).alias(
            "max_delay_seconds"
        ),
    )
