"""Access to the stage, the landing folder for plain or gzipped JSON files from feeds.

Each staged file is a row with ``file_name`` (path relative to the folder), ``last_modified``
(upload time in the session time zone) and ``content`` (raw bytes).

The upload time is normally the file's modification time. Object stores don't allow setting
it, so files restored from an archive encode their original upload time in the file name.
On read, that timestamp is parsed and stripped from the name.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from airstrata.session import changed_settings
from airstrata.sources import stage_tasks
from airstrata.sources.paths import SharedPath
from airstrata.sources.scratch import eager_checkpoint, temporary_folder
from airstrata.sources.table import Table

cloudpickle.register_pickle_by_value(stage_tasks)

FILE_COLUMNS = ("file_name", "last_modified", "content")
FILES_PER_BLOCK = 32
FILES_PER_BATCH = 50_000

_BYTES_PER_TASK = 256 * 2**20
_MAX_CONCURRENT_DELETES = 8
_ENTRY_SCHEMA = (
    "path STRING, is_folder BOOLEAN, size_bytes BIGINT, modified_millis BIGINT"
)
_BINARY_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Paths that Spark's file sources would treat as hidden, expand as a glob or fail to parse.
_HIDDEN_PATH_PATTERN = r"(^|/)[._]|_COPYING_$"
_SPARK_UNREADABLE_PATH_PATTERN = _HIDDEN_PATH_PATTERN + r"|[:*?\[\]{}\\]"
_TIMESTAMP_PATTERN = r"(?<![^/])@(\d{4}-\d\d-\d\dT\d{6}\.\d{6})@"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HHmmss.SSSSSS"


class Stage:
    """A stage folder on a local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, folder: str, block_files: int = FILES_PER_BLOCK
    ):
        self.spark = spark
        self.block_files = block_files
        self._folder = SharedPath(spark, folder)
        self.uri = self._folder.uri()

    def listing(self) -> DataFrame:
        """List the ``path``, ``file_name``, ``last_modified`` and ``size_bytes`` of every file.

        The tree is traversed breadth-first, distributing each level's folders across tasks.
        Spark's built-in file sources would hold the entire listing on the driver, and skip empty
        files and names that start with a dot or an underscore.
        """
        folders_df = self.spark.range(0, 1, 1, 1).selectExpr("'' AS path")
        file_dfs = []
        while True:
            observation = Observation()
            entries_df = folders_df.mapInArrow(
                partial(stage_tasks.list_folders, self.uri), _ENTRY_SCHEMA
            )
            level_df = eager_checkpoint(
                entries_df.observe(
                    observation, F.count_if("is_folder").alias("folders")
                )
            )
            file_dfs.append(level_df.filter("NOT is_folder"))
            if not observation.get["folders"]:
                break
            folders_df = self._spread(level_df.filter("is_folder").select("path"))
        files_df = reduce(DataFrame.union, file_dfs)
        identity_columns = _identity_columns(
            F.col("path"), F.timestamp_millis("modified_millis")
        )
        return files_df.select("path", *identity_columns, "size_bytes")

    def read(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read all files, applying ``transform`` to each block before the union."""
        return reduce(DataFrame.union, map(transform, self.blocks()))

    def blocks(self, listing_df: DataFrame | None = None) -> Iterator[DataFrame]:
        """Yield the files in ``listing_df`` (default: all files) as one or more DataFrames.

        Spark's ``binaryFile`` source resolves every path on the driver and uses one task per 32
        small files, so it is only used for up to ``block_files`` files. Larger listings, and
        paths it can't open, are read directly in executor tasks. Empty files aren't opened.
        """
        files_df = self.listing() if listing_df is None else listing_df
        is_empty = F.col("size_bytes") == 0
        has_unsupported_path = F.col("path").rlike(_SPARK_UNREADABLE_PATH_PATTERN)
        is_spark_readable = ~is_empty & ~has_unsupported_path
        needs_fallback = ~is_empty & has_unsupported_path
        readable_count, total_bytes, fallback_bytes = files_df.select(
            F.count_if(is_spark_readable),
            F.sum("size_bytes"),
            F.sum(F.when(needs_fallback, F.col("size_bytes"))),
        ).first()
        if readable_count > self.block_files:
            yield self._open_in_tasks(files_df, total_bytes)
            return
        empty_files_df = (
            files_df.filter(is_empty)
            .withColumn("content", F.lit(b""))
            .select(*FILE_COLUMNS)
        )
        yield self._open(
            files_df.filter(is_spark_readable).select("path").collect()
        ).union(empty_files_df.coalesce(1))
        if fallback_bytes:
            yield self._open_in_tasks(files_df.filter(needs_fallback), fallback_bytes)

    def small_file_settings(self) -> dict[str, str]:
        """Return settings that avoid Spark's default of a task per file listed and per 32 read."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
            "spark.sql.files.openCostInBytes": "128k",
        }

    def stream(self, max_files: int = FILES_PER_BATCH) -> DataFrame:
        """Stream files as they arrive, regardless of age, up to ``max_files`` per micro-batch.

        Spark's file source skips empty and hidden files, and tracks every path it has seen.
        For a stage that retains more than a few thousand files, use ``logged_stream`` instead.
        """
        self._folder.make_folder()
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        reader = reader.option("maxFilesPerTrigger", max_files)
        return self._as_staged(reader.load(self.uri))

    def logged_stream(self, log_folder: str) -> DataFrame:
        """Record new files in the log at ``log_folder``, then stream the logged files.

        Unlike ``stream``, this tracks seen paths in a table and lists and reads files on the
        executors, so no single process holds them all. Empty and hidden files are still skipped,
        as are files deleted before their micro-batch runs. Call again to pick up later arrivals.
        """
        listing_df = self.listing()
        log_table = Table(self.spark, log_folder, listing_df.schema.toNullable())
        eligible_df = listing_df.filter(
            (F.col("size_bytes") > 0) & ~F.col("path").rlike(_HIDDEN_PATH_PATTERN)
        )
        new_files_df = eager_checkpoint(
            eligible_df.join(log_table.read(), "path", "left_anti")
        )
        log_table.append(new_files_df)
        total_bytes = new_files_df.agg(F.sum("size_bytes")).first()[0] or 0
        reader = self.spark.readStream.schema(log_table.schema)
        log_stream_df = reader.parquet(log_folder, recursiveFileLookup=True)
        return self._open_in_tasks(log_stream_df, total_bytes, missing_ok=True).filter(
            "content IS NOT NULL"
        )

    def restore(self, files_df: DataFrame) -> int:
        """Write archived files back to the stage and return the number written."""
        counts_df = self._spread(
            files_df.select(*FILE_COLUMNS), "file_name"
        ).mapInArrow(partial(stage_tasks.write_files, self.uri), "files BIGINT")
        return counts_df.agg(F.sum("files")).first()[0] or 0

    def _open(self, files: Iterable[Row]) -> DataFrame:
        uris = [f"{self.uri.rstrip('/')}/{file.path}" for file in files]
        reader = self.spark.read.format("binaryFile").schema(_BINARY_SCHEMA)
        with changed_settings(self.spark, self.small_file_settings()):
            return self._as_staged(reader.load(uris, recursiveFileLookup=True))

    def _open_in_tasks(
        self, listing_df: DataFrame, total_bytes: int, missing_ok: bool = False
    ) -> DataFrame:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK + 1,
        )
        files_df = listing_df.repartition(num_partitions, "path").mapInArrow(
            partial(stage_tasks.read_files, self.uri, missing_ok=missing_ok),
            StructType([*listing_df.schema, StructField("content", BinaryType())]),
        )
        return files_df.select(*FILE_COLUMNS)

    def _as_staged(self, binary_files_df: DataFrame) -> DataFrame:
        relative_path = F.substr("path", F.lit(len(self.uri.rstrip("/")) + 2))
        identity_columns = _identity_columns(relative_path, F.col("modificationTime"))
        return binary_files_df.select(*identity_columns, "content")

    def _spread(self, df: DataFrame, key: str = "path") -> DataFrame:
        """Repartition across all cores regardless of size, as each row costs a storage request."""
        return df.repartition(self.spark.sparkContext.defaultParallelism, key)


@contextmanager
def temporary_stage(spark: SparkSession) -> Iterator[Stage]:
    """Yield an empty stage in a new scratch folder that is deleted on exit.

    Deletes are I/O-bound and the driver would run them sequentially, so executors first delete
    the files in parallel. That step is skipped if the ``with`` block raises.
    """
    with temporary_folder(spark, "stage") as folder:
        stage = Stage(spark, folder)
        uri = stage.uri

        def delete_files(batches: stage_tasks.Batches) -> stage_tasks.Batches:
            filesystem, root = stage_tasks.resolve_filesystem(uri)

            def delete_chunk(paths: list[str]) -> None:
                for path in paths:
                    # A previous task attempt may have already deleted this file.
                    with suppress(FileNotFoundError):
                        filesystem.delete_file(f"{root}/{path}")

            with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
                for batch in batches:
                    paths = batch["path"].to_pylist()
                    chunks = (
                        paths[i::_MAX_CONCURRENT_DELETES]
                        for i in range(_MAX_CONCURRENT_DELETES)
                    )
                    list(pool.map(delete_chunk, chunks))
                    yield batch

        yield stage
        paths_df = stage._spread(stage.listing().select("path"))
        paths_df.mapInArrow(delete_files, paths_df.schema).count()


def decompressed_content() -> Column:
    """Return a staged file's bytes, decompressed if named ``*.gz``, or null if that fails."""
    is_gzip = F.col("file_name").endswith(".gz")
    content = F.col("content")
    gunzip_udf = F.arrow_udf(stage_tasks.gunzip, "binary")
    # Spark evaluates Python UDFs on every row, so pass null to avoid serializing plain files.
    return F.when(is_gzip, gunzip_udf(F.when(is_gzip, content))).otherwise(content)


def _identity_columns(path: Column, modified_time: Column) -> list[Column]:
    """Build ``file_name`` and ``last_modified``, decoding them from the path if it is timestamped."""
    timestamp_str = F.nullif(F.regexp_extract(path, _TIMESTAMP_PATTERN, 1), F.lit(""))
    restored_name = F.url_decode(
        F.regexp_replace(
            path, f"{_TIMESTAMP_PATTERN}|{stage_tasks.NAME_SPLIT_MARKER}", ""
        )
    )
    restored_time = F.to_timestamp_ntz(timestamp_str, F.lit(_TIMESTAMP_FORMAT))
    return [
        F.when(timestamp_str.isNull(), path)
        .otherwise(restored_name)
        .alias("file_name"),
        F.coalesce(restored_time, modified_time.cast("timestamp_ntz")).alias(
            "last_modified"
        ),
    ]
