"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airstrata.sources.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airstrata-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        SharedPath(spark, path).discard()


def snapshot(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table, deleted when the context exits.

    Unlike a checkpoint, the table supports column pruning on each read.
    """
    return joint_snapshot([df])


@contextmanager
def joint_snapshot(parts: Iterable[DataFrame]) -> Iterator[DataFrame]:
    """Materialize the union of one or more ``parts`` as a single ``snapshot``.

    Each DataFrame is written before the next is planned.
    """
    parts = iter(parts)
    first_df = next(parts)
    with temporary_folder(first_df.sparkSession, "snapshot") as path:
        first_df.write.parquet(path)
        for part_df in parts:
            part_df.write.parquet(path, mode="append")
        yield first_df.sparkSession.read.schema(first_df.schema).parquet(path)
