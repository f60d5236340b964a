"""Clean and tokenize raw documents for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including any extra ones. All stages return an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import decontamination, secret_scan, simhash, tokenization, toxicity
from airstrata.llm.queries import get_tokenizer_path, fit_toxicity_model
from airstrata.llm.rows import read_table
from airstrata.sources.paths import SharedPath
from airstrata.sources.scratch import new_scratch_path

# Completion marker for stage output. Spark's _SUCCESS marker may be disabled on a cluster.
_FINISHED = "_FINISHED"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows get the same result."""
    return toxicity.drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate within a SimHash Hamming distance of 3, keeping the lowest ID per group.

    Null and empty texts form one group, as do exact duplicate rows.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live credentials with a placeholder and recompute ``n_chars``. No rows are dropped.

    Each ``source`` is treated as an owner, and each ``lang`` within it as a repository.
    Rows with null text are unchanged.
    """
    redacted_df = secret_scan.redact_secrets(docs, owner="source", repository="lang")
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check.

    Null text produces null ``token_ids``; empty text produces an empty array.
    """
    encoded_df = tokenization.encode(docs, get_tokenizer_path())
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output goes to a new shared scratch directory or to ``work_folder``, which must be used for
    only one corpus. Rerunning with the same ``work_folder`` resumes an interrupted run after its
    last completed stage. Incomplete output is ignored but not deleted.
    """
    output_dir = work_folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempts = f"{output_dir.rstrip('/')}/{name}"
        path = _find_completed_output(spark, attempts) or _write_stage_output(
            stage(spark, docs, sf_dir), attempts
        )
        docs = spark.read.parquet(path)
    return docs


def _find_completed_output(spark: SparkSession, attempts: str) -> str | None:
    """Return the output path of a completed stage attempt, or None if there is none."""
    paths = (
        f"{attempts}/{name}" for name in sorted(SharedPath(spark, attempts).children())
    )
    return next(
        (path for path in paths if SharedPath(spark, f"{path}/{_FINISHED}").exists()),
        None,
    )


def _write_stage_output(df: DataFrame, attempts: str) -> str:
    path = f"{attempts}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    SharedPath(df.sparkSession, f"{path}/{_FINISHED}").write_bytes(b"")
    return path
