"""Corpus operators exposed as ``(spark, data_dir)`` queries with production settings.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Each query processes its entire input table.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import (
    decontamination,
    hamming_search,
    html_extraction,
    secret_scan,
    simhash,
    substring_dedup,
    tokenization,
    toxicity,
)
from airstrata.llm.rows import read_table, text_or_empty

QUERY_EVERY = 50
TOKENIZER_FILE = "piece_bpe_32k.model"
BASE_SECRET_KINDS = ("assign", "access", "hex")

# Brute-force DuckDB reference query for ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH signs AS (
    SELECT vec_id,
           list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS bits
    FROM embeddings
    WHERE len(embedding) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           len(list_filter(list_zip(q.bits, c.bits), lambda p: p[1] != p[2]))::INTEGER AS distance
    FROM signs q JOIN signs c ON len(q.bits) = len(c.bits)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank,
       vec_id, distance
FROM pairs
QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on ``docs_df``, excluding the held-out labels."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs_df, labels_df.filter(~is_held_out()))


def get_tokenizer_path() -> Path:
    """Return the path of the SentencePiece model under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the number of contributing clauses."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs_df, fit_toxicity_model(docs_df, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by sign-bit Hamming distance."""
    codes_df = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code")
    )
    queries_df = codes_df.filter(F.col("id") % QUERY_EVERY == 0)
    return hamming_search.find_nearest_codes(queries_df, codes_df).withColumnRenamed(
        "id", "vec_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each benchmark item found in each document."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest.

    ``source`` is treated as the owner and each (``source``, ``lang``) pair as a repository.
    ``spans`` lists every pattern match, plus a ``live`` entry for each value classified as live.
    """
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    secrets = F.col("secrets")

    def count_secrets(field: str, value: str) -> Column:
        return F.size(F.filter(secrets, lambda secret: secret[field] == value)).cast(
            "long"
        )

    def label_span(span: Column, order: Column, kind: Column) -> Column:
        label = F.concat_ws(":", kind, span["start"], span["end"])
        return F.struct(
            span["start"].alias("start"), order.alias("order"), label.alias("label")
        )

    def label_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: label_span(span, span["kind_order"], span["kind"])
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(spans)["label"], ",")

    base_spans = label_spans(
        F.filter(secrets, lambda secret: secret["kind"].isin(*BASE_SECRET_KINDS))
    )
    live_order = F.lit(len(secret_scan.SECRET_PATTERNS)).cast("long")
    live_spans = F.transform(
        secret_scan.live_secret_spans(secrets),
        lambda span: label_span(span, live_order, F.lit(secret_scan.LIVE)),
    )
    return secret_scan.find_secrets(docs_df, owner="source", repository="lang").select(
        "doc_id",
        *(count_secrets("kind", kind).alias(f"n_{kind}") for kind in BASE_SECRET_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.concat(label_spans(secrets), live_spans)).alias("spans"),
        F.size(live_spans).cast("long").alias("n_live"),
        count_secrets("verdict", secret_scan.EXAMPLE).alias("n_example"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a digest of the remaining text.

    A duplicate is a substring of at least 100 bytes that has occurred earlier.
    """
    deduped_df = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = tokenization.encode(docs_df, get_tokenizer_path())
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids"))
