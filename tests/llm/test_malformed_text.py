"""Test that operators tolerate invalid UTF-8, which Spark string columns can contain."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.llm.decontamination import find_contamination
from airstrata.llm.html_extraction import extract_main_text
from airstrata.llm.licenses import scan_licenses
from airstrata.llm.queries import get_tokenizer_path
from airstrata.llm.secret_scan import redact_secrets
from airstrata.llm.simhash import fingerprint
from airstrata.llm.substring_dedup import remove_duplicate_substrings
from airstrata.llm.tokenization import encode
from airstrata.llm.toxicity import score_toxicity
from airstrata.llm.url_filter import NUM_HASH_BUCKETS, classify_urls

# The invalid bytes, insult and secret token are synthetic test data.
MALFORMED_UTF8 = b"http://caf\xe9/ You idiot. \xf0\x9f token=q7zp3m9t \xff Released under the MIT License."

OPERATORS = {
    "licenses": lambda df: scan_licenses(
        df.withColumns({"repository": F.lit("a"), "path": F.lit("b")})
    ),
    "toxicity": lambda df: score_toxicity(df).drop("text"),
    "simhash": lambda df: df.select("doc_id", fingerprint()),
    "secrets": lambda df: redact_secrets(df, "doc_id", "doc_id"),
    "decontamination": lambda df: find_contamination(
        df, df.filter("doc_id = 1").toDF("item_id", "text")
    ),
    "html": lambda df: extract_main_text(df.toDF("doc_id", "html")).drop("html"),
    "tokens": lambda df: encode(df, get_tokenizer_path()),
    "tokens in chunks": lambda df: encode(df, get_tokenizer_path(), chunk_size=32),
    "urls": lambda df: classify_urls(
        df.toDF("doc_id", "url"), np.ones(NUM_HASH_BUCKETS + 1)
    ).drop("url"),
}


@pytest.fixture(scope="module")
def documents(spark):
    def make_docs_df(*contents: bytes):
        df = spark.createDataFrame(
            list(enumerate(contents, 1)), "doc_id long, text binary"
        )
        return df.withColumn("text", F.col("text").cast("string")).coalesce(1)

    return make_docs_df


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(documents, name):
    docs_df = documents(
        MALFORMED_UTF8, MALFORMED_UTF8.decode(errors="replace").encode()
    )
    malformed_row, sanitized_row = OPERATORS[name](docs_df).drop("doc_id").collect()
    assert malformed_row == sanitized_row


def test_substring_dedup_compares_raw_bytes(documents):
    deduped_df = remove_duplicate_substrings(
        documents(MALFORMED_UTF8, b"\xfe" + MALFORMED_UTF8), min_bytes=20
    )
    assert sorted(deduped_df.select("doc_id", "kept").collect()) == [
        (1, MALFORMED_UTF8),
        (2, b"\xfe"),
    ]
