"""URL filtering with allow/block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on the hashed character n-grams of host and path. It
is fitted on a small labelled table and then applied to every row without a shuffle.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.base import alias_columns
from airstrata.llm.arrays import (
    PolynomialHasher,
    blocks,
    byte_lengths,
    expand_ranges,
    splitmix64,
)
from airstrata.llm.logistic import SparseRows, fit_logistic, sigmoid
from airstrata.llm.rows import text_or_empty

ALLOW = "allow"
BLOCK = "block"

MAX_TRAINING_ROWS = 20_000
NGRAM_LENGTHS = (3, 4, 5)
# The model has one weight per hash bucket, followed by the intercept.
NUM_HASH_BUCKETS = 2**18

_REG_PARAM = 0.01
_URL_BYTES_PER_BATCH = 2**18
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host_and_path() -> dict[str, Column]:
    """Extract the host and path that follow the first ``://`` in ``url``.

    The host is ASCII-lowercased and ends at ``/``, ``?`` or ``#``. The path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def fit_url_model(
    labelled_urls: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> np.ndarray:
    """Fit the classifier on the ``url`` and boolean ``blocked`` columns and return its weights.

    Uses at most ``max_rows`` distinct rows, sampled by hash. Unlabelled rows are ignored.
    If there are no labels, every URL scores 0.5 and is allowed.
    """
    sample = (
        labelled_urls.select(
            *alias_columns(extract_host_and_path()), F.col("blocked").cast("double")
        )
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("host", "path", "blocked"))
        .limit(max_rows)
        .toArrow()
    )
    features = _extract_features(sample["host"].to_pylist(), sample["path"].to_pylist())
    return fit_logistic(
        features,
        sample["blocked"].to_numpy(),
        np.zeros(NUM_HASH_BUCKETS + 1),
        _REG_PARAM,
    )


def classify_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify ``url``, adding ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule``
    is null and the URL is blocked when its score exceeds ``threshold``. Null or malformed URLs
    are classified with an empty host and path. Duplicate rows get the same result.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def predict_block_score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        margins = np.zeros(len(hosts))
        for batch in blocks(
            byte_lengths(hosts) + byte_lengths(paths), _URL_BYTES_PER_BATCH
        ):
            features = _extract_features(
                hosts[batch].to_pylist(), paths[batch].to_pylist()
            )
            margins[batch] = features.times(broadcast_weights.value)
        return pa.array(sigmoid(margins))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    predicted_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(extract_host_and_path())
        .withColumn("block_score", predict_block_score("host", "path"))
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("verdict", F.coalesce(*rule_verdicts, predicted_verdict))
    )


def _matches_rule(rule: Rule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _extract_features(hosts: Sequence[str], paths: Sequence[str]) -> SparseRows:
    num_rows = len(hosts)
    intercept = (
        np.arange(num_rows),
        np.full(num_rows, NUM_HASH_BUCKETS),
        np.ones(num_rows),
    )
    entries = [*_hash_ngrams(hosts, salt=1), *_hash_ngrams(paths, salt=2), intercept]
    return SparseRows(
        *map(np.concatenate, zip(*entries)), (num_rows, NUM_HASH_BUCKETS + 1)
    )


def _hash_ngrams(
    url_parts: Sequence[str], salt: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, bucket and value of each n-gram, normalized so long parts don't dominate."""
    padded_parts = [f"^{part}$" for part in url_parts]
    lengths = np.array([len(part) for part in padded_parts], np.int64)
    hashes = PolynomialHasher().prefixes(
        np.frombuffer("".join(padded_parts).encode("utf-32-le"), np.uint32)
    )
    for length in NGRAM_LENGTHS:
        rows, starts = expand_ranges(
            np.cumsum(lengths) - lengths, np.maximum(lengths - length + 1, 0)
        )
        ngram_hashes = splitmix64(
            splitmix64(hashes.between(starts, starts + length)) + np.uint64(salt)
        )
        values = (len(NGRAM_LENGTHS) * lengths[rows]) ** -0.5
        yield rows, (ngram_hashes % NUM_HASH_BUCKETS).astype(np.int64), values
