"""Detect and remove documents that contain exact or near-duplicate benchmark items.

Each document is scanned with item-sized SimHash windows (``window_index``), and each
candidate is verified by its exact weighted similarity. A shingle shared by ``n`` distinct items,
such as part of a question template, has weight ``1 / (1 + ln n)``; all others have weight 1.

The corpus is never shuffled. The benchmark is broadcast in blocks based on estimated size,
and the corpus is scanned once per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.arrays import blocks, byte_lengths
from airstrata.llm.rows import broadcast_object, checkpoint_and_free_shuffles
from airstrata.llm.window_index import (
    BenchmarkItem,
    MatchConfig,
    WindowIndex,
    WordHasher,
    hash_shingles,
)
from airstrata.operators.joins import null_safe_join

BLOCK_BYTES = 64 * 2**20

_TEXT_BYTES_PER_BATCH = 2**20
_WORDS_PER_FETCH = 2**20
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each benchmark item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. The output columns are ``doc_id``,
    ``item_id``, ``first_word`` and ``similarity``.

    Matching ignores case, punctuation and whitespace. Exact word sequences are always detected;
    an edited copy is detected if one of its window fingerprints is within the Hamming radius.
    Only the best window is reported, with ties broken by earliest position.

    Null texts and texts shorter than a shingle never match, in either input. Duplicate items
    count once, duplicate documents produce duplicate rows, and null ids are preserved.
    """
    match_dfs = [
        docs.select("doc_id", column.alias("matches")).select(
            "doc_id", F.inline_outer("matches")
        )
        for column in _iter_match_columns(benchmark, config, block_bytes)
    ]
    return reduce(DataFrame.union, match_dfs).filter(F.col("similarity").isNotNull())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, leaving the other rows unchanged."""
    for block_idx, matches in enumerate(
        _iter_match_columns(benchmark, config, block_bytes)
    ):
        # Without the checkpoint, Spark would merge the filters and load all blocks into one worker.
        docs = (checkpoint_and_free_shuffles(docs) if block_idx else docs).filter(
            F.size(matches) == 0
        )
    return docs


def _iter_match_columns(
    benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> Iterator[Column]:
    """Yield an array column of matches in ``text`` per benchmark block, always at least one column."""
    if config.shingle_words < 2:
        raise ValueError("a shingle needs at least two words")
    spark = benchmark.sparkSession
    # Per item: up to 3 windows x 4 fingerprint segments x 4 bytes for each nearby segment value.
    index_bytes = (
        3 * 4 * 4 * sum(math.comb(16, n) for n in range(config.radius // 4 + 1))
    )
    items, buffered_bytes = [], 0
    for item in _iter_weighted_items(benchmark, config.shingle_words):
        item_bytes = index_bytes + item.words.nbytes + 100 * len(item.weights)
        if items and buffered_bytes + item_bytes > block_bytes:
            yield _matches(broadcast_object(spark, WindowIndex(items, config)))
            items, buffered_bytes = [], 0
        items.append(item)
        buffered_bytes += item_bytes
    yield _matches(broadcast_object(spark, WindowIndex(items, config)))


def _matches(index: Broadcast) -> Column:
    @F.arrow_udf("array<struct<item_id long, first_word long, similarity double>>")
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for texts in batches:
            matches = []
            for block in blocks(byte_lengths(texts), _TEXT_BYTES_PER_BATCH):
                matches += index.value.matches(*hasher.words(texts[block].to_pylist()))
            yield pa.array(matches, pa.list_(_MATCH_TYPE))

    return scan_batches(F.make_valid_utf8("text"))


def _iter_weighted_items(
    benchmark: DataFrame, shingle_words: int
) -> Iterator[BenchmarkItem]:
    """Yield weighted items that have at least one shingle, fetching one partition at a time."""

    @F.arrow_udf("words array<long>, shingles array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        words, offsets = WordHasher().words(texts.to_pylist())
        items = [words[start:end] for start, end in pairwise(offsets)]
        unique_shingles = [
            np.unique(hash_shingles(item, shingle_words)) for item in items
        ]
        columns = [
            pa.array([values.view(np.int64) for values in column], pa.list_(pa.int64()))
            for column in (items, unique_shingles)
        ]
        return pa.StructArray.from_arrays(columns, ["words", "shingles"])

    hashes = hash_texts(F.make_valid_utf8("text")).alias("hashes")
    unique_texts = checkpoint_and_free_shuffles(
        benchmark.select(F.col("item_id").cast("long"), hashes)
        .groupBy("hashes.words", "hashes.shingles")
        .agg(F.collect_set(F.struct("item_id")).alias("ids"))
        .withColumn("wording", F.xxhash64("words"))
    ).filter(F.size("shingles") > 0)
    text_shingles = unique_texts.select(
        "wording", F.explode("shingles").alias("shingle")
    )
    shared_shingles = text_shingles.groupBy("shingle").count().filter("count > 1")
    weight = 1 / (1 + F.ln("count"))
    shingle_weights = (
        null_safe_join(text_shingles, shared_shingles, ["shingle"])
        .groupBy("wording")
        .agg(F.collect_list(F.struct("shingle", weight)).alias("weights"))
    )
    weighted_texts = unique_texts.join(shingle_weights, "wording", "left").select(
        "ids", "words", "weights"
    )
    total_words = unique_texts.agg(F.sum(F.size("words"))).first()[0] or 0
    for row in weighted_texts.repartition(
        total_words // _WORDS_PER_FETCH + 1
    ).toLocalIterator():
        words = np.array(row.words, np.int64).view(np.uint64)
        weights = {shingle % 2**64: weight for shingle, weight in row.weights or ()}
        yield from (BenchmarkItem(item_id, words, weights) for (item_id,) in row.ids)
