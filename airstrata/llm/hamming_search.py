"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into ``m`` segments, with one hash table per segment. The tables are probed
in turn at radius 0, then at radius 1, and so on. After probe ``d`` (zero-based), every code
within Hamming distance ``d`` has been seen, since an unseen code exceeds the probed radius in
every segment. A query stops once its k-th verified distance is at most ``d``. See Norouzi,
Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (TPAMI 2014).

Codes are hash-partitioned into shards by id, so heavily duplicated codes do not cause skew.
Each query block is searched against every shard, which returns at most ``k`` rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.llm.arrays import (
    BucketIndex,
    flatten_bytes,
    flip_masks,
    expand_ranges,
    find_run_starts,
)
from airstrata.llm.rows import checkpoint_and_free_shuffles

SHARD_ROWS = 2**19
BLOCK_QUERIES = 2**15

_PROBES_PER_BATCH = 2**18
_NO_MATCH = np.iinfo(np.int64).max
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "code": pa.binary(),
        "id": pa.int64(),
        "distance": pa.int32(),
    }
)


def sign_code(vector_col: str) -> Column:
    """Quantize ``vector_col`` to a binary code with one bit per element, set if it is positive.

    Null and NaN elements map to 0, and the last byte is zero-padded. Returns null for a null
    vector.
    """

    def encode_hex_byte(offset: Column) -> Column:
        elements = {128 >> bit: F.get(vector_col, offset + bit) for bit in range(8)}
        bits = [
            F.when((x > 0) & ~F.isnan(x), mask).otherwise(0)
            for mask, x in elements.items()
        ]
        return F.lpad(F.hex(sum(bits)), 2, "0")

    size = F.array_size(vector_col)
    offsets = F.filter(
        F.sequence(F.lit(0), size, F.lit(8)), lambda offset: offset < size
    )
    return F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), ""))


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest codes per query as ``query_id``, ``rank``, ``id`` and ``distance``.

    Both inputs have the columns ``id`` (long) and ``code`` (binary). Ties are broken by smallest
    id, and self-matches are included. Only codes of the same length are compared, so a query
    returns fewer than ``k`` rows only if fewer such codes exist. Rows with a null id or a null
    or empty code are dropped, and both inputs are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_codes(queries)
    codes = _prepare_codes(codes)
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(codes.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .withColumn("length", F.octet_length("code"))
            .groupBy("shard", "block", "length")
        )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k)

    rank_window = Window.partitionBy("query_id", "code").orderBy("distance", "id")
    return (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(replicate_and_group(codes, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, "query_id long, code binary, id long, distance int")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "distance"
        )
        .filter(F.col("rank") <= k)
    )


def _prepare_codes(df: DataFrame) -> DataFrame:
    codes = df.select(F.col("id").cast("long"), F.col("code").cast("binary"))
    return checkpoint_and_free_shuffles(
        codes.filter("id IS NOT NULL AND octet_length(code) > 0").distinct()
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not shard.num_rows:
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    codes = _to_code_matrix(shard)
    candidate_rows = _limit_duplicates(codes, k)
    rows, distances = MultiIndex(codes[candidate_rows]).nearest(
        _to_code_matrix(queries), k
    )
    query_rows = queries.take(np.repeat(np.arange(queries.num_rows), rows.shape[1]))
    match_ids = shard["id"].take(candidate_rows[rows.ravel()])
    return pa.table(
        [query_rows["id"], query_rows["code"], match_ids, distances.ravel()],
        schema=_MATCH_SCHEMA,
    )


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return flatten_bytes(table["code"].combine_chunks())[0].reshape(table.num_rows, -1)


def _limit_duplicates(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` row indices per distinct code. Later copies cannot be in the top k."""
    group_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_ranks_in_runs(group_ids[order]) < k])


def _ranks_in_runs(values: np.ndarray) -> np.ndarray:
    starts = find_run_starts(values)
    return expand_ranges(np.zeros_like(starts), np.diff(starts, append=len(values)))[1]


class MultiIndex:
    """Hash tables over the segments of ``codes``, a byte matrix with one code per row.

    Each segment has about ``log2(rows)`` bits, giving roughly one code per bucket.
    """

    def __init__(self, codes: np.ndarray):
        self._rows = len(codes)
        self._bits = 8 * codes.shape[1]
        segment_bits = max(4, self._rows.bit_length())
        self._segments = np.array_split(
            np.arange(self._bits), math.ceil(self._bits / segment_bits)
        )
        self._words = _as_words(codes)
        self._tables = [
            BucketIndex(keys, np.arange(self._rows), 2 ** len(segment))
            for keys, segment in zip(self._segment_keys(codes), self._segments)
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest row indices and distances, breaking ties by row index."""
        words = _as_words(queries)
        keys = self._segment_keys(queries)
        # Encode matches as ``distance * rows + row`` so they sort by distance, then row index.
        top_k = np.full((len(queries), min(k, self._rows)), _NO_MATCH)
        active_queries = np.arange(len(queries))
        search_distance = 0
        while active_queries.size:
            radius, table_idx = divmod(search_distance, len(self._tables))
            for key_indices, rows in self._probe(
                table_idx, keys[table_idx][active_queries], radius
            ):
                query_indices = active_queries[key_indices]
                distances = np.bitwise_count(
                    words[query_indices] ^ self._words[rows]
                ).sum(1, np.int64)
                _merge_top_k(top_k, query_indices, distances * self._rows + rows)
            active_queries = active_queries[
                top_k[active_queries, -1] // self._rows > search_distance
            ]
            search_distance += 1
        return top_k % self._rows, top_k // self._rows

    def _probe(
        self, table_idx: int, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (key indices, row indices) whose segments differ by ``radius`` bits."""
        masks = flip_masks(len(self._segments[table_idx]), radius)
        batch_size = max(1, _PROBES_PER_BATCH // max(1, len(masks)))
        for start in range(0, len(keys), batch_size):
            probes = (keys[start : start + batch_size, None] ^ masks).ravel()
            for hits, rows in self._tables[table_idx].lookup(probes):
                yield start + hits // len(masks), rows

    def _segment_keys(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(position: int) -> np.ndarray:
            return (codes[:, position // 8] >> (position % 8) & 1).astype(np.int64)

        return [
            sum(
                get_bit(position) << shift
                for shift, position in enumerate(segment.tolist())
            )
            for segment in self._segments
        ]


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, matches: np.ndarray
) -> None:
    """Merge ``matches`` into the sorted rows of ``top_k`` in place, skipping duplicates."""
    is_better = matches < top_k[query_indices, -1]
    query_indices = query_indices[is_better]
    matches = matches[is_better]
    affected_queries = np.unique(query_indices)
    k = top_k.shape[1]
    query_indices = np.concatenate([query_indices, np.repeat(affected_queries, k)])
    matches = np.concatenate([matches, top_k[affected_queries].ravel()])
    order = np.lexsort((matches, query_indices))
    query_indices = query_indices[order]
    matches = matches[order]
    unique_indices = np.union1d(
        find_run_starts(query_indices), find_run_starts(matches)
    )
    query_indices = query_indices[unique_indices]
    matches = matches[unique_indices]
    ranks = _ranks_in_runs(query_indices)
    top_k[query_indices[ranks < k], ranks[ranks < k]] = matches[ranks < k]
