"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated first, so a group of exact copies costs as much as one document.
The top levels of each tree are fitted on a sample, and their leaves define the shards. A
fingerprint is stored in one shard per tree and sent as a query to the shards that its search
radius overlaps. Each shard builds its own subtree and emits a spanning forest of its edges
rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airstrata.llm.arrays import find_run_starts
from airstrata.llm.rows import (
    broadcast_object,
    document_key,
    make_text_udf,
    checkpoint_and_free_shuffles,
    get_unused_column_name,
)
from airstrata.llm.vantage_tree import BITS, Metric, VantageTree, build_forest_metrics
from airstrata.operators.components import find_connected_components
from airstrata.operators.joins import null_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

TREES = 2
SHARD_ROWS = 2**14
MAX_SAMPLE_ROWS = 2**21
_SAMPLE_ROWS_PER_SHARD = 64
_LEAF_ROWS = 16
_SHINGLES_PER_BATCH = 2**15


def hash_shingles(text: str, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of the word shingles in ``text``, in batches.

    A text with fewer than ``shingle_words`` words is a single shingle. Words are split on
    ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)).size:
        yield batch


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a long: the bits set in over half its shingle hashes."""

    def simhash(text: str) -> int:
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        for hashes in hash_shingles(text, shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()

    return make_text_udf(simhash, "long")("text")


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null texts and texts with no words get
    fingerprint 0, which is matched like any other. Duplicate rows get the same result. Rows with
    a null id are matched too; ``component_id`` is null only if every id in the group is null.
    """
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    return members_df.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties are broken by row content, so exactly one row per group is returned, unchanged.
    """
    key_col = get_unused_column_name(docs_df, "key")
    rank_col = get_unused_column_name(docs_df, "rank")
    members_df = _assign_groups(docs_df, shingle_words, max_distance)
    canonical_df = members_df.filter(F.col("key") == F.col("keeper")).select(
        F.col("key").alias(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        docs_df.withColumns(
            {
                key_col: document_key(),
                rank_col: F.xxhash64(F.struct("*").cast("string")),
            }
        )
        .join(canonical_df, key_col, "left_semi")
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_trees: int = TREES,
    shard_rows: int = SHARD_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct ``fingerprint`` values that yield the same
    connected components as all pairs within Hamming distance ``max_distance``.

    Shard boundaries are fitted on a sample of at most ``max_sample_rows`` fingerprints. A shard
    stores up to about ``shard_rows``, exceeding that only once the sample reaches its limit.
    Sampling affects only the partitioning, never the resulting components.
    """
    count = fingerprints_df.count()
    stride = max(shard_rows // _SAMPLE_ROWS_PER_SHARD, count // max_sample_rows + 1)
    sampled_df = fingerprints_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
    )
    sample = _to_uint64(
        sampled_df.select("fingerprint").limit(max_sample_rows).toArrow()[0]
    )
    metrics = build_forest_metrics(max_distance, n_trees)
    routing_trees = broadcast_object(
        fingerprints_df.sparkSession,
        [
            VantageTree(sample, metric, max_distance, _SAMPLE_ROWS_PER_SHARD)
            for metric in metrics
        ],
    )
    return (
        fingerprints_df.select("fingerprint")
        .mapInArrow(
            lambda batches: _route_to_shards(batches, routing_trees.value),
            "shard long, is_guest boolean, fingerprint long",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_guest", "fingerprint")
        .mapInArrow(
            lambda batches: _find_shard_edges(batches, metrics, max_distance),
            "a long, b long",
        )
    )


def _assign_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key, ``keeper``."""
    members_df = checkpoint_and_free_shuffles(
        docs_df.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    distinct_df = checkpoint_and_free_shuffles(
        members_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components_df = find_connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    )
    assigned_df = distinct_df.join(
        components_df, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "key", F.coalesce("root", "fingerprint").alias("root"))
    canonical_df = assigned_df.groupBy("root").agg(min_key.alias("keeper"))
    mapping_df = null_safe_join(assigned_df, canonical_df, ["root"]).select(
        "fingerprint", "keeper"
    )
    return members_df.join(mapping_df, "fingerprint")


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], routing_trees: Sequence[VantageTree]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its home shard, and as a query to other shards it overlaps.

    Query rows are flagged with ``is_guest``. Two neighbours overlap each other's shards, so it
    is enough to query only lower-numbered shards.
    """
    for batch in batches:
        points = _to_uint64(batch["fingerprint"])
        for tree_index, tree in enumerate(routing_trees):
            home_leaves = tree.home_leaves(points)
            for indices, leaves in tree.overlapped_leaves(points):
                should_route = leaves <= home_leaves[indices]
                indices = indices[should_route]
                leaves = leaves[should_route]
                yield pa.record_batch(
                    {
                        "shard": leaves * len(routing_trees) + tree_index,
                        "is_guest": leaves != home_leaves[indices],
                        "fingerprint": points[indices].view(np.int64),
                    }
                )


def _find_shard_edges(
    batches: Iterable[pa.RecordBatch], metrics: Sequence[Metric], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges by indexing one shard at a time in memory and streaming its query rows."""
    for shard, shard_runs in groupby(_iter_shard_runs(batches), key=lambda run: run[0]):
        forest = None
        for is_query, runs in groupby(shard_runs, key=lambda run: run[1]):
            arrays = (points for _, _, points in runs)
            if not is_query:
                shard_points = np.concatenate(list(arrays))
                metric = metrics[shard % len(metrics)]
                forest = _SpanningForest(
                    VantageTree(shard_points, metric, max_distance, _LEAF_ROWS)
                )
            elif forest:
                yield from map(forest.attach, arrays)
        if forest:
            yield forest.stored_links()


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(shard, is_guest, fingerprints)`` per run of rows with the same shard and flag."""
    for batch in batches:
        run_keys = 2 * batch["shard"].to_numpy() + batch["is_guest"].to_numpy(
            zero_copy_only=False
        )
        starts = find_run_starts(run_keys)
        for start, points in zip(
            starts, np.split(_to_uint64(batch["fingerprint"]), starts[1:])
        ):
            yield *divmod(int(run_keys[start]), 2), points


class _SpanningForest:
    """Union-find over one shard's points, including connections made through query points."""

    def __init__(self, tree: VantageTree):
        self._tree = tree
        self._roots = np.arange(len(tree.points))
        self._connect(tree.points)

    def attach(self, queries: np.ndarray) -> pa.RecordBatch:
        """Union each query's neighbours and return one edge per query that has any."""
        first_matches = self._connect(queries)
        has_match = first_matches < len(self._roots)
        return _to_edge_batch(
            queries[has_match], self._tree.points[first_matches[has_match]]
        )

    def stored_links(self) -> pa.RecordBatch:
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return _to_edge_batch(
            self._tree.points[non_roots], self._tree.points[self._roots[non_roots]]
        )

    def _connect(self, queries: np.ndarray) -> np.ndarray:
        """Union each query's neighbours and return its lowest neighbour index."""
        first_matches = np.full(len(queries), len(self._roots))
        for query_ids, match_ids in self._tree.neighbours(queries):
            previous = first_matches[query_ids]
            np.minimum.at(first_matches, query_ids, match_ids)
            self._unite(
                match_ids,
                np.where(
                    previous < len(self._roots), previous, first_matches[query_ids]
                ),
            )
        return first_matches

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents


def _to_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
