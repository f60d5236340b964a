"""Exact substring deduplication: keep only the first occurrence of each long byte string.

Building a suffix array over the whole corpus would shuffle many times its size, so suffixes
are partitioned by content instead. Each window of ``min_bytes`` bytes has an *anchor* (a
minimizer): the minimum hash of its n-grams. Equal windows therefore have equal anchors.
Adjacent windows usually share an anchor and form a *segment*.

1. Count the anchors. If an anchor occurs once, every window in its segment is unique.
2. Shuffle the remaining segments by anchor and sort their suffixes (``suffix_sort``).
   In each group of equal windows, all but the earliest are duplicates.
3. Remove the duplicate spans from their documents.

Segments are also deduplicated map-side, so a task doesn't reshuffle bytes it already emitted.
To avoid skew, windows with a very frequent anchor are partitioned by their own hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airstrata.llm.arrays import (
    HASH_BASE,
    PolynomialHasher,
    flatten_bytes,
    expand_ranges,
    find_run_starts,
)
from airstrata.llm.rows import (
    document_key,
    checkpoint_and_free_shuffles,
    get_unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from airstrata.llm.suffix_sort import sort_suffixes
from airstrata.operators.joins import null_safe_join

MIN_BYTES = 100
FREQUENT_ANCHOR_THRESHOLD = 2_000

_POSITION_BITS = 20
_WINDOWS_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**14
_MAX_CACHE_BYTES = 2**25

# A document segment. Null ``bytes`` marks a segment already known to be a duplicate.
_SEGMENT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "bytes": pa.binary(),
        **dict.fromkeys(["doc_id", "digest", "start", "end"], pa.int64()),
    }
)
_SPAN_SCHEMA = "doc_id long, digest long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    frequent_anchor_threshold: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add ``removed`` (maximal duplicate spans) and ``kept`` (the remaining bytes) to ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that
    also occurs earlier, either under a smaller ``doc_id`` or in the same text. Substrings may
    overlap, never cross documents, and are matched against the original input. ``kept`` is
    binary because a span can end mid-character. Spans have a ``start`` and an exclusive ``end``.

    Null text is treated as empty. Duplicate rows count as one document and get the same result,
    while different texts with the same id are ordered by hash. Rows with a null id cannot be
    ordered, so they are left intact and do not affect other rows.
    """
    key_col = get_unused_column_name(docs, "key")
    spans_col = get_unused_column_name(docs, "spans")
    duplicate_spans = (
        find_duplicate_spans(docs, min_bytes, frequent_anchor_threshold)
        .groupBy(F.struct("doc_id", "digest").alias(key_col))
        .agg(F.flatten(F.collect_set(F.array("start", "end"))).alias(spans_col))
    )
    joined = docs.withColumn(key_col, document_key()).join(
        checkpoint_and_free_shuffles(duplicate_spans), key_col, "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start long, end long>>"
    )
    return with_struct_fields(
        joined, remove_spans_udf(text_or_empty().cast("binary"), spans_col)
    ).drop(key_col, spans_col)


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    frequent_anchor_threshold: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return the unmerged spans ``remove_duplicate_substrings`` removes, by ``document_key``."""
    if not 0 < min_bytes <= 2**_POSITION_BITS - _WINDOWS_PER_BATCH:
        raise ValueError(f"min_bytes is out of range: {min_bytes}")
    texts = (
        docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes))
        .select(
            document_key().alias("key"), F.col("text").cast("binary").alias("bytes")
        )
        .select("key.*", "bytes")
    )
    anchors = texts.select("doc_id", "bytes").mapInArrow(
        partial(_extract_anchors, min_bytes=min_bytes), "doc_id long, anchor long"
    )
    shared_anchors = anchors.groupBy("anchor").count().filter("count > 1")
    anchors_by_doc = (
        null_safe_join(anchors, shared_anchors, ["anchor"])
        .groupBy("doc_id")
        .agg(
            F.collect_set("anchor").alias("shared"),
            F.collect_set(
                F.when(F.col("count") >= frequent_anchor_threshold, F.col("anchor"))
            ).alias("hot"),
        )
    )
    return (
        texts.join(checkpoint_and_free_shuffles(anchors_by_doc), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_emit_segment_batches, min_bytes=min_bytes),
            f"bucket long, bytes binary, {_SPAN_SCHEMA}",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_duplicates_in_buckets, min_bytes=min_bytes), _SPAN_SCHEMA
        )
    )


def split_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, hasher: PolynomialHasher
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays with the text index, start, end and anchor of each segment in ``data``.

    Two equal windows have anchors at different positions, so they fall in different segments.
    """
    ngram_length = (min_bytes + 2) // 3
    start_limits = offsets[1:] - min_bytes + 1
    split_points = np.union1d(offsets, start_limits)
    positions = np.arange(_WINDOWS_PER_BATCH + min_bytes, dtype=np.uint64)
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        batch_data = data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1
        ]
        hashes = hasher.prefixes(batch_data).sliding(ngram_length) * np.uint64(
            HASH_BASE
        )
        # Pack the position into the low bits so ties resolve to the leftmost minimum hash.
        packed = hashes >> _POSITION_BITS << _POSITION_BITS | positions[: len(hashes)]
        minimizers = _sliding_minimum(packed, min_bytes - ngram_length + 1)
        low, high = np.searchsorted(
            split_points, [batch_start, batch_start + len(minimizers)]
        )
        starts = np.union1d(
            find_run_starts(minimizers) + batch_start, split_points[low:high]
        )
        ends = np.append(starts[1:], batch_start + len(minimizers)) + min_bytes - 1
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts < start_limits[text_indices]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        anchors = hashes[minimizers[starts - batch_start] & (2**_POSITION_BITS - 1)]
        yield text_indices, starts - offsets[text_indices], ends - offsets[
            text_indices
        ], anchors.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    for batch in batches:
        segment_batches = split_segments(
            *flatten_bytes(batch["bytes"]), min_bytes, hasher
        )
        while buffered := list(islice(segment_batches, 32)):
            text_indices, _, _, anchors = map(np.concatenate, zip(*buffered))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(text_indices), "anchor": anchors}
            )


def _emit_segment_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    segments = _deduplicate_segments(
        _find_candidate_segments(batches, min_bytes), min_bytes
    )
    while rows := list(islice(segments, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_SEGMENT_SCHEMA)


def _find_candidate_segments(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple]:
    """Yield the segments whose anchor occurs more than once."""
    hasher = PolynomialHasher()
    for batch in batches:
        segment_batches = split_segments(
            *flatten_bytes(batch["bytes"]), min_bytes, hasher
        )
        rows = chain.from_iterable(
            zip(*(column.tolist() for column in columns)) for columns in segment_batches
        )
        for text_index, doc_segments in groupby(rows, itemgetter(0)):
            doc_id, digest, text = (
                batch[c][text_index].as_py() for c in ("doc_id", "digest", "bytes")
            )
            shared_anchors = set(batch["shared"][text_index].values.to_numpy().tolist())
            hot_anchors = set(batch["hot"][text_index].as_py())
            for _, start, end, anchor in doc_segments:
                if anchor in hot_anchors:
                    for position in range(start, end - min_bytes + 1):
                        window = text[position : position + min_bytes]
                        bucket = xxh64_intdigest(window) >> 1
                        yield bucket, window, doc_id, digest, position, position + min_bytes
                elif anchor in shared_anchors:
                    yield anchor, text[start:end], doc_id, digest, start, end


def _deduplicate_segments(segments: Iterable[tuple], min_bytes: int) -> Iterator[tuple]:
    """Drop the bytes of segments already emitted at an earlier position and merge their spans."""
    seen = {}
    capacity = _MAX_CACHE_BYTES // (2 * min_bytes + 200)
    for (doc_id, digest), doc_segments in groupby(segments, itemgetter(2, 3)):
        duplicate_spans = []
        for segment in doc_segments:
            _, content, _, _, start, end = segment
            position = (doc_id, digest, start)
            first_position = seen.get(content)
            if first_position is None or position < first_position:
                if len(seen) > capacity:
                    seen.clear()
                seen[content] = position
                yield segment
            elif position > first_position:
                if (
                    duplicate_spans
                    and duplicate_spans[-1][0] <= start <= duplicate_spans[-1][1]
                ):
                    duplicate_spans[-1][1] = max(duplicate_spans[-1][1], end)
                else:
                    duplicate_spans.append([start, end])
        yield from (
            (doc_id, None, doc_id, digest, start, end) for start, end in duplicate_spans
        )


def _find_duplicates_in_buckets(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans by sorting the suffixes of a few complete buckets at a time."""
    hasher = PolynomialHasher()
    pending = _SEGMENT_SCHEMA.empty_table()
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null()).drop_columns(["bucket", "bytes"])
        pending = pa.concat_tables(
            [pending, pa.table(batch.drop_null()).cast(_SEGMENT_SCHEMA)]
        )
        last_bucket_start = find_run_starts(pending["bucket"].to_numpy()).max(initial=0)
        if last_bucket_start:
            yield _find_duplicates_in_segments(
                pending[:last_bucket_start], min_bytes, hasher
            )
            pending = pending[last_bucket_start:]
    if pending.num_rows:
        yield _find_duplicates_in_segments(pending, min_bytes, hasher)


def _find_duplicates_in_segments(
    segments: pa.Table, min_bytes: int, hasher: PolynomialHasher
) -> pa.RecordBatch:
    """Return the spans of all windows that duplicate an earlier window in ``segments``.

    Only the earliest of a set of identical segments is suffix-sorted; the rest are duplicates
    in full. Duplicate rows can emit the same position several times, which counts only once.
    """
    segments = segments.sort_by(
        [(name, "ascending") for name in ("doc_id", "digest", "start")]
    )
    ids, digests, starts, ends = (
        segments[name].to_numpy() for name in _SEGMENT_SCHEMA.names[2:]
    )
    # Pack the document's local index and the byte offset into one sortable integer.
    positions = (
        np.cumsum((ids != np.roll(ids, 1)) | (digests != np.roll(digests, 1))) << 32
        | starts
    )
    content_ids = pc.dictionary_encode(
        segments["bytes"].combine_chunks()
    ).indices.to_numpy()
    first_rows = np.unique(content_ids, return_index=True)[1]
    unique_rows = np.sort(first_rows)
    duplicate_rows = np.flatnonzero(positions > positions[first_rows[content_ids]])

    data, offsets = flatten_bytes(segments["bytes"].take(unique_rows).combine_chunks())
    duplicate_offsets = _find_duplicate_windows(
        data, offsets, positions[unique_rows], min_bytes, hasher
    )
    run_starts = find_run_starts(duplicate_offsets - np.arange(len(duplicate_offsets)))
    segment_indices = (
        np.searchsorted(offsets, duplicate_offsets[run_starts], side="right") - 1
    )

    span_starts = (
        starts[unique_rows[segment_indices]]
        + duplicate_offsets[run_starts]
        - offsets[segment_indices]
    )
    span_ends = (
        span_starts + np.diff(run_starts, append=len(duplicate_offsets)) + min_bytes - 1
    )
    rows = np.concatenate([duplicate_rows, unique_rows[segment_indices]])
    return pa.record_batch(
        {
            "doc_id": ids[rows],
            "digest": digests[rows],
            "start": np.concatenate([starts[duplicate_rows], span_starts]),
            "end": np.concatenate([ends[duplicate_rows], span_ends]),
        }
    )


def _find_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    min_bytes: int,
    hasher: PolynomialHasher,
) -> np.ndarray:
    """Return the sorted offsets in ``data`` of windows that also occur at an earlier position."""
    _, window_starts = expand_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    suffixes, equals_previous = sort_suffixes(data, window_starts, min_bytes, hasher)
    suffix_positions = (
        suffixes + np.repeat(positions - offsets[:-1], np.diff(offsets))[suffixes]
    )
    first_positions = suffix_positions[~equals_previous][
        np.cumsum(~equals_previous) - 1
    ]
    return np.sort(suffixes[suffix_positions > first_positions])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, given as a flat list of alternating starts and ends."""

    def remove_from_text(
        text: pa.Scalar, text_spans: pa.Scalar
    ) -> tuple[bytes, list[tuple[int, int]]]:
        content = text.as_py()
        if not text_spans.is_valid:
            return content, []
        # With starts and ends sorted independently, a gap is any start past the previous end.
        starts, ends = np.sort(text_spans.values.to_numpy().reshape(-1, 2), axis=0).T
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        kept_slices = (
            content[low:high] for low, high in zip([0, *ends], [*starts, len(content)])
        )
        return b"".join(kept_slices), list(zip(starts, ends))

    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"kept": pa.binary(), "removed": pa.list_(span_type)})
    return pa.array(list(map(remove_from_text, texts, spans)), result_type)
