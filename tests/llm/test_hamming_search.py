import random

import duckdb
import numpy as np
import pytest

from airstrata.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from airstrata.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings

SCHEMA = "id long, code binary, shard string, distance string"


@pytest.mark.parametrize(
    ("rows", "width", "k"), [(1, 1, 3), (300, 1, 7), (3000, 8, 10), (90, 17, 99)]
)
def test_index_matches_brute_force(rows, width, k):
    rng = np.random.default_rng(rows)
    codes, queries = (rng.integers(0, 256, (n, width), np.uint8) for n in (rows, 40))
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    expected = np.argsort(distances, axis=1, kind="stable")[:, :k]
    actual_indices, actual_distances = MultiIndex(codes).nearest(queries, k)
    assert np.array_equal(actual_indices, expected)
    assert np.array_equal(
        actual_distances, np.take_along_axis(distances, expected, axis=1)
    )


def test_search_terminates_early_once_top_k_is_final(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (5000, 8), np.uint8)
    index, probed_radii = MultiIndex(codes), []
    probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probed_radii.append(args[2]) or probe(*args)
    )
    query = codes[:1] ^ np.array([1, 0, 0, 1, 0, 0, 0, 0], np.uint8)
    assert [result.item() for result in index.nearest(query, 1)] == [0, 2]
    assert probed_radii == [0, 0, 0]


def test_edge_cases_across_shards_and_blocks(spark):
    rng = random.Random(3)
    shared_code = rng.randbytes(8)
    rows = [(n, shared_code if n % 3 == 0 else rng.randbytes(8)) for n in range(400)]
    rows += [
        (7, rows[7][1]),
        (None, shared_code),
        (500, None),
        (501, b""),
        (502, b"a"),
        (503, b"b"),
    ]
    rows += [(504, rng.randbytes(300))]
    query_rows = rows[:20] + rows[-7:]

    def get_distinct_valid_rows(records):
        return {(n, code) for n, code in records if n is not None and code}

    expected = []
    for query_id, query in get_distinct_valid_rows(query_rows):
        candidates = [
            (n, int.from_bytes(code))
            for n, code in get_distinct_valid_rows(rows)
            if len(code) == len(query)
        ]
        ranked = sorted(
            ((int.from_bytes(query) ^ code).bit_count(), n) for n, code in candidates
        )
        expected += [
            (query_id, rank, n, d) for rank, (d, n) in enumerate(ranked[:5], 1)
        ]

    queries_df, codes_df = (
        spark.createDataFrame([(*row, "own", "own") for row in records], SCHEMA)
        for records in (query_rows, rows)
    )
    result_df = find_nearest_codes(
        queries_df, codes_df, k=5, shard_rows=30, block_queries=8
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_handles_empty_queries_or_codes(spark):
    df = spark.createDataFrame([(1, b"a", None, None)], SCHEMA)
    assert find_nearest_codes(df, df.limit(0)).collect() == []
    assert find_nearest_codes(df.limit(0), df).collect() == []


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 3.0], [], None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [row[0] for row in df.select(sign_code("v")).collect()] == [
        b"\x87\x80",
        b"",
        None,
    ]


def test_full_recall_on_sample_data(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == sorted(expected)
