import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from airstrata.llm import simhash
from airstrata.llm.queries import near_duplicate_groups
from airstrata.llm.rows import read_table
from airstrata.llm.vantage_tree import VantageTree, build_forest_metrics
from tests.llm.texts import generate_text, replace_word


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = [
        "1" if 2 * votes.count("1") > len(hashes) else "0" for votes in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def find_close_pairs(points: list[int]) -> set[tuple[int, int]]:
    fingerprints = np.array(points, np.uint64)
    left, right = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    return {(points[a], points[b]) for a, b in zip(left, right)}


def find_component_roots(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_component_roots(
        fingerprints, find_close_pairs(list(set(fingerprints)))
    )
    min_doc_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[value]] = min(
                doc_id, min_doc_ids.get(roots[value], doc_id)
            )
    return [
        (doc_id, value, min_doc_ids.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def points() -> list[int]:
    """Return fingerprint chains with 1-4 bit flips per step, plus a dense cluster varying only in its low bits."""
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1}
    for _ in range(300):
        point = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(point)
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    return sorted(
        fingerprints | {0xABCDEF << 40 | rng.getrandbits(14) for _ in range(600)}
    )


@pytest.mark.parametrize("trees", [1, 2, 4])
def test_forest_close_pairs_match_brute_force(points, trees):
    fingerprints = np.array(points, np.uint64)
    actual = set()
    for metric in build_forest_metrics(3, trees):
        for query_indices, match_indices in VantageTree(
            fingerprints, metric, 3, leaf_size=8
        ).neighbours(fingerprints):
            actual |= {
                (points[a], points[b]) for a, b in zip(query_indices, match_indices)
            }
    assert actual == find_close_pairs(points)


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 2**14, np.uint64)
    tree = VantageTree(fingerprints, build_forest_metrics(3, 2)[0], 3, leaf_size=16)
    visits = sum(len(leaves) for _, leaves in tree.overlapped_leaves(fingerprints))
    assert visits / len(fingerprints) < 0.02 * tree.size / 2


def test_small_shards_preserve_connected_components_with_sparse_edges(spark, points):
    signed_rows = [
        (int(value),) for value in np.array(points, np.uint64).view(np.int64)
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint long")
    edges = simhash.build_fingerprint_edges(fingerprints_df, shard_rows=128).collect()
    pairs = find_close_pairs(points)
    assert find_component_roots(
        points, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == find_component_roots(points, pairs)
    assert len(edges) < len(pairs) / 2


def test_edge_case_groups_match_brute_force_and_dedup_keeps_one_row_per_group(corpus):
    long_text = generate_text(1, 70_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                "Two words",
                "two\x0bWORDS",
                "É a",
                "é a",
                "a\xa0b c d",
            ],
            5,
        ),
        (30, long_text),
        (-2, replace_word(long_text, 500, "changed")),
        *[(40, generate_text(2, 50))] * 2,
        (40, generate_text(3, 50)),
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    docs_df = corpus(rows)
    expected = reference_duplicate_groups(rows)
    actual = [
        (r[0], r[1] % 2**64, r[2])
        for r in simhash.find_near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    deduped_rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    assert sorted((r.doc_id for r in deduped_rows), key=str) == [
        -2,
        10,
        11,
        12,
        40,
        40,
        5,
        8,
        None,
    ]
    assert {r.key for r in deduped_rows} == {"own key"}
    fingerprints = [reference_fingerprint(r.text) for r in deduped_rows]
    assert all((a ^ b).bit_count() > 3 for a, b in combinations(fingerprints, 2))


def test_empty_input_returns_no_rows(corpus):
    assert simhash.drop_near_duplicates(corpus([])).collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert sorted(near_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
