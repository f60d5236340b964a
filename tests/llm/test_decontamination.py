import math
import re

import numpy as np
import pytest

from airstrata.llm.decontamination import drop_contaminated, find_contamination
from airstrata.llm.queries import benchmark_contamination
from airstrata.llm.rows import read_table
from airstrata.llm.window_index import (
    HammingMultiIndex,
    BenchmarkItem,
    MatchConfig,
    SimHashPrefixSums,
    WindowIndex,
    WordHasher,
)
from tests.llm.texts import generate_text, replace_word


def make_benchmark_df(spark, items):
    rows = [(*item, "own") for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, words string")


@pytest.mark.parametrize("size", [1, 13, 255, 301])
def test_sliding_window_fingerprints_match_direct_computation(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 900, np.uint64
    ) | np.uint64(0xFF)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        np.packbits(2 * bits[n : n + size].sum(0) > size) for n in range(901 - size)
    ]
    assert (
        SimHashPrefixSums(features, size).fingerprints(size).tobytes()
        == np.array(expected).tobytes()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_multi_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    noise = np.packbits(rng.random(640_000) < radius / 64).view(np.uint64)
    queries = np.repeat(fingerprints, 200) ^ noise
    index = HammingMultiIndex(fingerprints, radius)
    actual = {pair for pairs in index.within_radius(queries) for pair in zip(*pairs)}
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_high_recall_on_edited_copies():
    hasher = WordHasher()
    texts = [generate_text(seed, 50 + seed) for seed in range(200)]
    items = [
        BenchmarkItem(n, hasher.words([text])[0], {}) for n, text in enumerate(texts)
    ]
    edited = [f"before {replace_word(text, 25, 'edited')} after" for text in texts]
    results = WindowIndex(items, MatchConfig()).matches(*hasher.words(edited))
    assert (
        sum(
            [match.item_id for match in matches] == [n]
            for n, matches in enumerate(results)
        )
        >= 198
    )


def test_finds_item_when_every_window_is_similar():
    hasher = WordHasher()
    zeros = "0 " * 30
    question = generate_text(0, 20)
    index = WindowIndex(
        [BenchmarkItem(7, hasher.words([zeros + question])[0], {})], MatchConfig()
    )
    texts = [zeros * 3000, f"{zeros * 3000}{question} {zeros}"]
    assert index.matches(*hasher.words(texts)) == [[], [(7, 30 * 2999, 1.0)]]


@pytest.mark.parametrize("block_bytes", [2**26, 20_000])
def test_edge_cases_with_single_and_multiple_blocks(spark, corpus, block_bytes):
    short = generate_text(1, 15)
    medium = generate_text(2, 48)
    long = generate_text(3, 700)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃"
    items = [(1, short), (1, short), (2, medium), (None, long), (4, cjk_text)]
    items += [(5, "too short"), (6, None)]
    halves = short.split()[:8], short.split()[8:]
    rows = [
        (1, f"{generate_text(10, 90_000)} {short} {short}"),
        (2, "A: " + medium.upper().replace(" ", " |\n")),
        (3, medium.rpartition(" ")[0]),
        (None, replace_word(long, 300, "edited")),
        *[(5, f"前言{cjk_text}。")] * 2,
        (6, " ".join(halves[0])),
        (7, " ".join(halves[1])),
        (8, " ".join(reversed(medium.split()))),
        *enumerate(["too short", "", None], 9),
    ]
    docs_df = corpus(rows)
    benchmark_df = make_benchmark_df(spark, items)
    matches = find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    expected = [
        (1, 1, 90_000, 1.0),
        (2, 2, 1, 1.0),
        (3, 2, 0, 43 / 44),
        *[(5, 4, 2, 1.0)] * 2,
    ]
    assert sorted(map(tuple, matches), key=str) == [
        *expected,
        (None, None, 0, 691 / 701),
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [6, 7, 8, 9, 10, 11]


def test_shared_template_shingles_are_downweighted(spark, corpus):
    template = generate_text(0, 34)
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{template} {generate_text(n, 3)}") for n in range(1, 21)]
    )
    docs_df = corpus(
        [(1, f"{generate_text(98, 30)} {template} {generate_text(99, 30)}")]
    )
    matches = find_contamination(
        docs_df, benchmark_df, MatchConfig(threshold=0.1, radius=19)
    ).collect()
    shared_weight = 30 / (1 + math.log(20))
    assert [row.similarity for row in matches] == [
        pytest.approx(shared_weight / (shared_weight + 6))
    ] * 20
    assert matches[0].similarity < 0.8 < 30 / 36


def test_handles_empty_corpus_or_benchmark(spark, corpus):
    assert (
        drop_contaminated(
            corpus([(1, "some text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            corpus([]), make_benchmark_df(spark, [(1, generate_text(1, 9))])
        ).collect()
        == []
    )


def test_sample_exact_matches_agree_with_substring_search(spark, sample_dir):
    def load_normalized_texts(table_name, id_col):
        rows = (
            read_table(spark, sample_dir, table_name).select(id_col, "text").collect()
        )
        return {
            n: " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])
            for n, text in rows
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    matches = benchmark_contamination(spark, sample_dir).collect()
    assert (
        expected
        and {(r.doc_id, r.item_id) for r in matches if r.similarity == 1} == expected
    )
