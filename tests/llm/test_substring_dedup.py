import hashlib
import random

import numpy as np
import pytest

from airstrata.llm.arrays import HASH_BASE, PolynomialHasher
from airstrata.llm.queries import repeated_substrings
from airstrata.llm.rows import read_table
from airstrata.llm.substring_dedup import remove_duplicate_substrings
from airstrata.llm.suffix_sort import sort_suffixes
from tests.llm.texts import generate_text


def reference_substring_dedup(
    rows, width: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            window = content[start : start + width]
            if window in seen:
                duplicate_mask[start : start + width] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id] = (deduped, list(zip(boundaries[::2], boundaries[1::2])))
    return results


# Base 1 forces hash collisions between all permutations of the same bytes.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@pytest.mark.parametrize("depth", [3, 9, 40])
def test_suffix_sort_is_correct_despite_hash_collisions(base, depth):
    content = bytes(random.Random(depth).choices(b"ab\xff", [20, 2, 1], k=3000))
    starts = np.arange(len(content) - depth + 1)
    data = np.frombuffer(content, np.uint8)
    suffixes, is_duplicate = sort_suffixes(data, starts, depth, PolynomialHasher(base))
    assert suffixes.tolist() == sorted(starts, key=lambda n: content[n : n + depth])
    windows = [content[n : n + depth] for n in suffixes]
    assert is_duplicate.tolist() == [a == b for a, b in zip([None, *windows], windows)]


@pytest.mark.parametrize(("width", "frequent_anchor"), [(100, 2000), (100, 3), (12, 5)])
def test_dedup_matches_brute_force(corpus, width, frequent_anchor):
    rng = random.Random(width)
    passages = [generate_text(seed, rng.randint(5, 40)) for seed in range(25)]
    texts = ["".join(rng.choices(passages, k=rng.randint(1, 6))) for _ in range(150)]
    ascii_text = "".join(rng.choices("abcdefgh", k=300))
    texts += [
        ascii_text,
        f"<{ascii_text[:width]}>",
        f"<{ascii_text[150 : 149 + width]}>",
    ]
    texts += [
        ascii_text[:60],
        ascii_text[60:120],
        "a" * width,
        "a" * 5000,
        "xyz" * 400,
        "",
        None,
    ]
    texts += [generate_text(99, 20_000) + passages[0] + generate_text(99, 50)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    actual = remove_duplicate_substrings(corpus(rows), width, frequent_anchor).collect()
    assert {r.doc_id: (r.kept, r.removed) for r in actual} == reference_substring_dedup(
        rows, width
    )
    assert {(row.key, row.spans) for row in actual} == {("own key", "own spans")}


def test_handles_duplicate_rows_and_null_ids(corpus):
    text = generate_text(1, 40)
    other = generate_text(2, 40)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, f"a{other}"),
        (3, f"b{other}"),
    ]
    actual = sorted(
        (r.doc_id or 0, r.kept.decode())
        for r in remove_duplicate_substrings(corpus(rows)).collect()
    )
    assert actual[:4] == [(0, text), (1, text), (1, text), (2, "")]
    assert sorted(len(deduped) for _, deduped in actual[4:]) == [1, len(other) + 1]


def test_long_duplicate_rows_are_not_deduplicated_against_each_other(corpus):
    body = random.Random(0).randbytes(1_600_000).hex()
    text = f"{body}|{body[:150]}"
    actual = (
        remove_duplicate_substrings(corpus([(1, text)] * 2)).select("removed").collect()
    )
    assert [row.removed for row in actual] == [[(len(body) + 1, len(text))]] * 2


def test_duplicate_rows_across_partitions_count_as_one_document(corpus, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = generate_text(1, 40)
    actual = remove_duplicate_substrings(
        corpus([(1, text)] * 8 + [(2, text)])
    ).collect()
    assert sorted((row.doc_id, row.kept.decode()) for row in actual) == [
        (1, text)
    ] * 8 + [(2, "")]


def test_empty_input_returns_no_rows(corpus):
    assert remove_duplicate_substrings(corpus([])).collect() == []


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(removed_spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (deduped, removed_spans) in reference_substring_dedup(
            rows, 100
        ).items()
    ]
    assert sorted(repeated_substrings(spark, sample_dir).collect()) == expected
