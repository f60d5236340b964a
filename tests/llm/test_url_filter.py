import random

import numpy as np
import pytest

from airstrata.llm.logistic import SparseRows, fit_logistic, sigmoid
from airstrata.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls

LABELLED_URL_SCHEMA = "url string, blocked boolean, host string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool, str]]:
    """Generate labelled URLs with random hosts. Blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        blocked = rng.random() < 0.3
        topic = rng.choice(
            ["casino", "pills", "betting"] if blocked else ["news", "wiki", "docs"]
        )
        name, page = ("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2))
        host_and_path = rng.choice(
            [f"{name}{topic}.example/{page}", f"{name}.example/{topic}/{page}"]
        )
        rows.append((f"https://{host_and_path}", blocked, "own"))
    return rows


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 4))
    prior = np.array([5.0, 0, 0, -5])
    labels = (features @ [1, -2, 0, 3] + rng.logistic(size=500) > 0).astype(float)
    weights = fit_logistic(SparseRows.from_dense(features), labels, prior, 0.5)
    gradient = features.T @ (sigmoid(features @ weights) - labels) + 0.5 * (
        weights - prior
    )
    assert gradient == pytest.approx(0, abs=1e-3)


def test_classifies_unseen_hosts_by_ngrams(spark):
    rows = [
        *generate_labelled_urls(1, 600),
        (None, False, None),
        ("https://a.example/", None, None),
    ]
    weights = fit_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), max_rows=500
    )
    predictions = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA),
        weights,
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 490


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    rules = [
        Rule(ALLOW, "com", "/"),
        Rule(BLOCK, "a.com", "/en/"),
        Rule(ALLOW, "w.a.com", "/en/"),
    ]
    long_segment = "x" * 500_000
    expected = [
        ("http://M.A.com/en/X?q=/#f", "m.a.com", "/en/X", "a.com/en/", BLOCK),
        ("http://w.a.com/en/", "w.a.com", "/en/", "w.a.com/en/", ALLOW),
        *[("http://ba.com/en/", "ba.com", "/en/", "com/", ALLOW)] * 2,
        ("http://a.com/EN/", "a.com", "/EN/", "com/", ALLOW),
        ("http://a.com?to=ftp://b/en/", "a.com", "", None, ALLOW),
        ("?x://É.com:80/\n/", "É.com:80", "/\n/", None, ALLOW),
        (
            f"http://a.com/en/{long_segment}",
            "a.com",
            f"/en/{long_segment}",
            "a.com/en/",
            BLOCK,
        ),
        *[(url, "", "", None, ALLOW) for url in ("a.com/en/", "", None)],
    ]
    pages_df = spark.createDataFrame(
        [(row[0], None, "own") for row in expected], LABELLED_URL_SCHEMA
    )
    weights = fit_url_model(pages_df.limit(0))
    classified_df = classify_urls(pages_df, weights, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert classified_df.collect() == expected
    assert classify_urls(pages_df.limit(0), weights, rules).collect() == []
