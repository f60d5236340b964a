"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

``abuse_grammar`` assigns each clause a weight. A document's evidence is the sum of those
weights, and logistic calibration maps the evidence and its density to a score. Labelled
documents can extend the built-in lexicon with insults in any language and refit the
calibration. Scoring reads only the text and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.abuse_grammar import (
    SUFFIX_WILDCARD,
    SLIGHT,
    LEXICON,
    AbuseGrammar,
    Clause,
    get_matching_terms,
    tokenize,
)
from airstrata.llm.arrays import find_run_starts
from airstrata.llm.logistic import SparseRows, fit_logistic, sigmoid
from airstrata.llm.rows import make_text_udf, text_or_empty, with_struct_fields
from airstrata.llm.simhash import hash_shingles
from airstrata.sources.scratch import snapshot

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

# Intercept and coefficients for evidence and its density. By default, one targeted insult or
# two untargeted ones pass the threshold, while a negated or quoted one stays far below it.
DEFAULT_CALIBRATION = (-4.0, 4.5, 2.0)
_CALIBRATION_PENALTY = 0.1

_MAX_CANDIDATE_TERMS = 2_000
_MIN_PRECISION = 0.8
# Minimum coverage gain for a new term, in toxic documents, and the cost per short clean match.
_MIN_GAIN = 1.4
_FALSE_POSITIVE_COST = 0.5
# Words sharing a prefix of this length with a selected term are exempt from the minimum gain.
_RELATED_TERM_CHARS = 5
_DOCS_PER_BATCH = 400
_STRING_LIST_TYPE = pa.list_(pa.string())

_RESULT_SCHEMA = (
    "score double, clauses array<struct<start long, end long, weight double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Insults added to the built-in lexicon, and the score calibration coefficients."""

    insults: tuple[str, ...] = ()
    curve: tuple[float, ...] = DEFAULT_CALIBRATION


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), the matched ``clauses`` and ``is_toxic`` to ``docs``.

    Each row is scored independently on its full text, so duplicate rows get the same result.
    Null or empty text has no clauses and gets the lowest score.
    """
    scored = with_struct_fields(docs, _toxicity_column(model))
    return scored.withColumn("is_toxic", F.col("score") >= threshold)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(_toxicity_column(model)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Learn insults and score calibration from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses at most ``max_rows`` labelled documents, sampled by id hash. Near-duplicates count
    once; otherwise every rare word in a heavily duplicated text would look like an insult.
    Label rows containing nulls are ignored, and conflicting labels resolve to toxic. Returns
    the default model if there are no labels.
    """
    with snapshot(_sample_training_docs(docs, labels, max_rows)) as sample:
        insults = _learn_insults(sample)
        return ToxicityModel(insults, _fit_calibration(sample, AbuseGrammar(insults)))


def _toxicity_column(model: ToxicityModel) -> Column:
    grammar = AbuseGrammar(model.insults)
    coefficients = np.array(model.curve)

    def score_text(text: str) -> tuple[float, list[Clause]]:
        clauses = grammar.clauses(text)
        return (
            float(sigmoid(coefficients @ _calibration_features(text, clauses))),
            clauses,
        )

    return make_text_udf(score_text, _RESULT_SCHEMA)("text")


def _calibration_features(text: str, clauses: Sequence[Clause]) -> list[float]:
    evidence = sum(clause.weight for clause in clauses)
    return [
        1.0,
        float(np.log1p(evidence)),
        float(np.log1p(evidence * _length_weight(text))),
    ]


def _length_weight(text: str) -> float:
    """Return the weight of one match: near 1 for short texts and decreasing with length."""
    return 1000 / (len(text) + 1000)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("family", make_text_udf(_minhash, "long")("text"))
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _minhash(text: str) -> int:
    """Return the MinHash of the text's five-word shingles, which most near-duplicates share."""
    return min((int(hashes.min()) >> 1 for hashes in hash_shingles(text, 5)), default=0)


def _candidate_terms(word: str) -> list[str]:
    return get_matching_terms(word) if word.isalpha() else []


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, downweighting longer clean documents."""
    for batch in batches:
        for batch_start in range(0, batch.num_rows, _DOCS_PER_BATCH):
            sub_batch = batch.slice(batch_start, _DOCS_PER_BATCH)
            texts, is_toxic = sub_batch["text"].to_pylist(), sub_batch[
                "toxic"
            ].to_numpy(zero_copy_only=False)
            doc_words = pa.array(
                [list(set(tokenize(text))) for text in texts], _STRING_LIST_TYPE
            )
            words = doc_words.flatten().dictionary_encode()
            word_terms = pa.array(
                map(_candidate_terms, words.dictionary.to_pylist()), _STRING_LIST_TYPE
            )
            terms = word_terms.flatten().dictionary_encode()
            word_term_ids = pa.ListArray.from_arrays(
                word_terms.offsets, terms.indices
            ).take(words.indices)
            doc_indices = (
                doc_words.value_parent_indices()
                .take(word_term_ids.value_parent_indices())
                .to_numpy()
            )
            pairs = np.sort(
                word_term_ids.flatten().to_numpy().astype(np.int64) * len(texts)
                + doc_indices
            )
            pair_to_term, pair_to_doc = np.divmod(
                pairs[find_run_starts(pairs)], len(texts)
            )
            clean_weights = ~is_toxic * np.array(list(map(_length_weight, texts)))
            counts = (
                np.bincount(pair_to_term, weights[pair_to_doc]).astype(float)
                for weights in (is_toxic, clean_weights)
            )
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", "in_toxic", "in_clean"]
            )


def _learn_insults(sample: DataFrame) -> tuple[str, ...]:
    toxic_count = F.col("in_toxic")
    candidates = (
        sample.select("toxic", "text")
        .mapInArrow(_count_terms, "term string, in_toxic double, in_clean double")
        .groupBy("term")
        .agg(
            F.sum(toxic_count).alias("in_toxic"),
            F.round(F.sum("in_clean"), 6).alias("in_clean"),
        )
        .filter(
            (toxic_count >= 2)
            & (toxic_count >= _MIN_PRECISION * (toxic_count + F.col("in_clean")))
        )
        .orderBy(toxic_count.desc(), "term")
        .limit(_MAX_CANDIDATE_TERMS)
    )
    clean_counts = {row.term: row.in_clean for row in candidates.collect()}

    def match_candidates(text: str) -> list[list[str]]:
        word_terms = (
            clean_counts.keys() & _candidate_terms(word) for word in set(tokenize(text))
        )
        return [sorted(terms) for terms in word_terms if terms]

    matches = sample.filter("toxic").select(
        make_text_udf(match_candidates, "array<array<string>>")("text")
    )
    selected_terms = select_terms([row[0] for row in matches.collect()], clean_counts)
    prefixes = {term[:_RELATED_TERM_CHARS] for term in selected_terms}
    related_terms = (
        term
        for term in clean_counts
        if term.isalpha() and term[:_RELATED_TERM_CHARS] in prefixes
    )
    confirmed_slights = clean_counts.keys() & LEXICON[SLIGHT].split()
    return tuple(sorted({*selected_terms, *related_terms, *confirmed_slights}))


def select_terms(
    toxic_docs: Sequence[list[list[str]]], clean_counts: dict[str, float]
) -> list[str]:
    """Greedily select a small set of terms that covers the toxic documents.

    ``toxic_docs`` lists the matching candidate terms for each word of each document.
    Each matched word halves its document's residual weight, so once the real insults are
    selected, words that merely co-occur with them have too little marginal gain. Ties go
    to the most specific term.
    """
    terms = sorted(
        clean_counts,
        key=lambda term: (term.endswith(SUFFIX_WILDCARD), -len(term), term),
    )
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    words = [
        (doc_index, word_terms)
        for doc_index, doc_words in enumerate(toxic_docs)
        for word_terms in doc_words
    ]
    if not words:
        return []
    word_to_doc = np.array([doc_index for doc_index, _ in words])
    word_ids, term_ids = np.array(
        [
            (i, term_to_id[t])
            for i, (_, word_terms) in enumerate(words)
            for t in word_terms
        ]
    ).T
    pairs, pair_ids = np.unique(
        word_to_doc[word_ids] * len(terms) + term_ids, return_inverse=True
    )
    pair_to_doc, pair_to_term = np.divmod(pairs, len(terms))
    costs = _FALSE_POSITIVE_COST * np.array([clean_counts[term] for term in terms])

    selected_terms = []
    is_matched = np.zeros(len(words), bool)
    while True:
        residual_weights = 0.5 ** np.bincount(word_to_doc, is_matched)
        pair_gains = residual_weights[pair_to_doc] * (
            1 - 0.5 ** np.bincount(pair_ids, ~is_matched[word_ids])
        )
        gains = np.round(np.bincount(pair_to_term, pair_gains, len(terms)) - costs, 9)
        best_id = gains.argmax()
        if gains[best_id] < _MIN_GAIN:
            return selected_terms
        selected_terms.append(terms[best_id])
        is_matched[word_ids[term_ids == best_id]] = True


def _fit_calibration(sample: DataFrame, grammar: AbuseGrammar) -> tuple[float, ...]:
    features_udf = make_text_udf(
        lambda text: _calibration_features(text, grammar.clauses(text)), "array<double>"
    )
    rows = sorted(sample.select(features_udf("text"), "toxic").collect())
    features = np.array([row[0] for row in rows]).reshape(-1, len(DEFAULT_CALIBRATION))
    labels = np.array([row.toxic for row in rows], float)
    prior = np.array(DEFAULT_CALIBRATION)
    coefficients = fit_logistic(
        SparseRows.from_dense(features), labels, prior, _CALIBRATION_PENALTY
    )
    return tuple(coefficients.tolist())
