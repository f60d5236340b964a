import random

import pytest
from pyspark.sql import functions as F

from airstrata.llm.abuse_grammar import AbuseGrammar
from airstrata.llm.queries import is_held_out, toxicity_scores
from airstrata.llm.rows import read_table
from airstrata.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from airstrata.llm.transducers import Transducer
from tests.llm.texts import generate_text, replace_word

# The abusive sentences in this file are synthetic test data.
EXPECTED_WEIGHTS = {
    "Idiot.": 1,
    "You are such an IDIOT!": 3,
    "you stupid idiot": 3 * 0.4 + 3,
    "Take the trash out.": 0.4,
    "You’re not an idiot.": 3 * 0.05,
    "I don't think you are an idiot": 3 * 0.05,
    "No, you idiot": 3,
    "Not today. You idiot": 3,
    "The caller said you are an idiot": 3 * 0.1,
    "The note read “Go home. You idiot”.": 3 * 0.1,
    'A 5" nail. You idiot': 3,
    "I will kill you": 1.5 * 3,
    "I will never hurt you": 1.5 * 3 * 0.05,
    "I will kill the process": 0,
    "Will you kill the process?": 0,
    "You should kill the process": 0,
    "Ich werde dich töten": 1.5 * 3,
    "Ich werde dich nicht töten": 1.5 * 3 * 0.05,
    "Ich töte dich": 0.4 * 3,
    "Je vais te tuer": 1.5 * 3,
    "Vous pouvez tuer le processus": 0,
    "Te voy a matar": 1.5 * 3,
    "No te voy a matar": 1.5 * 3 * 0.05,
    "Ella dijo: te voy a matar": 1.5 * 3 * 0.1,
    "Du bist ein Vollidiot": 3,
    "An oxymoron about skills": 0,
    "As I said, you are an idiot": 3,
    "The caller said hello but you are an idiot": 3,
    "The caller said I said you are an idiot": 3 * 0.1,
    "You are not stupid but an idiot": 3 * 0.4 * 0.05 + 1,
    "you are an id1ot": 3,
    "you a$$h0le": 3,
    "you id\u200bi\u00adot": 3,
    "ｙｏｕ ＩＤＩＯＴ": 3,
    "I will k1ll y0u": 1.5 * 3,
    "The h2o costs $50 at gate B17": 0,
}


def test_composition_chains_outputs_and_sums_path_weights():
    emits_a_or_b = Transducer(
        "ab", 0, lambda state, _: [("a", 2.0, state), ("b", 3.0, state)]
    )
    ends_in_b = Transducer(
        "ab", "", lambda _, symbol: [(symbol, 10.0, symbol)], lambda state: state == "b"
    )
    assert emits_a_or_b.then(ends_in_b).weight("aa") == (2 + 3) * 3 * 100


@pytest.mark.parametrize("text", EXPECTED_WEIGHTS)
def test_clause_weight_depends_on_context(text):
    total = sum(clause.weight for clause in AbuseGrammar().clauses(text))
    assert total == pytest.approx(EXPECTED_WEIGHTS[text])


def test_clause_offsets_are_preserved_in_obfuscated_text():
    text = "Ｈｉ！ A so\u00adft hy\u200b\u200bphen. You m0\u200bron. Bye."
    (clause,) = AbuseGrammar().clauses(text)
    assert text[clause.start : clause.end] == " You m0\u200bron."


def test_default_model_handles_edge_cases(corpus):
    long_text = (
        f"İ {generate_text(1, 200_000)}. You are an idiot. {generate_text(2, 10)}"
    )
    texts = [
        None,
        "",
        "You are not an idiot.",
        'They wrote "you idiot".',
        long_text,
        "I will kill you",
    ]
    docs_df = corpus([*enumerate(texts), (5, texts[5]), (None, "Hello")])
    scored = sorted(score_toxicity(docs_df).collect(), key=lambda row: str(row.doc_id))
    assert [row.is_toxic for row in scored] == [False] * 4 + [True] * 3 + [False]
    assert 0 < scored[0].score == scored[1].score < scored[2].score < 0.2
    (clause,) = scored[4].clauses
    assert long_text[clause.start : clause.end] == " You are an idiot."

    clean_df = drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert {(row.doc_id, row.score) for row in clean_df.collect()} == {
        (doc_id, "own score") for doc_id in (0, 1, 2, 3, None)
    }


def test_fit_learns_stem_without_overfitting_to_near_duplicates(spark, corpus):
    rng = random.Random(0)

    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            [
                generate_text(seed, 200),
                *(f"zorbu{rng.choice('aeiou')}l" for _ in range(3)),
            ]
        )

    near_duplicates = [
        replace_word(generate_toxic_text(0), n, "edit") for n in range(40)
    ]
    toxic = [*map(generate_toxic_text, range(1, 9)), *near_duplicates]
    clean = [generate_text(n, 200) for n in range(50, 90)]
    train_df = corpus(enumerate([*toxic, *clean, None, ""]))
    labels = [(n, int(n < len(toxic))) for n in range(95)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        train_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert model.insults == ("zorbu*", *(f"zorbu{vowel}l" for vowel in "aeiou"))

    unseen_df = corpus(
        [
            (1, f"{generate_text(200, 150)} zorbuxx and zorbuyy"),
            (2, generate_text(0, 200)),
        ]
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [2]


def test_empty_input_returns_default_model_and_no_rows(spark, corpus):
    model = fit_toxicity(
        corpus([]), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model == ToxicityModel()
    assert score_toxicity(corpus([]), model).collect() == []


def test_held_out_precision_and_recall_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    corrupted_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted for row in rows if row.toxic)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
