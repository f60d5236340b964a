import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from airstrata.llm.queries import get_tokenizer_path
from tests.llm.texts import generate_text, replace_word

ITEM = generate_text(1, 30)
LONG = generate_text(2, 8_000)
# The threat and the token are synthetic test data.
TEXTS = [
    generate_text(3, 80),
    f"{generate_text(4, 40)}. I will kill you, you idiot.",
    LONG,
    replace_word(LONG, 7, "edited"),
    f"{generate_text(5, 60)} {ITEM} {generate_text(6, 60)}",
    f"{generate_text(7, 50)} token = 0f1e2d3c4b5a69788796a5b4c3d2e1f0",
    None,
    "",
]


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_pipeline(rows):
        metadata_cols = {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
        tables = {
            "documents": corpus(rows).withColumns(
                metadata_cols | {"n_chars": F.length("text")}
            ),
            "labels": spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(
                [(0, ITEM)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())

    return run_pipeline


def test_applies_all_stages(run):
    rows = run([*enumerate(TEXTS), (0, TEXTS[0])])
    expected_texts = [TEXTS[0], LONG, f"{generate_text(7, 50)} token = [REDACTED]"]
    expected_ids = SentencePieceProcessor(model_file=str(get_tokenizer_path())).encode(
        expected_texts
    )
    assert [(row.doc_id, row.n_chars, row.token_ids, row.n_tokens) for row in rows] == [
        *zip([0, 2, 5], map(len, expected_texts), expected_ids, map(len, expected_ids)),
        (6, None, None, None),
    ]
    assert {(row.key, row.round_trips) for row in rows} == {("own key", True)}


def test_empty_corpus_returns_no_rows(run):
    assert run([]) == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    corpus([(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    work_dir, started_stages = tmp_path / "work", []

    def make_append_stage(suffix: str):
        def stage(spark, docs, sf_dir):
            started_stages.append(suffix)
            if started_stages == ["b", "c"]:
                docs.write.parquet(str(work_dir / suffix / "unfinished"))
                raise RuntimeError("killed by the test")
            return docs.withColumn("text", F.concat("text", F.lit(suffix)))

        return suffix, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_append_stage(suffix) for suffix in "bcd"]
    )
    with pytest.raises(RuntimeError, match="killed by the test"):
        corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    assert [row.text for row in resumed_df.collect()] == ["abcd"]
    assert started_stages == ["b", "c", "c", "d"]
    assert (work_dir / "c" / "unfinished").exists()
