import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """key _key rank fields spans fingerprint matches secrets own_secrets score bytes digest
    text_hash token_ids number count start end owner repository kept""".split()


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds documents from (id, text) pairs and adds conflicting columns."""

    def make_corpus(rows) -> DataFrame:
        docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
        return docs.withColumns(
            {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
        )

    return make_corpus
