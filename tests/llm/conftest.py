"""Small tables that the operator tests build."""

import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text, lang, source) rows, over several partitions."""
    def make(rows):
        full = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)
    return make


@pytest.fixture
def odd_documents(documents):
    """Nulls, empty texts, repeated rows and columns whose names the operators use themselves."""
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "  \n\t ", None, "a"), (4, "word " * 30_000, "en", "a"),
            (5, "one two three", "en", "b"), (5, "one two three", "en", "b"), (6, "1234 !?", None, "b")]
    return (documents(rows).withColumn("score", F.lit("given")).withColumn("size", F.lit(-1))
            .withColumn("length", F.lit("long")).withColumn("row", F.lit("r")))
