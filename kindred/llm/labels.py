"""A bounded sample of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of ``rows`` labelled documents, the first in hash order of doc_id.

    ``where`` is a condition on doc_id. Rows with a null id or label take no part; a document
    labelled twice counts as 1 if either label is. Only ids are sorted, and as the sample is
    bounded, they are sent to the scan of the texts, which never moves other texts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    ids = ((known if where is None else known.where(where)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
