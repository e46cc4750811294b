"""Removal of byte strings that an earlier document already holds.

Comparing every string of 50 bytes with every other one would move each text many times over.
Instead, each such window is represented by an anchor: the least hash among the 32-byte strings
in it. Equal windows have equal anchors, and some ten windows in a row share one, so few
anchors are moved, and only windows whose anchor occurs in several documents are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

WINDOW, GRAM = 50, 32  # bytes; the second is a power of two
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]  # odd multipliers that spread bits


def window_anchors(text: bytes) -> np.ndarray:
    """The anchor of every window of ``text``, as signed longs."""
    values = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * MIX[0]
    if len(values) < WINDOW:
        return np.zeros(0, np.int64)
    hashes, size = values ^ (values >> np.uint64(31)), 1
    while size < GRAM:  # a string's hash from those of its halves
        hashes, size = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))) * MIX[1] + hashes[size:], 2 * size
    grams = (hashes ^ (hashes >> np.uint64(32))) * MIX[2]
    least, size, span = grams ^ (grams >> np.uint64(29)), 1, WINDOW - GRAM + 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = span - size
    return (np.minimum(least[:-rest], least[rest:]) if rest else least).view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, anchor), each anchor of a document once."""
    for batch in batches:
        found = [np.unique(window_anchors(text.as_py() or b"")) for text in batch.column(1)]
        ids = np.repeat(np.array(batch.column(0).to_pylist(), np.int64), [len(f) for f in found])
        yield pa.record_batch([ids, np.concatenate([*found, np.zeros(0, np.int64)])], ["doc_id", "anchor"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of ``n`` windows from ``at`` on with one of the given anchors, and the bytes it spans.

    Anchors are given by their upper half; a run let through by chance meets no other document's later.
    """
    for batch in batches:
        for doc_id, text, shared in zip(*(batch.column(i).to_pylist() for i in range(3))):
            anchors = window_anchors(text)
            at = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            n = np.diff(np.append(at, len(anchors)))
            held = np.isin(anchors[at] >> 32, shared)
            at, n = at[held], n[held]
            spans = [text[i:i + k + WINDOW - 1] for i, k in zip(at.tolist(), n.tolist())]
            yield pa.record_batch([np.full(len(at), doc_id, np.int64), at.astype(np.int32), n.astype(np.int32),
                                   anchors[at], pa.array(spans, pa.binary())], ["doc_id", "at", "n", "anchor", "context"])


def _store(df: DataFrame, path: str) -> DataFrame:
    """Store a step's result and delete the shuffle files behind it, which nothing reads again."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        return store(df, path)
    finally:
        conf.set(CLEAN_UP, before)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Windows that also start in a document with a smaller doc_id: (doc_id, at, n).

    Copies of a whole text are settled by its digest. Then runs of windows that are alike in all
    documents with their anchor are settled as a whole, and so are those that an earlier document
    holds alike. Of the rest, the windows of each different run's first holder are compared one by
    one, by their anchor and a second hash.
    """
    out = new_output_dir(docs.sparkSession, "repeats")
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    digests = _store(texts.where(F.length("text") >= WINDOW)
                     .select("doc_id", F.sha2("text", 256).alias("_digest"), F.length("text").alias("_size")), f"{out}/digests")
    firsts = digests.groupBy("_digest").agg(F.min("doc_id").alias("_first"))
    copies = _store(digests.join(firsts, "_digest").where("doc_id > _first")
                    .select("doc_id", F.lit(0).alias("at"), (F.col("_size") - WINDOW + 1).alias("n")), f"{out}/copies")

    holders = Window.partitionBy("anchor")
    shared = (texts.mapInArrow(_anchors, "doc_id long, anchor long")
              .withColumn("_first", F.min("doc_id").over(holders)).withColumn("_last", F.max("doc_id").over(holders))
              .where("_first < _last").join(copies.select("doc_id"), "doc_id", "left_anti")
              .groupBy("doc_id").agg(F.collect_list(F.shiftright("anchor", 32).cast("int")).alias("_anchors")))
    marked = _store(shared, f"{out}/shared")
    contexts = texts.join(marked, "doc_id").mapInArrow(
        _contexts, "doc_id long, at int, n int, anchor long, context binary").repartition("anchor")
    alike = F.min("context").over(holders) == F.max("context").over(holders)
    first = F.min("doc_id").over(Window.partitionBy("anchor", "context"))
    judged = _store(contexts.withColumn("_settled", F.col("doc_id") > first).withColumn("_alike", alike)
                    .where("_settled or not _alike")
                    .withColumn("context", F.when(~F.col("_settled"), F.col("context"))), f"{out}/contexts")
    each = (judged.where("not _settled")
            .select("doc_id", "anchor", "at", "context", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_i"))
            .select("doc_id", "anchor", (F.col("at") + F.col("_i")).alias("at"),
                    F.xxhash64(F.substring("context", F.col("_i") + 1, F.lit(WINDOW))).alias("_window")))
    earliest = F.min("doc_id").over(Window.partitionBy("anchor", "_window"))
    single = each.withColumn("_first", earliest).where("doc_id > _first").select("doc_id", "at", F.lit(1).alias("n"))
    return judged.where("_settled").select("doc_id", "at", "n").unionByName(single).unionByName(copies)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a 50-byte string covers which also starts in an earlier document.

    Returns (doc_id, kept, n_bytes, n_removed, n_spans): ``kept`` is what remains of the UTF-8
    text, as bytes, for a cut may fall within a character. Documents are ordered by doc_id, and
    strings are judged on the texts as given. Null and empty texts, and those under 50 bytes,
    lose nothing; rows that share a doc_id are one document to each other; a row without a
    doc_id is kept whole. Other columns are left out.
    """
    gone = _store(repeated_runs(docs).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("_gone")),
                  new_output_dir(docs.sparkSession, "repeats_gone"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, counts in batches:
            rows = []
            for text, at, n in zip(texts, starts, counts):
                text = text or b""
                if at is None:
                    rows.append((text, len(text), 0, 0))
                    continue
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, np.asarray(at) + np.asarray(n) + WINDOW - 1, -1)
                covered = edges.cumsum()[:-1] > 0
                spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                rows.append((np.frombuffer(text, np.uint8)[~covered].tobytes(), len(text), int(covered.sum()), spans))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(gone, "doc_id", "left")
    return joined.select("doc_id", cut.asNondeterministic()("text", "_gone.at", "_gone.n").alias("_c")).select("doc_id", "_c.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what remains."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
