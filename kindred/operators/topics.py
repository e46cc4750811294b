"""Topic models: document vectors, fitting, topic tables and mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators import variational
from kindred.operators.variational import Topics
from kindred.sources.sinks import store

SEED = 42
DOCS_PER_PARTITION = 20_000


def weight_vectors(weights: DataFrame, vocab: DataFrame, docs: DataFrame, keys: list[str],
                   path: str, partitions: int | None = None) -> DataFrame:
    """One sparse vector of term weights per document: (*keys, indices, values).

    ``docs`` lists every document at least once, so documents without vocabulary terms get an empty
    vector. The list is written next to ``path``, as it is also counted. Entries are gathered per document (at most one per vocabulary term) and written under
    ``path``, hash-partitioned by document and sorted within partitions. The layout depends on the
    documents alone, not on the machines, which makes fits repeatable.
    """
    entries = (weights.join(F.broadcast(vocab.select("term", "term_id")), "term")
               .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_e")))
    documents = store(docs.select(*keys).distinct(), f"{path}_documents")
    vectors = documents.join(entries, keys, "left").select(
        *keys, F.coalesce(F.transform("_e", lambda e: e["term_id"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("_e", lambda e: e["weight"]), F.array().cast("array<double>")).alias("values"))
    n = partitions or 8 + documents.count() // DOCS_PER_PARTITION
    return store(vectors.repartition(n, *keys).sortWithinPartitions(*keys), path)


def fit_topics(vectors: DataFrame, vocab: DataFrame, k: int, keys: list[str], max_iter: int = 10, seed: int = SEED) -> Topics:
    """Latent Dirichlet allocation; ``max_iter`` disjoint mini-batches together hold every document."""
    return variational.fit(vectors, vocab.count(), k, max_iter, seed, keys)


def topic_terms(model: Topics, vocab: DataFrame, n: int = 10) -> DataFrame:
    """The n heaviest words of every topic, one row each: (topic, rank, word, weight)."""
    rows = vocab.sparkSession.createDataFrame(model.heaviest(n), "topic int, rank int, term_id int, weight double")
    return (vocab.select("term_id", F.col("term").alias("word")).join(F.broadcast(rows), "term_id")
            .select("topic", "rank", "word", "weight"))


def topic_words(terms: DataFrame) -> DataFrame:
    """Each topic's words as one array in rank order: (topic, words)."""
    return (terms.groupBy("topic")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("_w"))
            .select("topic", F.transform("_w", lambda x: x["word"]).alias("words")))


def topic_word_weights(terms: DataFrame) -> DataFrame:
    """Each topic's words paired with their weights, heaviest first: (topic, terms)."""
    return (terms.groupBy("topic")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "weight"))).alias("_w"))
            .select("topic", F.transform("_w", lambda x: F.struct(x["word"].alias("word"),
                                                                   x["weight"].alias("weight"))).alias("terms")))


def score_mixtures(mixtures: DataFrame, name_col: str) -> DataFrame:
    """Cosine of every author's mixture to the target's: (<name_col>, score); all-zero
    mixtures score null.

    Mixtures are exploded to (document, topic, share) rows and joined on topic with the
    target's k rows, which are broadcast (k is the model's topic count).
    """
    entries = mixtures.select("is_target", name_col, F.posexplode("mixture").alias("topic", "share"))
    target = entries.where(F.col("is_target")).select("topic", F.col("share").alias("_t"))
    target_norm = target.select(F.sqrt(F.sum(F.col("_t") * F.col("_t")))).scalar()
    joined = entries.where(~F.col("is_target")).join(F.broadcast(target), "topic", "left")
    agg = joined.groupBy(name_col).agg(
        F.sum(F.col("share") * F.coalesce(F.col("_t"), F.lit(0.0))).alias("_dot"),
        F.sqrt(F.sum(F.col("share") * F.col("share"))).alias("_norm"))
    score = F.when((F.col("_norm") > 0) & (target_norm > 0), F.col("_dot") / (F.col("_norm") * target_norm))
    return agg.select(name_col, score.alias("score"))


def heaviest_topics(mixture_row: DataFrame, n: int = 3) -> DataFrame:
    """The n largest entries of one mixture: (rank, topic, share), ties to the smaller topic."""
    entries = mixture_row.select(F.posexplode("mixture").alias("topic", "share"))
    w = Window.orderBy(F.desc("share"), F.asc("topic"))
    return (entries.orderBy(F.desc("share"), F.asc("topic")).limit(n)
            .select(F.row_number().over(w).cast("int").alias("rank"), F.col("topic").cast("int"), "share"))
