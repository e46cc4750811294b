"""Watching the forum comment stream for authors whose writing comes to match a target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.functions.text import FORUM_RULES
from kindred.operators.similarity import cosine_ratio, target_weights
from kindred.operators.weighting import count_terms, inverse_document_frequency
from kindred.plans.forum import ForumWeights
from kindred.sources.sinks import store
from kindred.streaming import forum_stream as fs

AUTHORS_PER_PARTITION = 5_000


def save_target(weights: ForumWeights, path: str) -> DataFrame:
    """Write what later comments are scored by: (term, idf, target_weight) of every known term."""
    idf = inverse_document_frequency(weights.vocab, weights.n_docs).select("term", "idf")
    target = target_weights(weights.weights)
    return store(idf.join(target, "term", "left").fillna(0.0, ["target_weight"]), path)


def first_matches(comments: DataFrame, saved: DataFrame, threshold: float, partitions: int) -> DataFrame:
    """Where each author's writing first scores above ``threshold``: (author, comment_id, matched_at, score).

    The score at a comment is the cosine to the target of all the author's comments up to it, in
    the order of writing. A comment changes the dot product by its own terms and the squared norm
    by what they add to the counts so far, so running sums give every score in one pass over the
    counts. Authors who never match have no row.

    Texts are moved to their authors once, into ``partitions`` parts; every later step works within an
    author, so that the far larger counts never move. ``saved`` is as long as the vocabulary at most.
    """
    order = ["created_utc", "comment_id"]
    texts = comments.where("body is not null").select("author", *order, "body").repartition(partitions, "author")
    counts = count_terms(texts, "body", FORUM_RULES, ["author", *order]).join(F.broadcast(saved), "term")
    up_to = lambda *keys: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counts.withColumn("_sum", F.sum("tf").over(up_to("author", "term")))
    added = (F.col("_sum") ** 2 - (F.col("_sum") - F.col("tf")) ** 2) * F.col("idf") ** 2
    steps = (counted.groupBy("author", *order)
             .agg(F.sum(F.col("tf") * F.col("idf") * F.col("target_weight")).alias("_dot"), F.sum(added).alias("_square")))
    norm = saved.select(F.sqrt(F.sum(F.col("target_weight") ** 2))).scalar()
    running = lambda column: F.sum(column).over(up_to("author"))
    scored = steps.withColumn("score", cosine_ratio(running("_dot"), F.sqrt(running("_square")), norm))
    first = F.min_by(F.struct("comment_id", F.col("created_utc").alias("matched_at"), "score"), F.struct(*order))
    return scored.where(F.col("score") > threshold).groupBy("author").agg(first.alias("_f")).select("author", "_f.*")


def match_alerts_stream(spark: SparkSession, source_dir: str, saved_dir: str, work_dir: str, checkpoint_dir: str,
                        threshold: float = 0.1, max_files_per_trigger: int = 1, compact_every: int = 8) -> StreamingQuery:
    """Report each author once, at the comment with which their writing first matches the target.

    ``saved_dir`` holds the table of :func:`save_target`, which stays as it is. Each micro-batch
    looks again at the authors whose comments it adds, changes or takes away, and writes where
    they match now, or that they no longer do; late comments and later captures so correct or
    withdraw earlier alerts. Runs until the folder is consumed; :func:`read_match_alerts` reads.
    """
    saved = spark.read.parquet(saved_dir)

    def watch(batch: DataFrame, epoch: int) -> None:
        touched, comments = fs.upsert_comments(batch, f"{work_dir}/comments", epoch, compact_every)
        partitions = 8 + touched.count() // AUTHORS_PER_PARTITION
        now = touched.join(first_matches(comments, saved, threshold, partitions), "author", "left")
        fs.write_run(now.withColumn("epoch", F.lit(epoch)), f"{work_dir}/alerts", epoch)
        touched.unpersist()

    return fs.run_to_end(fs.comment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(watch)
                         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_match_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that stand: (author, comment_id, matched_at, score)."""
    latest = F.max_by(F.struct("comment_id", "matched_at", "score"), "epoch").alias("_a")
    return (fs.read_runs(spark, f"{work_dir}/alerts", -1).groupBy("author").agg(latest)
            .select("author", "_a.*").where("comment_id is not null"))
