"""Forum jobs: current comments, author documents, term-space matching and activity reports.

The comment dump holds repeated rows and later captures of the same comment, so every job
starts from the current comments: one row per comment_id, the latest capture winning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.text import FORUM_RULES, profile_url, utc_date
from kindred.operators import corpus
from kindred.operators.influence import reply_influence
from kindred.operators.ranking import rank_by, top_k, top_k_per_group
from kindred.operators.similarity import score_against_target
from kindred.operators.weighting import (MAX_TERMS, count_terms, document_count, idf_column,
                                         tfidf, vocabulary, with_target)
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

FORUM_MIN_DF = 5


def current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current comments of the forum dump (lazy), with only ``columns`` moved if any are named."""
    comments = read_table(spark, tables_dir, "forum_comments")
    if columns:
        comments = comments.select(*dict.fromkeys(["comment_id", "retrieved_on", *columns]))
    return corpus.current_comments(comments)


def forum_comment_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per comment_id (latest retrieved_on), written as a table."""
    out_dir = out_dir or new_output_dir(spark, "forum_comment_current")
    rows = current(spark, tables_dir)
    return store(rows.select(*[c for c in corpus.FORUM_COLUMNS if c in rows.columns]), f"{out_dir}/comments")


def forum_author_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per forum author from their current comments, joined by '. '."""
    return corpus.forum_author_documents(current(spark, tables_dir))


def forum_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token array of every forum author document (empty arrays kept): (author, tokens)."""
    docs = forum_author_documents(spark, tables_dir)
    return docs.select("author", FORUM_RULES.tokens(F.col("text")).alias("tokens"))


def author_term_counts(live: DataFrame) -> DataFrame:
    """Term counts per author from their comments: (author, term, tf).

    Bodies are joined by '. ', which holds no word character, so counting each comment and
    summing per author equals tokenising the joined document.
    """
    return (count_terms(live.where(F.col("body").isNotNull()), "body", FORUM_RULES, ["author"]))


@dataclass
class ForumWeights:
    """Forum term tables for one target: counts, vocabulary, document count and weights."""

    tf: DataFrame
    n_docs: Column
    weights: DataFrame
    vocab: DataFrame       # (term_id, term, term_count, doc_freq), stored
    authors: DataFrame     # (author): authors with a document, stored

    @property
    def documents(self) -> DataFrame:
        """Keys of every document, the target included: (is_target, author)."""
        target = self.authors.sparkSession.range(1).select(F.lit(True).alias("is_target"), F.lit("").alias("author"))
        return self.authors.select(F.lit(False).alias("is_target"), "author").unionByName(target)


def forum_weights(spark: SparkSession, tables_dir: str, target_id: int = 1, min_df: int = FORUM_MIN_DF,
                  max_terms: int = MAX_TERMS, work_dir: str | None = None) -> ForumWeights:
    """TF-IDF of forum author documents plus the target. N counts every author document
    (those without tokens too) and the target. The tables are written under ``work_dir``
    because several steps read them."""
    folder = work_dir or new_output_dir(spark, "forum_weights")
    cur = store(current(spark, tables_dir, "author", "body"), f"{folder}/current")
    live = corpus.live_comments(cur)
    target = corpus.target_document(read_table(spark, tables_dir, "target_lines"), target_id)
    target_tf = count_terms(target, "text", FORUM_RULES, [])
    tf = store(with_target(author_term_counts(live), target_tf, "author"), f"{folder}/term_counts")
    authors = store(corpus.forum_document_authors(live), f"{folder}/document_authors")
    n_docs = document_count(authors) + 1
    kept = store(vocabulary(tf, min_df, max_terms), f"{folder}/vocabulary")
    weights = store(tfidf(tf, kept, n_docs, "author"), f"{folder}/weights")
    return ForumWeights(tf=tf, n_docs=n_docs, weights=weights, vocab=kept, authors=authors)


def forum_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = FORUM_MIN_DF) -> DataFrame:
    """Forum vocabulary with target 1: terms in at least ``min_df`` documents."""
    return forum_weights(spark, tables_dir, min_df=min_df).vocab


def forum_tfidf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights of forum author documents and the target over the cut vocabulary, written
    as a table: (is_target, author, term, weight)."""
    out_dir = out_dir or new_output_dir(spark, "forum_tfidf")
    w = forum_weights(spark, tables_dir)
    return store(w.weights, f"{out_dir}/weights").select("is_target", "author", "term", "weight")


def best_authors(scores: DataFrame, k: int) -> DataFrame:
    """The k best scored authors, ranked by score then name."""
    return top_k(scores.where(F.col("score").isNotNull()).select("author", "score"),
                 [F.desc("score"), F.asc("author")], k)


def forum_tfidf_match(spark: SparkSession, tables_dir: str, k: int = 15, target_id: int = 1) -> DataFrame:
    """The k forum authors closest to the target in term space: (author, score, rank)."""
    w = forum_weights(spark, tables_dir, target_id=target_id)
    return best_authors(score_against_target(w.weights, "author"), k).select("author", "score", "rank")


def forum_community_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community over current comments: rows, distinct live authors, removed rows and
    the first and last writing time."""
    cur = current(spark, tables_dir)
    removed = (F.col("author") == corpus.DELETED) | F.col("body").isin("[deleted]", "[removed]")
    return cur.groupBy("community").agg(
        F.count("*").alias("comments"),
        F.count_distinct(F.when(F.col("author") != corpus.DELETED, F.col("author"))).alias("authors"),
        F.count_if(F.coalesce(removed, F.lit(False))).alias("removed"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"))


def author_activity(live: DataFrame) -> DataFrame:
    """Per author: comments, communities, active span and top community with its share."""
    per_community = live.groupBy("author", "community").agg(F.count("*").alias("_n"),
                                                             F.min("created_utc").alias("_first"),
                                                             F.max("created_utc").alias("_last"))
    return per_community.groupBy("author").agg(
        F.sum("_n").alias("comments"),
        F.count("*").alias("communities"),
        F.min("_first").alias("first_created"),
        F.max("_last").alias("last_created"),
        F.min_by("community", F.struct(-F.col("_n"), F.col("community"))).alias("top_community"),
        F.max("_n").alias("_top")) \
        .withColumn("top_share", F.col("_top") / F.col("comments")).drop("_top")


def forum_author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of every live forum author over current comments."""
    act = author_activity(corpus.live_comments(current(spark, tables_dir, "author", "community", "created_utc")))
    return act.select("author", F.col("comments").cast("long"), F.col("communities").cast("long"),
                      "first_created", "last_created", "top_community", "top_share")


def forum_shortlist_profile(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The term-space shortlist with each author's activity and profile link."""
    best = forum_tfidf_match(spark, tables_dir, k)
    act = forum_author_activity(spark, tables_dir)
    return (best.join(act, "author", "left")
            .select("rank", "author", "score", "comments", "communities", "top_community", "last_created",
                    profile_url(F.col("author")).alias("profile_url")))


def community_match(spark: SparkSession, tables_dir: str, target_id: int = 1) -> DataFrame:
    """Forum communities ranked by TF-IDF cosine of their combined comments to the target.

    Each community is one document (every term counts, N = communities + 1).
    """
    live = corpus.live_comments(current(spark, tables_dir, "author", "body", "community"))
    tf_c = count_terms(live.where(F.col("body").isNotNull()), "body", FORUM_RULES, ["community"])
    target = corpus.target_document(read_table(spark, tables_dir, "target_lines"), target_id)
    tf = with_target(tf_c.withColumnRenamed("community", "name"),
                     count_terms(target, "text", FORUM_RULES, []), "name")
    n_docs = document_count(live.select("community").distinct()) + 1
    df = tf.groupBy("term").agg(F.count("*").alias("doc_freq"))
    weights = (tf.join(df, "term")
               .select("is_target", "name", "term", (F.col("tf") * idf_column(n_docs, F.col("doc_freq"))).alias("weight")))
    scores = score_against_target(weights, "name").where(F.col("score").isNotNull())
    ranked = rank_by(scores.select(F.col("name").alias("community"), "score"), [F.desc("score"), F.asc("community")])
    return ranked.select("community", "score", "rank")


RUN_ROWS = 100_000


def forum_late_arrivals(spark: SparkSession, tables_dir: str, lateness: str = "1 day") -> DataFrame:
    """Rows written more than ``lateness`` before the latest writing time of all earlier
    rows in table order, as a streaming watermark would flag them.

    Table order is that of the files by name and of the rows in each. The running maximum is
    computed per run of ``RUN_ROWS`` rows, and the runs' maxima are carried forward through a
    table with one row per run, so no task sees more than its own runs.
    """
    rows = (read_table(spark, tables_dir, "forum_comments")
            .select("comment_id", "created_utc", "retrieved_on", F.col("_metadata.row_index").alias("_idx"),
                    F.struct(F.col("_metadata.file_path").alias("file"),
                             F.floor(F.col("_metadata.row_index") / RUN_ROWS).alias("run")).alias("_part")))
    within = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_seen", F.max("created_utc").over(within))
    part_max = rows.groupBy("_part").agg(F.max("created_utc").alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pmax").over(earlier).alias("_carried"))
    seen = F.greatest(F.col("_seen"), F.col("_carried"))
    marked = (rows.join(F.broadcast(carried), "_part")
              .withColumn("watermark", seen - F.expr(f"INTERVAL {lateness}")))
    late = marked.where(F.col("created_utc") < F.col("watermark"))
    lag = F.floor((F.unix_micros("watermark") - F.unix_micros("created_utc")) / F.lit(1_000_000)).cast("long")
    return late.select("comment_id", "created_utc", "retrieved_on", "watermark", lag.alias("lag_seconds"))


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct live authors per community and month of writing.

    Counted in two aggregation steps (distinct triples, then a count per group), which
    combine map-side and never hold a group's author set in one place; the counts are
    exact, well within the allowed estimation error.
    """
    live = corpus.live_comments(current(spark, tables_dir, "author", "community", "created_utc"))
    month = F.trunc(utc_date(F.col("created_utc")), "month")
    triples = live.select("community", month.alias("month"), "author").distinct()
    return triples.groupBy("community", "month").agg(F.count("*").alias("authors"))


def heavy_terms_approx(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent terms of forum author documents with their counts.

    Counts are summed map-side per term and the top k taken per partition before one small
    merge; the result is exact.
    """
    live = corpus.live_comments(current(spark, tables_dir, "author", "body"))
    counts = count_terms(live.where(F.col("body").isNotNull()), "body", FORUM_RULES, []).withColumnRenamed("tf", "estimate")
    return top_k(counts, [F.desc("estimate"), F.asc("term")], k).select("term", F.col("estimate").cast("long"))


def forum_community_shortlist(spark: SparkSession, tables_dir: str, k: int = 5, target_id: int = 1) -> DataFrame:
    """Per forum community, the k authors closest to the target in term space among those
    whose top community it is: (community, rank, author, score)."""
    scores = score_against_target(forum_weights(spark, tables_dir, target_id=target_id).weights, "author")
    home = author_activity(corpus.live_comments(current(spark, tables_dir, "author", "community", "created_utc"))).select(
        "author", F.col("top_community").alias("community"))
    ranked = top_k_per_group(scores.where(F.col("score").isNotNull()).join(home, "author"), ["community"],
                             [F.desc("score"), F.asc("author")], k)
    return ranked.select("community", F.col("rank").cast("long"), "author", "score")


def forum_reply_influence(spark: SparkSession, tables_dir: str, target_id: int = 1) -> DataFrame:
    """Authors who draw replies from people matching the target, so that inviting them brings
    others along: (author, score, influence, comments_answered), one row per live author.

    ``score`` is the author's term-space cosine to the target, 0 without one. Attention starts
    with the authors in proportion to it and follows their replies to other authors. Replies to
    unknown comments don't count. Without any positive score the result is empty.
    """
    folder = new_output_dir(spark, "forum_reply_influence")
    scored = score_against_target(forum_weights(spark, tables_dir, target_id, work_dir=folder).weights, "author")
    live = store(corpus.live_comments(current(spark, tables_dir, "author", "parent_id")), f"{folder}/comments")
    authors = (live.select("author").distinct().join(scored, "author", "left")
               .select("author", F.coalesce("score", F.lit(0.0)).alias("score")))
    authors = store(authors, f"{folder}/authors")
    answers = (live.select("author", F.col("parent_id"))
               .join(live.select(F.concat(F.lit("t1_"), "comment_id").alias("parent_id"), F.col("author").alias("parent")), "parent_id")
               .where(F.col("author") != F.col("parent")))
    replies = store(answers.groupBy("author", "parent", "parent_id").agg(F.count("*").alias("n")), f"{folder}/replies")
    total = authors.select(F.sum("score")).scalar()
    base = authors.where(total > 0).select("author", (F.col("score") / total).alias("base"))
    influence = reply_influence(replies.groupBy("author", "parent").agg(F.sum("n").alias("n")), base)
    answered = replies.groupBy(F.col("parent").alias("author")).agg(F.count_distinct("parent_id").alias("comments_answered"))
    return (authors.where(total > 0).join(influence, "author", "left").join(answered, "author", "left")
            .select("author", "score", F.coalesce("influence", F.lit(0.0)).alias("influence"),
                    F.coalesce("comments_answered", F.lit(0)).alias("comments_answered")))
