"""Structured Streaming jobs over the forum comment dump.

The dump arrives as files in a folder (one micro-batch reads ``max_files_per_trigger``
files). Comments and documents go to keyed tables (:mod:`kindred.streaming.keyed_log`), from
which a micro-batch reads only the buckets of its own comments and authors. Counts are kept as
logs of changes that readers add up. Of several attempts at a micro-batch one complete attempt
is read, so restarts from the checkpoint never lose or double a row. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kindred.operators import corpus
from kindred.plans.forum import author_term_counts, best_authors
from kindred.functions.text import FORUM_RULES
from kindred.operators.similarity import score_against_target
from kindred.operators.weighting import count_terms, document_count, tfidf, vocabulary, with_target
from kindred.streaming.keyed_log import KeyedLog, complete_folders

FORUM_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("community", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("retrieved_on", T.TimestampType()),
    T.StructField("score", T.LongType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
])
COMMENT_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FORUM_SCHEMA)


def comment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The forum dump folder as a stream of comment rows, oldest files first."""
    return (spark.readStream.schema(FORUM_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------------------------------
# Upserted comment table
# ---------------------------------------------------------------------------------------

def comment_table(table_dir: str, compact_every: int = 8) -> KeyedLog:
    """The comment table: the newest capture (greatest retrieved_on) per comment_id."""
    return KeyedLog(table_dir, COMMENT_COLUMNS, "comment_id", ("comment_id",), "retrieved_on", compact_every)


def read_comment_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted comment table, one row per comment_id."""
    return comment_table(table_dir).read(spark).select(*corpus.FORUM_COLUMNS)


def ingest_comments(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 1, compact_every: int = 8) -> StreamingQuery:
    """Stream the dump into a table keyed by comment_id that keeps the latest capture.

    Each micro-batch adds its own newest capture per id; an older or identical capture
    arriving later never wins on read. Runs until the folder is consumed.
    """
    table = comment_table(table_dir, compact_every)
    q = (comment_stream(spark, source_dir, max_files_per_trigger).writeStream
         .foreachBatch(lambda batch, epoch: table.write(corpus.current_comments(batch), epoch))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    return run_to_end(q)


# ---------------------------------------------------------------------------------------
# Logs of changes to counts
# ---------------------------------------------------------------------------------------

SNAPSHOTS, RUNS = "_snapshots", "_runs"


def _complete_folders(spark: SparkSession, table_dir: str, kind: str) -> dict[int, str]:
    """Folders under ``<table_dir>/<kind>`` that were written to the end: epoch -> folder. Of
    several attempts at one epoch, one is taken."""
    folders = sorted(complete_folders(spark, f"{table_dir}/{kind}/*"), reverse=True)
    return {int(f.rsplit("=", 1)[1].split("-")[0]): f for f in folders}


def _snapshot_epochs(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Complete snapshots of a log: last covered epoch -> folder."""
    return _complete_folders(spark, table_dir, SNAPSHOTS)


def _latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The newest complete snapshot of a log and the last epoch it covers."""
    found = _snapshot_epochs(spark, table_dir)
    if not found:
        return None, -1
    upto = max(found)
    return spark.read.parquet(found[upto]), upto


# ---------------------------------------------------------------------------------------
# Distinct comments per community and day
# ---------------------------------------------------------------------------------------

def community_daily_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1, compact_every: int = 8) -> StreamingQuery:
    """Stream distinct comment counts per (community, UTC day of writing).

    Counts are exact for any arrival order: a keyed table (``<table_dir>/_counted``) tells where each
    comment's latest capture counts, so a repeat never counts again, and a later capture in another
    community or with another day takes the comment's count along. Each micro-batch writes by how
    much it changed the counts of which groups; readers add these changes up.
    """
    day = F.floor(F.unix_micros("created_utc") / F.lit(86_400_000_000)).cast("int")
    counted = KeyedLog(f"{table_dir}/_counted", "comment_id string, community string, day int, retrieved_on timestamp",
                       "comment_id", ("comment_id",), "retrieved_on", compact_every)

    def add(batch: DataFrame, epoch: int) -> None:
        new = corpus.current_comments(batch.select("comment_id", "community", day.alias("day"), "retrieved_on"))
        before = counted.lookup(new, epoch - 1).select(
            "comment_id", F.col("community").alias("_community"), F.col("day").alias("_day"), F.col("retrieved_on").alias("_seen"))
        newer = new.join(before, "comment_id", "left").where("_seen is null or retrieved_on > _seen").persist()
        left = newer.where("_seen is not null").select("_community", "_day", F.lit(-1).alias("change"))
        changes = newer.select("community", "day", F.lit(1).alias("change")).union(left)
        write_run(changes.groupBy("community", "day").agg(F.sum("change").alias("comments")).where("comments != 0"), table_dir, epoch)
        counted.write(newer.select(*new.columns), epoch)
        newer.unpersist()
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_summed(spark, table_dir, ["community", "day"], ["comments"], epoch)

    q = (comment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(add)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return run_to_end(q)


def read_community_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Comments per (community, day) so far."""
    return (read_summed(spark, table_dir, ["community", "day"], ["comments"]).where("comments > 0")
            .select("community", F.date_from_unix_date("day").alias("day"), "comments"))


# ---------------------------------------------------------------------------------------
# Author documents kept current
# ---------------------------------------------------------------------------------------

def upsert_comments(batch: DataFrame, comments_dir: str, epoch: int, compact_every: int = 8) -> tuple[DataFrame, DataFrame]:
    """Record a micro-batch's captures. Returns the authors whose comments it changes (persisted),
    the new captures' and those the comments had before, and all current comments of these authors.

    One table tells each comment's latest author. Another holds the comments by author; when a
    later capture names another author, it is filed under the earlier one too, where it
    takes the comment's place. Both are read only where the batch's comments and authors are.
    """
    latest = KeyedLog(f"{comments_dir}/latest", "comment_id string, author string, retrieved_on timestamp",
                      "comment_id", ("comment_id",), "retrieved_on", compact_every)
    by_author = KeyedLog(f"{comments_dir}/by_author", f"owner string, {COMMENT_COLUMNS}",
                         "owner", ("owner", "comment_id"), "retrieved_on", compact_every)
    new = corpus.current_comments(batch)
    before = latest.lookup(new, epoch - 1).select(
        "comment_id", F.col("author").alias("_before"), F.col("retrieved_on").alias("_seen"))
    newer = new.join(before, "comment_id", "left").where("_seen is null or retrieved_on > _seen").persist()
    latest.write(newer.select("comment_id", "author", "retrieved_on"), epoch)
    left = newer.where("_before != author").withColumn("owner", F.col("_before"))
    filed = (newer.withColumn("owner", F.col("author")).unionByName(left).where(F.col("owner") != corpus.DELETED)
             .select("owner", *corpus.FORUM_COLUMNS))
    by_author.write(filed, epoch)
    touched = filed.select("owner").distinct().persist()
    touched.count()
    newer.unpersist()
    comments = by_author.lookup(touched, epoch).where("owner = author").select(*corpus.FORUM_COLUMNS)
    return touched.withColumnRenamed("owner", "author"), comments


def document_table(docs_dir: str, compact_every: int = 8) -> KeyedLog:
    """The newest document per author; null text where it became empty."""
    return KeyedLog(docs_dir, "author string, text string, n_comments long, epoch long", "author", ("author",), "epoch", compact_every)


def author_documents_stream(spark: SparkSession, source_dir: str, comments_dir: str, docs_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1,
                            compact_every: int = 8) -> StreamingQuery:
    """Keep one document per forum author current while the dump streams in.

    Each micro-batch records its captures, then rebuilds the documents of the authors it touched
    (the new captures' authors and the authors those comments had before). An author whose
    document became empty gets a row with null text, which readers drop.
    """
    table = document_table(docs_dir, compact_every)

    def upsert(batch: DataFrame, epoch: int) -> None:
        touched, comments = upsert_comments(batch, comments_dir, epoch, compact_every)
        docs = corpus.forum_author_documents(comments)
        rebuilt = (touched.join(docs, "author", "left")
                   .select("author", "text", F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments")))
        table.write(rebuilt.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
        touched.unpersist()

    q = (comment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return run_to_end(q)


def read_author_documents(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Newest document per author, without authors whose document is empty."""
    return document_table(docs_dir).read(spark).select("author", "text", "n_comments").where("text is not null")


# ---------------------------------------------------------------------------------------
# Ranking refreshed per micro-batch
# ---------------------------------------------------------------------------------------

def rank_comments(table: DataFrame, target_text: DataFrame, k: int = 15, min_df: int = 5) -> DataFrame:
    """Term-space ranking of the authors of a comment table against one target document."""
    live = corpus.live_comments(table)
    tf = author_term_counts(live)
    authors = corpus.forum_document_authors(live)
    return _rank(tf, authors, target_text, k, min_df)


def _rank(author_tf: DataFrame, authors: DataFrame, target_text: DataFrame, k: int, min_df: int) -> DataFrame:
    target_tf = count_terms(target_text, "text", FORUM_RULES, [])
    tf = with_target(author_tf, target_tf, "author")
    n_docs = document_count(authors) + 1
    weights = tfidf(tf, vocabulary(tf, min_df), n_docs, "author")
    return best_authors(score_against_target(weights, "author"), k).select("author", "score", "rank")


def write_run(df: DataFrame, table_dir: str, epoch: int) -> None:
    """Write one attempt at an epoch into a folder of its own, which counts once it is complete."""
    df.write.mode("errorifexists").parquet(f"{table_dir}/{RUNS}/epoch={epoch}-{uuid.uuid4().hex}")


def read_runs(spark: SparkSession, table_dir: str, after: int, upto: int | None = None) -> DataFrame | None:
    """Rows of one complete attempt for each epoch behind ``after``, so that neither a replayed
    micro-batch nor one that was cut off while writing counts. None without such epochs."""
    runs = _complete_folders(spark, table_dir, RUNS)
    chosen = [path for epoch, path in runs.items() if epoch > after and (upto is None or epoch <= upto)]
    return spark.read.parquet(*chosen) if chosen else None


def read_summed(spark: SparkSession, table_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Totals per key of a signed delta log: the newest snapshot plus the deltas after it."""
    snapshot, upto = _latest_snapshot(spark, table_dir)
    parts = [df.select(*keys, *values) for df in (snapshot, read_runs(spark, table_dir, upto)) if df is not None]
    rows = parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact_summed(spark: SparkSession, table_dir: str, keys: list[str], values: list[str], upto_epoch: int) -> None:
    """Write the totals up to ``upto_epoch`` as a snapshot (keys whose totals are all zero
    are left out); later reads add only newer deltas. Nothing is deleted."""
    if upto_epoch in _snapshot_epochs(spark, table_dir):
        return
    snapshot, upto = _latest_snapshot(spark, table_dir)
    rows = read_runs(spark, table_dir, upto, upto_epoch).select(*keys, *values)
    if snapshot is not None:
        rows = snapshot.select(*keys, *values).unionByName(rows)
    totals = rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    nonzero = F.greatest(*[F.col(v) != 0 for v in values]) if len(values) > 1 else F.col(values[0]) != 0
    totals.where(nonzero).write.mode("errorifexists").parquet(
        f"{table_dir}/{SNAPSHOTS}/upto={upto_epoch}-{uuid.uuid4().hex}")


def ranking_stream(spark: SparkSession, source_dir: str, target_text: DataFrame, work_dir: str,
                   checkpoint_dir: str, k: int = 15, min_df: int = 5,
                   max_files_per_trigger: int = 1, compact_every: int = 8) -> StreamingQuery:
    """Refresh the term-space ranking over all comments seen so far after each micro-batch.

    Only the micro-batch's text is tokenised. A capture that replaces an earlier one
    retracts the earlier capture's term counts and adds its own, so the per-(author, term)
    counts are kept as a log of signed deltas (``<work_dir>/term_deltas``) next to per-author
    body counts (``<work_dir>/author_deltas``), which decide who has a document. The
    captures themselves go to ``<work_dir>/comments``; each ranking is appended to
    ``<work_dir>/rankings``. Readers take one complete attempt per epoch, so a replayed
    micro-batch is not counted twice.
    """
    target_text = target_text.persist()
    comments = KeyedLog(f"{work_dir}/comments", "comment_id string, author string, body string, retrieved_on timestamp",
                        "comment_id", ("comment_id",), "retrieved_on", compact_every)
    terms_dir, authors_dir, rankings_dir = f"{work_dir}/term_deltas", f"{work_dir}/author_deltas", f"{work_dir}/rankings"

    def refresh(batch: DataFrame, epoch: int) -> None:
        new = corpus.current_comments(batch).select("comment_id", "author", "body", "retrieved_on")
        earlier = comments.lookup(new, epoch - 1).select(
            "comment_id", F.col("author").alias("p_author"), F.col("body").alias("p_body"),
            F.col("retrieved_on").alias("p_retrieved"))
        paired = new.join(earlier, "comment_id", "left")
        wins = paired.where(F.col("p_retrieved").isNull() | (F.col("retrieved_on") > F.col("p_retrieved"))).persist()
        added = wins.select("author", "body", F.lit(1).alias("sign"))
        retracted = wins.where(F.col("p_retrieved").isNotNull()).select(
            F.col("p_author").alias("author"), F.col("p_body").alias("body"), F.lit(-1).alias("sign"))
        changes = corpus.live_comments(added.unionByName(retracted))
        terms = (changes.where(F.col("body").isNotNull())
                 .select("author", "sign", F.explode(FORUM_RULES.terms(F.col("body"))).alias("term"))
                 .where(FORUM_RULES.keep(F.col("term")))
                 .groupBy("author", "term").agg(F.sum("sign").alias("dtf")))
        bodies = changes.groupBy("author").agg(
            F.sum(F.when(F.col("body").isNotNull(), F.col("sign")).otherwise(0)).alias("d_bodies"),
            F.sum(F.when(F.length("body") > 0, F.col("sign")).otherwise(0)).alias("d_nonempty"))
        write_run(terms, terms_dir, epoch)
        write_run(bodies, authors_dir, epoch)
        comments.write(wins.select(*new.columns), epoch)
        wins.unpersist()
        tf = (read_summed(spark, terms_dir, ["author", "term"], ["dtf"])
              .where(F.col("dtf") > 0).withColumnRenamed("dtf", "tf"))
        stats = read_summed(spark, authors_dir, ["author"], ["d_bodies", "d_nonempty"])
        authors = stats.where((F.col("d_bodies") >= 2) | (F.col("d_nonempty") > 0)).select("author")
        write_run(_rank(tf, authors, target_text, k, min_df), rankings_dir, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            compact_summed(spark, terms_dir, ["author", "term"], ["dtf"], epoch)
            compact_summed(spark, authors_dir, ["author"], ["d_bodies", "d_nonempty"], epoch)

    q = (comment_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(refresh)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return run_to_end(q)


def read_latest_ranking(spark: SparkSession, rankings_dir: str) -> DataFrame:
    """The ranking written by the newest micro-batch."""
    newest = max(_complete_folders(spark, rankings_dir, RUNS))
    return read_runs(spark, rankings_dir, newest - 1, newest).select("author", "score", "rank")
