"""Building author documents from Q&A dumps, forum comments and target texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.text import clean_tags, host_of, is_meta_host, site_label

PROFILE, POST, COMMENT = 0, 1, 2
DELETED = "[deleted]"


def ordered_concat(order: list[str], text: str, sep: str, keep: Column | None = None) -> Column:
    """Aggregate: the group's ``text`` values joined by ``sep`` in ``order`` order.

    ``keep`` selects which rows take part; the others add nothing, not even a separator.
    The text itself is the last sort key, so equal keys still give one fixed result.
    """
    item = F.struct(*[F.col(c) for c in order], F.col(text).alias("_text"))
    if keep is not None:
        item = F.when(keep, item)
    parts = F.array_sort(F.collect_list(item))
    return F.array_join(F.transform(parts, lambda x: x["_text"]), sep)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a plain scan over all cores when it has fewer partitions than cores.

    Large inputs already arrive in many splits and are left alone; a few big unsplittable
    files (one row group each) would otherwise leave most cores idle during tokenising. Only
    for scans: asking a plan with a shuffle for its partitions would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_site(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``site`` (host up to its first dot) and drop rows of meta sites."""
    host = host_of(F.col(source_col))
    return df.where(~is_meta_host(host)).withColumn("site", site_label(host))


def user_directory(users: DataFrame) -> DataFrame:
    """Id-to-name table per site: (site, user_id, display_name); a missing name is ''."""
    return (with_site(users)
            .where(F.col("user_id").isNotNull())
            .select("site", "user_id", F.coalesce("display_name", F.lit("")).alias("display_name")))


def qa_fragments(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every piece of Q&A text with its author id: (site, user_id, kind, seq, text).

    kind 0 is a profile (seq = user id), 1 a post (its tags as words, a space, its body;
    seq = post id) and 2 a comment (seq = comment id). Meta sites are left out.
    """
    profiles = (with_site(users).where(F.col("user_id").isNotNull())
                .select("site", "user_id", F.lit(PROFILE).alias("kind"),
                        F.col("user_id").alias("seq"),
                        F.coalesce("about_me", F.lit("")).alias("text")))
    post_text = F.when(F.col("tags").isNull(), F.col("body")).otherwise(
        F.concat(clean_tags(F.col("tags")), F.lit(" "), F.col("body")))
    post_rows = (with_site(posts)
                 .select("site", F.col("owner_user_id").alias("user_id"), F.lit(POST).alias("kind"),
                         F.col("post_id").alias("seq"), F.coalesce(post_text, F.lit("")).alias("text")))
    comment_rows = (with_site(comments)
                    .select("site", "user_id", F.lit(COMMENT).alias("kind"),
                            F.col("comment_id").alias("seq"),
                            F.coalesce("text", F.lit("")).alias("text")))
    return profiles.unionByName(post_rows).unionByName(comment_rows)


def unresolved_fragments(fragments: DataFrame, directory: DataFrame) -> DataFrame:
    """Per (site, kind) of posts and comments: all rows, rows without owner, rows whose owner is unknown."""
    known = directory.select("site", "user_id").distinct().withColumn("_known", F.lit(True))
    rows = fragments.where(F.col("kind").isin(POST, COMMENT)).join(known, ["site", "user_id"], "left")
    return (rows.groupBy("site", "kind")
            .agg(F.count("*").alias("fragments"),
                 F.count_if(F.col("user_id").isNull()).alias("null_owner"),
                 F.count_if(F.col("user_id").isNotNull() & F.col("_known").isNull()).alias("unknown_owner")))


def attributed_fragments(fragments: DataFrame, directory: DataFrame) -> DataFrame:
    """Fragments with known authors, named: (site, user_id, display_name, kind, seq, text)."""
    return fragments.join(directory, ["site", "user_id"])


def user_documents(fragments: DataFrame, directory: DataFrame) -> DataFrame:
    """One document per (site, user_id) in the directory: non-empty fragments joined by one
    space in (kind, seq) order. Users without any text get no row."""
    named = attributed_fragments(fragments, directory)
    docs = (named.groupBy("site", "user_id", "display_name")
            .agg(ordered_concat(["kind", "seq"], "text", " ", keep=F.col("text") != "").alias("text")))
    return docs.where(F.col("text") != "")


def author_documents(user_docs: DataFrame) -> DataFrame:
    """Merge user documents sharing a display name, within and across sites, ordered by
    (site, user_id) and joined by one space: (username, text, n_users)."""
    return (user_docs.groupBy(F.col("display_name").alias("username"))
            .agg(ordered_concat(["site", "user_id"], "text", " ").alias("text"),
                 F.count("*").alias("n_users")))


def target_documents(target_lines: DataFrame) -> DataFrame:
    """Each target's lines, in line order, joined by one space and kept exactly: (target_id, text, n_lines)."""
    return (target_lines.groupBy("target_id")
            .agg(ordered_concat(["line_no"], "text", " ").alias("text"),
                 F.count("*").alias("n_lines")))


def target_document(target_lines: DataFrame, target_id: int) -> DataFrame:
    """The one document of ``target_id`` (no row when it has no lines)."""
    return target_documents(target_lines.where(F.col("target_id") == target_id))


FORUM_COLUMNS = ["comment_id", "author", "body", "score_hidden", "community", "created_utc",
                 "retrieved_on", "score", "parent_id", "link_id"]


def current_comments(comments: DataFrame) -> DataFrame:
    """One row per comment_id: the capture with the greatest retrieved_on, unchanged.

    Rows equal in (comment_id, retrieved_on) are copies, so the pick is unique. The
    aggregation combines copies map-side before the shuffle.
    """
    cols = [c for c in comments.columns if c != "comment_id"]
    latest = F.max_by(F.struct(*cols), "retrieved_on")
    return comments.groupBy("comment_id").agg(latest.alias("_r")).select("comment_id", "_r.*")


def live_comments(current: DataFrame) -> DataFrame:
    """Current comments whose author is not '[deleted]'."""
    return current.where(F.col("author") != DELETED)


def forum_author_documents(current: DataFrame) -> DataFrame:
    """One document per forum author: non-null bodies joined by '. ' in (created_utc,
    comment_id) order; n_comments counts null bodies too. Empty documents get no row."""
    docs = (live_comments(current).groupBy("author")
            .agg(ordered_concat(["created_utc", "comment_id"], "body", ". ",
                                keep=F.col("body").isNotNull()).alias("text"),
                 F.count("*").alias("n_comments")))
    return docs.where(F.col("text") != "")


def forum_document_authors(current: DataFrame) -> DataFrame:
    """The authors that :func:`forum_author_documents` gives a row, without building the text.

    A document is non-empty when it has a non-empty body or two bodies of any kind (their
    separator alone is text).
    """
    stats = (live_comments(current).groupBy("author")
             .agg(F.count("body").alias("_bodies"), F.max(F.length("body")).alias("_longest")))
    return stats.where((F.col("_bodies") >= 2) | (F.col("_longest") > 0)).select("author")
