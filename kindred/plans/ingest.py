"""Loading jobs: Q&A XML site dumps, compressed forum comment dumps, and merging a newer
Q&A dump into tables loaded before; also target texts and earlier rankings.

These jobs take a folder of files and an output folder, write their tables there (fresh
subfolders, never overwriting) and return a summary or the loaded table. Tables are named as
the other jobs read them, so a folder loaded here can be given to those as ``tables_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.text import message_url, profile_url
from kindred.operators import corpus
from kindred.operators.ranking import rank_by
from kindred.plans import qa, topics
from kindred.session import new_output_dir
from kindred.sources import json_dumps, xml_dumps
from kindred.sources.sinks import CSV_WRITE_OPTIONS, read_scores_csv, store, write_lines
from kindred.sources.text_files import read_target_text

TABLE_NAMES = {"Users.xml": "qa_users", "Posts.xml": "qa_posts", "Comments.xml": "qa_comments"}


def ingest_qa_dumps(spark: SparkSession, root: str, out_dir: str, sites: list[str] | None = None) -> DataFrame:
    """Load the Users, Posts and Comments dumps under ``root`` of ``sites``, or of every non-meta site.

    Rows with a valid integer Id go to ``<out_dir>/qa_<users|posts|comments>.parquet`` with
    ``site`` and ``source_file`` columns; rows without one go, with their text, to ``<out_dir>/quarantine``.
    Returns one row per site's full host name and file: (site, file, rows_read, rows_accepted, rows_rejected).
    """
    summaries = []
    for file_name, table in TABLE_NAMES.items():
        raw = xml_dumps.read_dump_rows(spark, root, file_name)
        if sites is not None:
            raw = raw.where(F.col("site").isin(sites))
        rows = xml_dumps.without_comments(store(xml_dumps.typed_rows(raw, file_name), f"{out_dir}/_parsed_{table}"))
        cols = [name for _, name, _ in xml_dumps.DUMP_COLUMNS[file_name]]
        source = F.concat("host", F.lit(".7zFOLDER/"), "file").alias("source_file")
        (rows.where("valid_id").select("site", source, *cols)
         .write.mode("errorifexists").parquet(f"{out_dir}/{table}.parquet"))
        (rows.where(~F.col("valid_id"))
         .select("site", "file", F.col("_raw_id").alias("raw_id"), "line")
         .write.mode("append").parquet(f"{out_dir}/quarantine"))
        summaries.append(rows.groupBy(F.col("host").alias("site"), "file").agg(
            F.count("*").alias("rows_read"),
            F.count_if("valid_id").alias("rows_accepted"),
            F.count_if(~F.col("valid_id")).alias("rows_rejected")))
    return reduce(DataFrame.unionByName, summaries)


def match_dumps(spark: SparkSession, root: str, target_path: str, sites: list[str] | None = None,
                keep_unresolved: bool = True, out_dir: str | None = None) -> DataFrame:
    """From site dump folders and a target text file to the ranking of authors: (username, score, rank).

    Only ``sites`` are read (default: all but meta sites). Posts and comments without a known user
    are ranked under the names '' and 'null' unless ``keep_unresolved`` is off. The loaded tables
    go to ``<out_dir>/tables`` and the ranking, also as one headerless CSV file, to ``<out_dir>/ranking``.
    """
    out_dir = out_dir or new_output_dir(spark, "match_dumps")
    ingest_qa_dumps(spark, root, f"{out_dir}/tables", sites)
    load_targets(spark, target_path, f"{out_dir}/tables")
    return qa.qa_author_match(spark, f"{out_dir}/tables", out_dir=f"{out_dir}/ranking", keep_unresolved=keep_unresolved)


def ingest_comment_dumps(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load every forum dump file under ``root`` into the current-comment table.

    Lines that are not comment records and files that cannot be decoded go to
    ``<out_dir>/quarantine``; the comment table (one row per comment_id, latest capture,
    without score_hidden) goes to ``<out_dir>/forum_comments.parquet`` and is returned.
    """
    parsed = store(json_dumps.parse_comment_lines(json_dumps.read_comment_lines(spark, root)),
                   f"{out_dir}/_parsed")
    parsed.where(F.col("error").isNotNull()).select("path", "line", "error") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    comments = parsed.where(F.col("error").isNull()).select(*corpus.FORUM_COLUMNS)
    current = corpus.current_comments(comments).drop("score_hidden")
    return store(current.select(*[c for c in corpus.FORUM_COLUMNS if c != "score_hidden"]),
                 f"{out_dir}/forum_comments.parquet")


def report_comment_dumps(spark: SparkSession, root: str, target_path: str, threshold: float = 0.7, shown_above: float = 0.85,
                         out_dir: str | None = None) -> DataFrame:
    """From compressed forum dumps and a target text file to an outreach report: (username, link, score).

    The dumps are loaded to ``<out_dir>/tables`` and all authors ranked by topics, which leaves the
    ranking as one headerless CSV file under ``<out_dir>/ranking``. The report is made from that
    file: authors above ``threshold`` with a message link, and their score if above
    ``shown_above``. Message and profile links are also written as text, one per line.
    """
    out_dir = out_dir or new_output_dir(spark, "report_comment_dumps")
    ingest_comment_dumps(spark, root, f"{out_dir}/tables")
    load_targets(spark, target_path, f"{out_dir}/tables")
    topics.forum_author_match(spark, f"{out_dir}/tables", out_dir=f"{out_dir}/ranking")
    chosen = read_scores_csv(spark, f"{out_dir}/ranking/scores_csv").where(F.col("score") > threshold)
    for name, link in (("message_links", message_url), ("profile_links", profile_url)):
        write_lines(chosen.select(link(F.col("username")).alias("link")), "link", f"{out_dir}/{name}")
    return chosen.select("username", message_url(F.col("username")).alias("link"),
                         F.when(F.col("score") > shown_above, F.col("score")).alias("score"))


def load_targets(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load sample texts, one file per target in path order, as ``<out_dir>/target_lines.parquet``."""
    return store(read_target_text(spark, path), f"{out_dir}/target_lines.parquet")


def load_ranking(spark: SparkSession, path: str, out_dir: str, export_id: int = 1, with_site: bool = False) -> DataFrame:
    """Load a ranking's CSV file for the report jobs, as ``<out_dir>/score_exports.parquet``.

    A name with line breaks stays one line of the table.
    """
    rows = read_scores_csv(spark, path, with_site)
    lines = rows.select(F.to_csv(F.struct(*rows.columns), CSV_WRITE_OPTIONS).alias("line"),
                        F.monotonically_increasing_id().alias("_order"))
    name = "ranking_by_site.csv" if with_site else "ranking.csv"
    return store(rank_by(lines, ["_order"], "line_no")
                 .select(F.lit(export_id).cast("long").alias("export_id"), F.lit(name).alias("file_name"), "line_no", "line"),
                 f"{out_dir}/score_exports.parquet")


def _same(a: str, b: str, cols: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols])


def merge_snapshot(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``new`` into ``old`` by ``keys``: new keys are inserted, changed rows updated,
    identical rows kept, rows only in ``old`` kept.

    Returns the merged table with each row's ``_status``. Rows that share a key, or have none,
    are matched in the order of their values, each with one row of the other side at most. The
    full outer join shuffles both sides on the key once.
    """
    cols = [c for c in new.columns if c not in keys]
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*cols))
    in_old = F.col("o._present").isNotNull()
    in_new = F.col("n._present").isNotNull()
    status = (F.when(in_new & ~in_old, F.lit("inserted"))
              .when(in_new & in_old & ~_same("o", "n", cols), F.lit("updated"))
              .when(in_new, F.lit("unchanged")).otherwise(F.lit("kept")))
    j = (old.withColumns({"_present": F.lit(True), "_nth": nth}).alias("o")
         .join(new.withColumns({"_present": F.lit(True), "_nth": nth}).alias("n"),
               _same("o", "n", [*keys, "_nth"]), "full_outer"))
    return j.select(*[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in new.columns],
                    status.alias("_status"))


def count_changes(merged: DataFrame, group: str) -> DataFrame:
    """Rows inserted, updated and unchanged per ``group`` of a merged table."""
    return merged.groupBy(group).agg(*[F.count_if(F.col("_status") == s).alias(s)
                                       for s in ("inserted", "updated", "unchanged")])


def refresh_tables(spark: SparkSession, old_tables: dict[str, DataFrame], new_tables: dict[str, DataFrame],
                   keys: dict[str, list[str]], out_dir: str) -> DataFrame:
    """Merge each newer table into its old load, write the merged tables under ``out_dir``
    with each row's ``_status``,
    and return per source_file counts of inserted, updated and unchanged rows."""
    counts = []
    for name, new in new_tables.items():
        merged = store(merge_snapshot(old_tables[name], new, keys[name]), f"{out_dir}/{name}")
        counts.append(count_changes(merged, "source_file"))
    return reduce(DataFrame.unionByName, counts)
