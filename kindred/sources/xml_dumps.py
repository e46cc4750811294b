"""Q&A site dumps: one folder per site, ``<root>/<host>.7zFOLDER/<Table>.xml``, each file
holding ``<row .../>`` elements with the data in attributes, laid out in any well-formed way.

No attribute value can hold a plain '<', so files are read as text that is cut there: large dumps
split across many tasks, and a row may span lines or share one. Each row is parsed with
``from_xml`` against a fixed schema of string attributes, and ids and numbers are cast
with ``try_cast`` so that one bad value marks its row instead of failing the scan. Rows inside
comments are left out, also where a comment spans tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.functions.text import host_of, is_meta_host, site_label

# Attributes read from each table, with the column each becomes and its type.
DUMP_COLUMNS = {
    "Users.xml": [("Id", "user_id", "bigint"), ("DisplayName", "display_name", "string"),
                  ("AboutMe", "about_me", "string"), ("Reputation", "reputation", "bigint"),
                  ("CreationDate", "creation_date", "timestamp"), ("AccountId", "account_id", "bigint")],
    "Posts.xml": [("Id", "post_id", "bigint"), ("PostTypeId", "post_type_id", "int"),
                  ("ParentId", "parent_id", "bigint"), ("OwnerUserId", "owner_user_id", "bigint"),
                  ("Title", "title", "string"), ("Tags", "tags", "string"), ("Body", "body", "string"),
                  ("Score", "score", "int"), ("CreationDate", "creation_date", "timestamp")],
    "Comments.xml": [("Id", "comment_id", "bigint"), ("PostId", "post_id", "bigint"),
                     ("UserId", "user_id", "bigint"), ("Text", "text", "string"),
                     ("Score", "score", "int"), ("CreationDate", "creation_date", "timestamp")],
}
# A row element from its name to its end; '>' may stand in quoted values.
ROW = r"""(?s)^row(?=[\s/>])(?:[^"'>]++|"[^"]*+"|'[^']*+')*+"""
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "timestamp":
        return F.try_to_timestamp(raw)
    return raw.try_cast(kind)


def read_dump_rows(spark: SparkSession, root: str, table: str, keep_meta: bool = False) -> DataFrame:
    """Every ``<row/>`` of ``<root>/*.7zFOLDER/<table>``, and where comments begin and end:
    (site, host, file, line, attrs..., path, at, is_row, opens, closes).

    ``line`` is the row's text. ``at`` orders the pieces of a file. Write the result before
    :func:`without_comments` reads it, as ``at`` holds for one scan. Meta sites (a dot-separated
    host label exactly 'meta') are skipped unless ``keep_meta``.
    """
    attrs = DUMP_COLUMNS[table]
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a, _, _ in attrs])
    pieces = (spark.read.option("lineSep", "<").text(f"{root.rstrip('/')}/*.7zFOLDER/{table}")
              .select("value", F.col("_metadata.file_path").alias("path"),
                      F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n")).alias("at")))
    host = host_of(F.col("path"))
    if not keep_meta:
        pieces = pieces.where(~is_meta_host(host))
    row = F.regexp_extract("value", ROW, 0)
    marked = (pieces.withColumns({"_row": row, "closes": F.col("value").contains("-->")})
              .withColumns({"is_row": F.col("_row") != "", "opens": F.col("value").startswith("!--") & ~F.col("closes")})
              .where("is_row or opens or closes"))
    element = F.concat(F.lit("<"), F.rtrim(F.col("_row"), F.lit("/")), F.lit("/>"))
    parsed = marked.select(host.alias("host"), site_label(host).alias("site"), F.lit(table).alias("file"), element.alias("line"),
                           F.when(F.col("is_row"), F.from_xml(element, schema, XML_OPTIONS)).alias("_x"),
                           "path", "at", "is_row", "opens", "closes")
    return parsed.select("site", "host", "file", "line", *[F.col(f"_x._{a}").alias(f"_raw_{name}") for a, name, _ in attrs],
                         "path", "at", "is_row", "opens", "closes")


def without_comments(rows: DataFrame) -> DataFrame:
    """The rows of a written :func:`read_dump_rows` that don't stand in a comment.

    Only marks are ordered; what they enclose is joined by file as a list of stretches.
    """
    marks = rows.where("opens or closes").select("path", "at", "opens", "closes")
    later = Window.partitionBy("path").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    closed_at = F.last(F.when(F.col("closes"), F.col("at")), ignorenulls=True).over(later)
    comments = (marks.withColumn("end", closed_at).where("opens").groupBy("path")
                .agg(F.collect_list(F.struct(F.col("at").alias("start"), "end")).alias("_comments")))
    inside = F.exists("_comments", lambda c: (F.col("at") > c["start"]) & (c["end"].isNull() | (F.col("at") <= c["end"])))
    return (rows.where("is_row").join(comments, "path", "left").where(~F.coalesce(inside, F.lit(False)))
            .drop("_comments", "path", "at", "is_row", "opens", "closes"))


def typed_rows(rows: DataFrame, table: str) -> DataFrame:
    """Cast raw attributes to the table's types: (site, file, line, <columns>, valid_id)."""
    attrs = DUMP_COLUMNS[table]
    id_name = attrs[0][1]
    cols = [_typed(F.col(f"_raw_{name}"), kind).alias(name) for _, name, kind in attrs]
    return rows.select("site", "host", "file", "line", *cols, *[c for c in ("path", "at", "is_row", "opens", "closes") if c in rows.columns],
                       F.col(f"_raw_{id_name}").alias("_raw_id")) \
        .withColumn("valid_id", F.col(id_name).isNotNull())
