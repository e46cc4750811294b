"""Jobs over exported ranking files and outreach link files.

Exports arrive as lines (``score_exports``: export_id, file_name, line_no, line;
``link_exports``: export_id, line_no, line). Parsing is done with SQL expressions on the
line column, so malformed lines are kept and labelled instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.text import MESSAGE_URL_PREFIX, PROFILE_URL_PREFIX, message_url, profile_url
from kindred.operators.ranking import best_per_key, rank_by
from kindred.session import new_output_dir
from kindred.sources.sinks import read_scores_csv, store, write_lines, write_single_csv
from kindred.sources.tables import read_table

# A comma is a field separator when an even number of double quotes follows it.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A score: optional sign, digits, optional fraction and exponent; or exactly NaN.
SCORE_PATTERN = r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN)\z"
# Names that are never real authors in a ranking: the target row and removed accounts.
NOT_AUTHORS = ("[deleted]", "PROPOSAL")
# Per-site cut-offs of the site report.
SITE_CUTOFFS = {"wellness": 0.2, "woodcraft": 0.1}


def _unquote(field: Column) -> Column:
    """A field wholly in double quotes loses them, and doubled quotes inside become one."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse ranking lines: (export_id, line_no, status, username, score, site).

    Files whose name contains '_by_site' have three fields (username, score, site), the
    others two. status is 'blank' for an empty line, 'ok' when the field count matches and
    the score is a decimal number or 'NaN', else 'invalid'; only 'ok' rows carry values.
    """
    fields = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    expected = F.when(F.col("file_name").contains("_by_site"), F.lit(3)).otherwise(F.lit(2))
    score_text = _unquote(F.get(fields, 1))
    ok = (F.size(fields) == expected) & F.coalesce(score_text.rlike(SCORE_PATTERN), F.lit(False))
    status = (F.when(F.col("line") == "", F.lit("blank"))
              .when(ok, F.lit("ok")).otherwise(F.lit("invalid")))
    parsed = lines.select("export_id", "file_name", "line_no", "line", fields.alias("_f"), status.alias("status"),
                          score_text.alias("_score"))
    is_ok = F.col("status") == "ok"
    return parsed.select(
        "export_id", "line_no", "status",
        F.when(is_ok, _unquote(F.get(F.col("_f"), 0))).alias("username"),
        F.when(is_ok, F.col("_score").cast("double")).alias("score"),
        F.when(is_ok & (F.size("_f") == 3), _unquote(F.get(F.col("_f"), 2))).alias("site"),
        "file_name", "line")


def valid_scores(parsed: DataFrame) -> DataFrame:
    """'ok' rows with a finite score, without the target row and removed accounts."""
    finite = ~F.isnan("score") & (F.abs(F.col("score")) != F.lit(float("inf")))
    return parsed.where((F.col("status") == "ok") & finite & ~F.col("username").isin(*NOT_AUTHORS))


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_score_lines(read_table(spark, tables_dir, "score_exports"))


def score_export_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every exported ranking line parsed with a fixed schema; invalid lines are written,
    with their text, to a quarantine table under ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "score_export_parse")
    parsed = store(_exports(spark, tables_dir), f"{out_dir}/parsed")
    parsed.where(F.col("status") == "invalid").select("export_id", "file_name", "line_no", "line") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return parsed.select("export_id", "line_no", "status", "username", "score", "site")


def clean_scores(spark: SparkSession, tables_dir: str, export_id: int | None = None) -> DataFrame:
    """Valid rows of exported rankings (of one export when ``export_id`` is given)."""
    rows = valid_scores(_exports(spark, tables_dir))
    if export_id is not None:
        rows = rows.where(F.col("export_id") == export_id)
    return rows.select("export_id", "line_no", "username", "score", "site")


def best_per_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's best row per export; ties go to the earliest line."""
    rows = clean_scores(spark, tables_dir)
    best = best_per_key(rows, ["export_id", "username"], [F.desc("score"), F.asc("line_no")])
    return best.select("export_id", "username", "score", "site", "line_no")


def outreach_links(spark: SparkSession, tables_dir: str, export_id: int = 1, threshold: float = 0.7,
                   out_dir: str | None = None) -> DataFrame:
    """Shortlist of an export: valid rows scoring strictly above ``threshold`` with profile
    and message links, one row per source line. The links are also written as two
    one-URL-per-line text folders, ``profile_links`` and ``message_links``."""
    out_dir = out_dir or new_output_dir(spark, "outreach_links")
    rows = clean_scores(spark, tables_dir, export_id).where(F.col("score") > threshold)
    links = store(rows.select("line_no", "username", "score",
                              profile_url(F.col("username")).alias("profile_url"),
                              message_url(F.col("username")).alias("message_url")),
                  f"{out_dir}/shortlist")
    ordered = links.orderBy("line_no")
    write_lines(ordered, "profile_url", f"{out_dir}/profile_links")
    write_lines(ordered, "message_url", f"{out_dir}/message_links")
    return links


def site_report(spark: SparkSession, tables_dir: str, export_id: int = 2,
                cutoffs: dict[str, float] | None = None) -> DataFrame:
    """Rows behind the per-site report tables: valid rows above their site's cut-off, with
    their position in the all-site ranking (ranks are not renumbered per site)."""
    cutoffs = cutoffs or SITE_CUTOFFS
    rows = clean_scores(spark, tables_dir, export_id).where(F.col("score") > min(cutoffs.values()))
    ranked = rank_by(rows, [F.desc("score"), F.asc("username"), F.asc("line_no")])
    cut = F.create_map(*[x for s, c in cutoffs.items() for x in (F.lit(s), F.lit(c))])
    kept = ranked.where(F.col("score") > F.try_element_at(cut, F.col("site")))
    return kept.select("rank", "username", "score", "site", "line_no")


def site_chart_rows(spark: SparkSession, tables_dir: str, export_id: int = 2,
                    cutoffs: dict[str, float] | None = None) -> DataFrame:
    """Rows behind the per-site bar charts: each name once per site with its best score."""
    report = site_report(spark, tables_dir, export_id, cutoffs)
    best = best_per_key(report, ["site", "username"], [F.desc("score"), F.asc("rank")])
    return best.select("site", "username", "score", "rank")


def forum_chart_rows(spark: SparkSession, tables_dir: str, export_id: int = 1,
                     threshold: float = 0.85) -> DataFrame:
    """Rows behind the forum chart: names above ``threshold``, each once with its best score."""
    rows = clean_scores(spark, tables_dir, export_id).where(F.col("score") > threshold)
    return rows.groupBy("username").agg(F.max("score").alias("score"))


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Outreach link lines: (export_id, line_no, kind, username, link); username is the text
    after the message or profile prefix, unchanged, and null for other lines."""
    line = F.col("line")
    kind = (F.when(line.startswith(MESSAGE_URL_PREFIX), F.lit("message"))
            .when(line.startswith(PROFILE_URL_PREFIX), F.lit("profile")).otherwise(F.lit("other")))
    name = (F.when(line.startswith(MESSAGE_URL_PREFIX), F.substring(line, len(MESSAGE_URL_PREFIX) + 1, 1 << 30))
            .when(line.startswith(PROFILE_URL_PREFIX), F.substring(line, len(PROFILE_URL_PREFIX) + 1, 1 << 30)))
    return lines.select("export_id", "line_no", kind.alias("kind"), name.alias("username"), line.alias("link"))


def link_export_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported link line with its kind and the username it points to."""
    return parse_link_lines(read_table(spark, tables_dir, "link_exports"))


def forum_report(spark: SparkSession, tables_dir: str, export_id: int = 1,
                 threshold: float = 0.85) -> DataFrame:
    """An export's links joined with its best scores above ``threshold``; links whose name
    has no such score keep a null score."""
    links = link_export_parse(spark, tables_dir).where(F.col("export_id") == export_id)
    scores = forum_chart_rows(spark, tables_dir, export_id, threshold)
    return (links.join(scores, "username", "left")
            .select("line_no", "username", "link", "score"))


def export_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported file: line counts by status, NaN scores, distinct names, repeated lines
    and the highest valid score."""
    parsed = _exports(spark, tables_dir)
    counts = parsed.groupBy("export_id", "file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if((F.col("status") == "ok") & F.isnan("score")).alias("nan_scores"),
        F.count_distinct(F.when(F.col("status") == "ok", F.col("username"))).alias("names"))
    repeats = (parsed.where(F.col("status") != "blank").groupBy("export_id", "line")
               .agg(F.count("*").alias("_n"))
               .groupBy("export_id").agg(F.sum(F.col("_n") - 1).alias("repeated_lines")))
    best = valid_scores(parsed).groupBy("export_id").agg(F.max("score").alias("max_score"))
    return (counts.join(repeats, "export_id", "left").join(best, "export_id", "left")
            .select("export_id", "file_name", "lines", "ok", "invalid", "blank", "nan_scores", "names",
                    F.coalesce("repeated_lines", F.lit(0)).cast("long").alias("repeated_lines"),
                    "max_score"))


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Counts of valid scores in [0, 1] per export in ``bins`` equal bins; empty bins give 0."""
    width = 1.0 / bins
    rows = clean_scores(spark, tables_dir).where((F.col("score") >= 0) & (F.col("score") <= 1))
    binned = rows.select("export_id", F.least(F.floor(F.col("score") / width), F.lit(bins - 1))
                         .cast("int").alias("bin"))
    counts = binned.groupBy("export_id", "bin").agg(F.count("*").alias("count"))
    grid = (clean_scores(spark, tables_dir).select("export_id").distinct()
            .select("export_id", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    return (grid.join(counts, ["export_id", "bin"], "left")
            .select("export_id", "bin", (F.col("bin") * width).alias("lower"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def score_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid scores per export.

    Spark's approximate percentile keeps a bounded sketch per group; its rank error is at
    most n / ``accuracy``.
    """
    qs = [0.5, 0.9, 0.99]
    rows = clean_scores(spark, tables_dir)
    per = rows.groupBy("export_id").agg(F.percentile_approx("score", qs, accuracy).alias("_v"))
    return per.select("export_id", F.posexplode("_v").alias("_i", "value")) \
        .select("export_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value")


def score_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid finite rankings as one headerless CSV file (best first, then name)
    and read it back with a fixed schema; position is the line number in the file."""
    out_dir = out_dir or new_output_dir(spark, "score_csv_roundtrip")
    parsed = _exports(spark, tables_dir)
    finite = ~F.isnan("score") & (F.abs(F.col("score")) != F.lit(float("inf")))
    ranking = parsed.where((F.col("status") == "ok") & finite).select("username", "score")
    path = f"{out_dir}/ranking_csv"
    write_single_csv(ranking, path, [F.desc("score"), F.asc("username")])
    back = read_scores_csv(spark, path).withColumn("_order", F.monotonically_increasing_id())
    return rank_by(back, ["_order"], rank_col="position").select("position", "username", "score")
