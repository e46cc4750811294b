"""Forum comment dumps: JSON lines, plain or compressed with bz2, gzip, xz or zstd.

Plain, bz2 and gzip files are read by Spark's JSON source (bz2 splits across tasks). Spark
cannot decode xz at all and fails on zstd frames with long windows, so those files are
decoded by a streaming decompressor inside tasks (one task per file, lines emitted in
Arrow batches) and parsed with ``from_json`` on the JVM. Lines that are not valid JSON
and files that cannot be decoded are returned as quarantine rows, never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one comment line. Times are epoch seconds with a fraction, read exactly as
# decimals and turned into microsecond timestamps.
COMMENT_JSON_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("community", T.StringType()),
    T.StructField("created_utc", T.DecimalType(20, 6)),
    T.StructField("retrieved_on", T.DecimalType(20, 6)),
    T.StructField("score", T.LongType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("link_id", T.StringType()),
])
NATIVE_SUFFIXES = (".json", ".jsonl", ".bz2", ".gz")
NATIVE_GLOB = "*.{[jJ][sS][oO][nN],[jJ][sS][oO][nN][lL],[bB][zZ]2,[gG][zZ]}"
DECODED_SUFFIXES = (".xz", ".zst")
LINE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType()),
                            T.StructField("error", T.StringType())])
BATCH_LINES = 10000


def _line_decoder(batch_lines: int):
    """The per-task decoder; built as a closure so tasks need only the standard library,
    pandas, pyarrow and zstandard, not this package."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io
        import lzma

        import pandas
        import pyarrow.fs as pafs
        import zstandard

        for paths in batches:
            for path in paths["path"]:
                lines: list[str] = []
                try:
                    fs, inner = pafs.FileSystem.from_uri(path)
                    with fs.open_input_stream(inner, compression=None) as raw:
                        if path.lower().endswith(".xz"):
                            stream = lzma.open(raw)
                        else:
                            stream = zstandard.ZstdDecompressor(max_window_size=2 ** 31).stream_reader(raw)
                        for line in io.TextIOWrapper(stream, encoding="utf-8", newline="\n"):
                            lines.append(line.rstrip("\n"))
                            if len(lines) >= batch_lines:
                                yield pandas.DataFrame({"path": path, "line": lines, "error": None})
                                lines = []
                    if lines:
                        yield pandas.DataFrame({"path": path, "line": lines, "error": None})
                except Exception as err:  # what was decoded before the damage still counts
                    if lines:
                        yield pandas.DataFrame({"path": path, "line": lines, "error": None})
                    yield pandas.DataFrame({"path": [path], "line": [None],
                                            "error": [f"{type(err).__name__}: {err}"]})

    return decode


def read_comment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every dump file under ``root``: (path, line, error). ``error`` is set
    (and ``line`` null) for a file that could not be decoded."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    suffix = F.lower(F.col("path"))
    native_paths = files.where(F.greatest(*[suffix.endswith(s) for s in NATIVE_SUFFIXES]))
    decoded_paths = files.where(F.greatest(*[suffix.endswith(s) for s in DECODED_SUFFIXES]))
    others = files.where(~F.greatest(*[suffix.endswith(s) for s in NATIVE_SUFFIXES + DECODED_SUFFIXES]))
    parts = [others.select("path", F.lit(None).cast("string").alias("line"),
                           F.lit("unsupported file type").alias("error"))]
    if native_paths.limit(1).count():
        text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", NATIVE_GLOB).text(root)
                .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))
        parts.append(text.select("path", "line", F.lit(None).cast("string").alias("error")))
    spread = decoded_paths.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    parts.append(spread.mapInPandas(_line_decoder(BATCH_LINES), LINE_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_comment_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into comments; rows that fail carry ``error`` and the raw line, others no line.

    Output: (comment_id, author, body, score_hidden, community, created_utc, retrieved_on,
    score, parent_id, link_id, path, line, error).
    """
    parsed = F.from_json(F.col("line"), COMMENT_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    rows = lines.where(F.col("error").isNotNull() | (F.trim(F.col("line")) != "")) \
        .select("path", "line", "error", parsed.alias("_c"))

    def micros(c: str):
        return F.timestamp_micros((F.col(f"_c.{c}") * 1_000_000).cast("long"))

    bad_json = F.col("error").isNull() & (F.col("_c").isNull() | F.col("_c.comment_id").isNull())
    error = F.when(bad_json, F.lit("not a comment record")).otherwise(F.col("error"))
    return rows.select(
        F.col("_c.comment_id").alias("comment_id"), F.col("_c.author").alias("author"),
        F.col("_c.body").alias("body"), F.col("_c.score_hidden").alias("score_hidden"),
        F.col("_c.community").alias("community"),
        micros("created_utc").alias("created_utc"), micros("retrieved_on").alias("retrieved_on"),
        F.col("_c.score").alias("score"), F.col("_c.parent_id").alias("parent_id"),
        F.col("_c.link_id").alias("link_id"), "path",
        F.when(error.isNotNull(), F.col("line")).alias("line"), error.alias("error"))
