"""Writers: stored tables, headerless ranking CSV files and one-URL-per-line link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options of a ranking file: fields are quoted only when needed, a quote inside a field
# is doubled, and surrounding spaces are kept. Names are never null, so reading maps no
# text to null ('null' and an empty name stay text); an empty name is written quoted.
# Quoted fields may hold line breaks, so files are read in multi-line mode.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}

SCORES_SCHEMA = T.StructType([T.StructField("username", T.StringType()),
                              T.StructField("score", T.DoubleType())])
SITE_SCORES_SCHEMA = T.StructType([T.StructField("username", T.StringType()),
                                   T.StructField("score", T.DoubleType()),
                                   T.StructField("site", T.StringType())])


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the table read back.

    Reading the written table cuts the lineage: later steps, retries and lost executors
    start from the files instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_single_csv(df: DataFrame, path: str, order: list[str], columns: list[str] | None = None) -> None:
    """Write ``columns`` of ``df`` as exactly one headerless CSV file under folder ``path``,
    sorted by ``order``.

    The sort runs distributed; only the final concatenation of the sorted partitions into
    one file runs in one task, as a single output file requires.
    """
    columns = columns or df.columns
    (df.orderBy(*order).select(*columns).coalesce(1).write.mode("errorifexists")
     .options(**CSV_WRITE_OPTIONS).csv(path))


def read_scores_csv(spark: SparkSession, path: str, with_site: bool = False) -> DataFrame:
    """Read headerless ranking CSV files with a fixed schema ('null' stays a name)."""
    schema = SITE_SCORES_SCHEMA if with_site else SCORES_SCHEMA
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one value of ``column`` per line as text files under folder ``path``."""
    df.select(column).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "link") -> DataFrame:
    """Read a text folder back, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)
