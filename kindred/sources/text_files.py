"""Plain text inputs: target texts written as files, one line per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_target_text(spark: SparkSession, path: str, target_id: int = 1) -> DataFrame:
    """Lines of target text files as (target_id, line_no, text), line_no from 1.

    Each file is read whole, so line order is kept however the file is split; a target
    text is a short sample, so one row per file is small. With several files under
    ``path`` (one per target) the targets are numbered from ``target_id`` in path order.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_path"), "value")
    numbered = files.withColumn("target_id", F.dense_rank().over(
        Window.orderBy("_path")) + (target_id - 1))
    lines = numbered.select("target_id", F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("_i", "text"))
    # A final line break ends the last line instead of starting an empty one.
    last = F.max("_i").over(Window.partitionBy("target_id"))
    kept = lines.withColumn("_last", last).where(~((F.col("_i") == F.col("_last")) & (F.col("text") == "")))
    return kept.select(F.col("target_id").cast("long"), (F.col("_i") + 1).cast("int").alias("line_no"), "text")
