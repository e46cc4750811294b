"""Numbering stays lossless when rows carry columns beside the ordering and fill many partitions."""

from pyspark.sql import functions as F

from kindred.operators.ranking import rank_by


def test_ranks_are_complete_with_other_columns(spark):
    rows = 300_000
    df = spark.range(rows, numPartitions=7).select(
        F.col("id"), F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("note"))
    ranked = rank_by(df, [F.desc("key"), "id"])
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
    assert tuple(got) == (rows, rows, 1, rows, rows)
    first = ranked.where("rank <= 3").orderBy("rank").select("key").collect()
    assert first == df.select("key").orderBy(F.desc("key"), "id").limit(3).collect()
