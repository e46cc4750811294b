"""Mixing sources to target weights along a curriculum, with DataFrame functions only.

Every source has a weight schedule over training time 0..1. Its integral is the source's
share of the mix; how much of that share is due by time t is the integral up to t. Laying a
source's documents end to end and inverting that demand gives each document its training
position, and sorting by position gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# (weight at the start, weight at the end) per source, linear between; integrals 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.0, 3.0))


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, schedules: tuple = SCHEDULES, share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Target words of every source: (source, source_size, target, start_weight, end_weight).

    ``totals`` has one row per source with its ``source_size``. Sources in code-point order,
    null last, take the schedules in turn. ``share`` times all words are dealt by weight; no
    source gets more than ``max_repeats`` times its size, and what it can't take is dealt to
    the others again. That is a water level: sources ordered by size per weight fill up one
    after another until the level of the rest lies below their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules))).cast("int")
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn + 1)
    weighted = (totals.select("source", "source_size", pick(0).alias("start_weight"), pick(1).alias("end_weight"))
                .withColumn("_w", (F.col("start_weight") + F.col("end_weight")) / 2)
                .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
                .withColumn("_ratio", F.col("_limit") / F.col("_w")))
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    levels = (weighted.withColumn("_nth", F.row_number().over(by_ratio))
              .withColumn("_level", (F.sum("source_size").over(whole) * F.lit(share)
                                     - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(rest))
              .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_nth", "_level")))
                          .over(whole)["_level"]))
    return levels.select("source", "source_size",
                         F.least("_limit", F.coalesce(F.col("_level") * F.col("_w"), F.col("_limit"))).alias("target"),
                         "start_weight", "end_weight")


def demand_time(fraction: Column, start: Column, end: Column) -> Column:
    """The time at which a linear schedule has used up ``fraction`` of its integral."""
    root = F.sqrt(start * start + (end * end - start * start) * fraction)
    return F.when(fraction <= 0, F.lit(0.0)).otherwise(fraction * (start + end) / (start + root))


def mix_sources(docs: DataFrame, schedules: tuple = SCHEDULES, share: float = 1.5,
                max_repeats: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Decide how often, and when in training, each document is used.

    Returns one row per input row: ``row`` (a struct of its columns, or of doc_id and those in
    ``keep``, so that no name can clash and no text moves that isn't wanted), ``size`` in words, ``source_size``, the source's ``target`` in words, ``positions``
    (one training time in 0..1 per use, ascending; empty when the document is left out) and
    ``taken`` = size times uses. A source's documents lie in hash order of ``doc_id`` and are
    repeated as a whole; a use counts if its middle lies before the target, so the source's
    total misses its target by half a document at most.

    Null texts and texts without words have size 0 and add nothing; a null source is a source
    of its own, the last; repeated rows are documents of their own; an empty table gives none.

    A source of any size is split into hash ranges: words are summed per range first, and only
    rows of one range are added up in order within a task. There are about as many ranges as
    the square root of the row count, so neither ranges nor their number grow large.
    """
    spark = docs.sparkSession
    kept = docs.columns if keep is None else list(dict.fromkeys(["doc_id", *keep]))
    bits = max(1, math.ceil(math.log2(docs.count() + 1) / 2))
    key = F.xxhash64("doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("source").alias("_source"),
                       word_count(F.col("text")).alias("size"), key.alias("_key"),
                       F.shiftright(key, 64 - bits).alias("_range"))
    ranges = store(rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words")),
                   new_output_dir(spark, "mix_ranges"))
    totals = ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("_words").alias("source_size"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(F.col("_source").alias("_s"), F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    targets = source_targets(totals, schedules, share, max_repeats)
    placed = offsets.join(targets, F.col("_s").eqNullSafe(F.col("source")))

    in_range = (Window.partitionBy("_source", "_range").orderBy("_key", "row.doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middles = (rows.withColumn("_end", F.sum("size").over(in_range))
               .join(placed, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
               .withColumn("_middle", F.col("_offset") + F.col("_end") - F.col("size") / 2))
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                                lambda i: F.col("_middle") + i * F.col("source_size")),
                    lambda m: m < F.col("target"))
    times = F.transform(uses, lambda m: demand_time(m / F.col("target"), F.col("start_weight"), F.col("end_weight")))
    return (middles.withColumn("positions", times)
            .select("row", "size", "source_size", "target", "positions",
                    (F.col("size") * F.size("positions")).alias("taken")))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents in training order: every use is a row, with the documents' own columns."""
    return (mixed.select("row", F.explode("positions").alias("_position"))
            .orderBy("_position", "row.doc_id").select("row.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, sorted by when it first comes up."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), keep=[])
    return (mixed.select("row.doc_id", "size", "source_size", "target", "taken",
                         F.get("positions", F.lit(0)).alias("first_position"))
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
