"""Scoring authors against many targets at once, and measuring how well a ranking finds a group.

Each target is one extra document of its own corpus: N is the number of authors plus one, and a
term's document frequency grows by one where the target holds it. An author's weights therefore
differ between targets only on terms that the target holds, and only those rows are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.ranking import top_k_per_group
from kindred.operators.similarity import cosine_ratio
from kindred.operators.weighting import idf_column

RANGES = 1024  # score ranges that ranks are counted in


@dataclass
class TargetScores:
    """Scores of all authors against all targets, without listing the pairs that share no term."""

    shared: DataFrame   # (target_id, username, score, weightless): pairs with a common term; score null without a norm
    authors: DataFrame  # (username, terms, telling): terms in all, and those that some author lacks
    targets: DataFrame  # (target_id): targets with a norm


def score_targets(author_tf: DataFrame, target_tf: DataFrame) -> TargetScores:
    """TF-IDF cosines of ``author_tf`` (username, term, tf) to every target of ``target_tf``
    (target_id, term, tf). Pairs without a common term score 0 and have no row in ``shared``."""
    n = author_tf.select(F.count_distinct("username")).scalar() + 1
    author_df = author_tf.groupBy("term").agg(F.count("*").alias("adf"))

    def weight(adf: Column) -> Column:
        return F.col("tf") * idf_column(n, adf)

    held = F.coalesce(F.col("adf"), F.lit(0))
    target_w = (target_tf.join(author_df, "term", "left")
                .select("target_id", "term", weight(held + 1).alias("tw"), held.alias("adf")))
    norms = target_w.groupBy("target_id").agg(F.sqrt(F.sum(F.col("tw") ** 2)).alias("tn")).where("tn > 0")
    everywhere = F.col("adf") + 1 == n  # weighs nothing for a target that holds the term too
    authors = (author_tf.join(author_df, "term").groupBy("username")
               .agg(F.sum(weight(F.col("adf")) ** 2).alias("nsq"), F.count("*").alias("terms"), F.count_if(~everywhere).alias("telling")))
    shared = (author_tf.join(target_w, "term").groupBy("target_id", "username")
              .agg(F.sum(weight(F.col("adf") + 1) * F.col("tw")).alias("dot"),
                   F.sum(weight(F.col("adf") + 1) ** 2 - weight(F.col("adf")) ** 2).alias("dn"),
                   F.count_if(everywhere).alias("weightless")))
    norm = F.sqrt(F.greatest(F.col("nsq") + F.col("dn"), F.lit(0.0)))
    cosine = F.coalesce(cosine_ratio(F.col("dot"), norm, F.col("tn")), F.lit(0.0))
    scored = (shared.join(authors, "username").join(norms, "target_id")
              .select("target_id", "username", F.when(F.col("terms") > F.col("weightless"), cosine).alias("score"), "weightless"))
    return TargetScores(shared=scored, authors=authors.select("username", "terms", "telling"), targets=norms.select("target_id"))


def best_per_target(scores: TargetScores, k: int) -> DataFrame:
    """The k best authors of every target: (target_id, username, score, rank), ties by name.

    Authors sharing no term score 0 and rank by name; the first 2k names suffice to fill any
    target's top k, whatever its positive scores are. Authors who only use words that everyone
    uses may have no norm for some targets, so as many of them are added.
    """
    pool = top_k_per_group(scores.authors.select("username", "terms", (F.col("telling") > 0).alias("_telling")), ["_telling"],
                           [F.asc("username")], 2 * k)
    names = pool.select(F.collect_list("username")).scalar()
    zeros = (scores.targets.select("target_id", F.explode(names).alias("username"))
             .join(scores.shared.select("target_id", "username"), ["target_id", "username"], "left_anti")
             .withColumn("score", F.lit(0.0)))
    candidates = scores.shared.where("score is not null").select("target_id", "username", "score").unionByName(zeros)
    return top_k_per_group(candidates, ["target_id"], [F.desc("score"), F.asc("username")], k)


def ranking_quality(scores: TargetScores, members: DataFrame, digits: int = 9) -> DataFrame:
    """How well each target ranks its own members first: (target_id, members, others, auc).

    ``members`` lists (target_id, username). ``auc`` is the share of all pairs of a member and
    another author in which the member scores higher, ties counting half; null if either side is
    empty. Equal scores (to ``digits`` decimals) are counted together. What lies below a score is
    first summed over score ranges and then within each range, so that no task sorts all of a
    target's authors; those without a common term are counted, not listed.
    """
    own = members.select("target_id", "username").distinct().join(scores.authors.select("username"), "username", "left_semi")
    marked = scores.shared.join(own.withColumn("_own", F.lit(True)), ["target_id", "username"], "left")
    is_own = F.coalesce(F.col("_own"), F.lit(False))
    listed = (marked.withColumn("score", F.round("score", digits)).groupBy("target_id", "score")
              .agg(F.count_if(is_own).alias("m"), F.count_if(~is_own).alias("o")))
    totals = (scores.targets.join(own.groupBy("target_id").agg(F.count("*").alias("_own")), "target_id", "left")
              .join(listed.groupBy("target_id").agg(F.sum("m").alias("_m"), F.sum("o").alias("_o")), "target_id", "left").fillna(0))
    everyone = scores.authors.select(F.count("*")).scalar()
    unlisted = totals.select("target_id", F.lit(0.0).alias("score"), (F.col("_own") - F.col("_m")).alias("m"),
                             (everyone - F.col("_own") - F.col("_o")).alias("o"))
    levels = (listed.where("score is not null").unionByName(unlisted).groupBy("target_id", "score")
              .agg(F.sum("m").alias("m"), F.sum("o").alias("o"))
              .withColumn("_range", F.least(F.floor(F.col("score") * RANGES), F.lit(RANGES))))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_ranges = levels.groupBy("target_id", "_range").agg(F.sum("o").alias("_o"))
    lower = in_ranges.select("target_id", "_range", F.coalesce(
        F.sum("_o").over(before(Window.partitionBy("target_id").orderBy("_range"))), F.lit(0)).alias("_lower"))
    below = F.coalesce(F.sum("o").over(before(Window.partitionBy("target_id", "_range").orderBy("score"))), F.lit(0))
    won = levels.withColumn("_below", below).join(lower, ["target_id", "_range"])
    pairs = F.sum(F.col("m") * (F.col("_lower") + F.col("_below") + F.col("o") / 2))
    return (won.groupBy("target_id").agg(F.sum("m").alias("members"), F.sum("o").alias("others"), pairs.alias("_won"))
            .select("target_id", "members", "others",
                    F.when((F.col("members") > 0) & (F.col("others") > 0), F.col("_won") / F.col("members") / F.col("others")).alias("auc")))
