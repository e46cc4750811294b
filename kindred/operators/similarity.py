"""Cosine similarity over long weight tables and over dense mixture arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cosine_ratio(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot / (norm_a * norm_b), null when a norm is zero or missing."""
    return F.when((norm_a > 0) & (norm_b > 0), dot / (norm_a * norm_b))


def norms(weights: DataFrame, keys: list[str]) -> DataFrame:
    """L2 norm of each document's weights: (*keys, norm)."""
    return weights.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def target_weights(weights: DataFrame) -> DataFrame:
    """The target's (term, target_weight) rows; at most one per vocabulary term."""
    return weights.where(F.col("is_target")).select("term", F.col("weight").alias("target_weight"))


def score_against_target(weights: DataFrame, name_col: str) -> DataFrame:
    """Cosine of every author's weights to the target's: (<name_col>, score, norm).

    The target's rows are bounded by the vocabulary size and are broadcast; authors keep
    all their rows (left join), so one pass gives both the dot product and the norm.
    Score is 0 with no shared term and null when a norm is 0.
    """
    target = target_weights(weights)
    target_norm = target.select(F.sqrt(F.sum(F.col("target_weight") ** 2))).scalar()
    authors = weights.where(~F.col("is_target"))
    joined = authors.join(F.broadcast(target), "term", "left")
    agg = joined.groupBy(name_col).agg(
        F.sum(F.col("weight") * F.coalesce(F.col("target_weight"), F.lit(0.0))).alias("dot"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return agg.select(name_col, cosine_ratio(F.col("dot"), F.col("norm"), target_norm).alias("score"), "norm")


def term_contributions(weights: DataFrame, name_col: str) -> DataFrame:
    """Each shared term's share of an author's score: (<name_col>, term, contribution).

    contribution = author weight * target weight / (author norm * target norm); an
    author's contributions add up to its score.
    """
    target = target_weights(weights)
    target_norm = target.select(F.sqrt(F.sum(F.col("target_weight") ** 2))).scalar()
    authors = weights.where(~F.col("is_target"))
    author_norms = norms(authors, [name_col])
    shared = authors.join(F.broadcast(target), "term").join(author_norms, name_col)
    return shared.select(name_col, "term",
                         cosine_ratio(F.col("weight") * F.col("target_weight"), F.col("norm"), target_norm)
                         .alias("contribution"))


def array_cosine(u: Column, v: Column) -> Column:
    """Cosine of two equal-length double arrays; null when either is all zeros."""
    dot = F.aggregate(F.zip_with(u, v, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    nu = F.sqrt(F.aggregate(u, F.lit(0.0), lambda acc, x: acc + x * x))
    nv = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    return cosine_ratio(dot, nu, nv)
