"""Whose writing draws replies from the people one looks for: link analysis over replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store

DAMPING = 0.85
TOLERANCE = 1e-9
MAX_ROUNDS = 200


def reply_influence(replies: DataFrame, base: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Each author's share of the attention that starts with ``base`` and follows replies: (author, influence).

    ``replies`` (author, parent, n) counts an author's replies to others; ``base`` (author, base)
    sums to 1. In each step attention passes from an author to those they reply to, in
    proportion, with probability ``damping``, and else starts anew; attention at authors who reply
    to nobody starts anew as well. Influence is where it is in the long run, and sums to 1.

    Starting anew always means ``base``, so the long run is the sum of what flows on from one start
    over all rounds, scaled to 1. Rounds are written one after another, so a lost executor costs
    one at most. Once a round only scales the one before, the rest is a geometric series and is
    added in closed form. Authors that nothing reaches have no row.
    """
    out = new_output_dir(replies.sparkSession, "reply_influence")
    sent = replies.groupBy("author").agg(F.sum("n").alias("_all"))
    links = store(replies.join(sent, "author").select("author", "parent", (damping * F.col("n") / F.col("_all")).alias("share")), f"{out}/links")
    flow = store(base.where("base > 0").select("author", F.col("base").alias("flow")), f"{out}/0")
    rounds, mass = [flow], 1.0
    for turn in range(1, MAX_ROUNDS):
        following = store(links.join(flow, "author").groupBy(F.col("parent").alias("author"))
                          .agg(F.sum(F.col("flow") * F.col("share")).alias("flow")), f"{out}/{turn}")
        passed = following.agg(F.sum("flow")).first()[0] or 0.0
        if passed <= tolerance:
            break
        ratio = passed / mass
        both = following.select("author", "flow").unionByName(flow.select("author", (-ratio * F.col("flow")).alias("flow")))
        change = both.groupBy("author").agg(F.sum("flow").alias("_d")).agg(F.sum(F.abs("_d"))).first()[0]
        flow, mass = following, passed
        rounds.append(flow)
        if change / (1 - damping) <= tolerance:
            rounds[-1] = flow.withColumn("flow", F.col("flow") / (1 - ratio))
            break
    total = rounds[0]
    for more in rounds[1:]:
        total = total.unionByName(more)
    summed = store(total.groupBy("author").agg(F.sum("flow").alias("_sum")), f"{out}/summed")
    return summed.select("author", (F.col("_sum") / summed.select(F.sum("_sum")).scalar()).alias("influence"))
