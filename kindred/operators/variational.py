"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

The documents are dealt into as many disjoint mini-batches as there are iterations, so a fit reads
every document exactly once. Tasks infer the topics of their documents and add up what these say
about each word; words are summed in blocks, and only the topic table itself reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOWDOWN, DECAY = 2.0, 0.6  # how strongly the first mini-batches count against later ones
STEPS, PRECISION = 100, 1e-2  # when the inference of one document ends
LEAST = np.float32(-60)  # log weight of words that a topic never saw, within the range of single precision
BLOCK = 4096  # words summed in one row
TOGETHER = 1 << 18  # numbers of the topic table that documents inferred together use


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for x > 0: recurrence up to 6, then its series."""
    shift = sum(1 / (x + i) for i in range(6))
    y = 1 / (x + 6)
    return np.log(x + 6) - y / 2 - y * y * (1 / 12 - y * y * (1 / 120 - y * y / 252)) - shift


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function for x > 0, likewise."""
    shift = sum(np.log(x + i) for i in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def infer(values: list[np.ndarray], words: list[np.ndarray], alpha: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Topic parameters of several documents, given their weights and their words' rows of the topic table;
    also exp(E[log share]) of the topics, and each word's weight over its likelihood, from which the topics learn.

    Documents are independent of each other; those that have settled drop out. They share steps because
    the functions of the few numbers of one document cost little more for many.
    """
    k = words[0].shape[1]
    words = [w.astype(float) for w in words]
    gamma = np.repeat([[alpha + v.sum() / k] for v in values], k, axis=1)
    shares, active = np.exp(digamma(gamma)), np.arange(len(values))
    for _ in range(STEPS):
        told = np.stack([(values[i] / (words[i] @ shares[i])) @ words[i] for i in active])
        after = alpha + shares[active] * told
        change = np.abs(after - gamma[active]).mean(axis=1)
        gamma[active], shares[active] = after, np.exp(digamma(after))
        active = active[~(change < PRECISION * after.mean(axis=1))]
        if not len(active):
            break
    return gamma, shares, [v / (w @ s) for v, w, s in zip(values, words, shares)]


def inferred(docs: pd.DataFrame, expected: np.ndarray, alpha: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(indices, values, gamma, shares, ratio) of every document, in order; see :func:`infer`.

    Documents are taken together until they have ``TOGETHER`` numbers of the topic table.
    """
    ids, values = list(docs["indices"]), list(docs["values"])
    ends = np.cumsum([len(i) for i in ids]) * expected.shape[1] // TOGETHER
    for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(ends)) + 1):
        if len(part):
            chosen = [values[i] for i in part]
            found = infer(chosen, [expected[ids[i]] for i in part], alpha)
            yield from zip([ids[i] for i in part], chosen, *found)


@dataclass
class Topics:
    """A fitted model: per word (row, by term_id) and topic the parameter of the word distributions."""

    table: np.ndarray
    alpha: float
    eta: float

    @property
    def k(self) -> int:
        return self.table.shape[1]

    def expected(self) -> np.ndarray:
        """exp(E[log beta]): what inference weighs words by."""
        logs = digamma(self.table) - digamma(self.table.sum(axis=0, dtype=float)).astype(np.float32)
        return np.exp(np.maximum(logs, LEAST))

    def heaviest(self, n: int) -> pd.DataFrame:
        """(topic, rank, term_id, weight): each topic's n likeliest words, ties to the smaller id."""
        chance = self.table / self.table.sum(axis=0, dtype=float)
        rows = [(t, r + 1, int(i), float(chance[i, t])) for t in range(self.k)
                for r, i in enumerate(np.argsort(-chance[:, t], kind="stable")[:n])]
        return pd.DataFrame(rows, columns=["topic", "rank", "term_id", "weight"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the table as Parquet: (term_id, weights), with both priors in every row."""
        shared, priors = spark.sparkContext.broadcast(self.table), (self.alpha, self.eta)

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"term_id": batch["id"], "weights": list(shared.value[batch["id"]]), "alpha": priors[0], "eta": priors[1]})

        spark.range(len(self.table)).mapInPandas(rows, "term_id long, weights array<float>, alpha double, eta double") \
            .write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Topics:
        """Read a saved model."""
        rows = spark.read.parquet(path).orderBy("term_id").collect()
        return cls(np.array([r["weights"] for r in rows], np.float32), rows[0]["alpha"], rows[0]["eta"])


def _per_document(docs: DataFrame, model: Topics, keys: list[str], schema: str, value: Callable) -> DataFrame:
    """``value(indices, values, gamma, expected)`` of every document, beside its keys."""
    shared, alpha = docs.sparkSession.sparkContext.broadcast(model.expected()), model.alpha

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [value(i, v, gamma, shared.value) for i, v, gamma, _, _ in inferred(batch, shared.value, alpha)]
            yield batch[keys].assign(value=pd.Series(found, index=batch.index, dtype=object))

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in docs.select(keys).schema]
    return docs.select(*keys, "indices", "values").mapInPandas(rows, ", ".join([*fields, f"value {schema}"]))


def fit(docs: DataFrame, n_terms: int, k: int, iterations: int, seed: int, key: list[str]) -> Topics:
    """Fit ``k`` topics on ``docs`` (indices, values: a document's term ids and weights).

    ``key`` names the columns by whose hash documents are dealt to the mini-batches, one for each
    iteration. The topic table has ``n_terms`` times ``k`` numbers and must fit on the driver.
    """
    spark = docs.sparkSession
    alpha = eta = 1.0 / k
    table = np.random.default_rng(seed).gamma(100.0, 0.01, (n_terms, k)).astype(np.float32)
    dealt = docs.withColumn("_batch", F.pmod(F.xxhash64(*key), F.lit(iterations)))
    sizes = {r["_batch"]: r["count"] for r in dealt.groupBy("_batch").count().collect()}
    total = sum(sizes.values())
    for step, (batch, size) in enumerate(sorted(sizes.items())):
        expected = Topics(table, alpha, eta).expected()
        shared = spark.sparkContext.broadcast(expected)

        def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            learned, used = np.zeros((-(-n_terms // BLOCK), BLOCK, k), np.float32), set()
            by_word = learned.reshape(-1, k)
            for part in parts:
                for ids, _, _, shares, ratio in inferred(part, shared.value, alpha):
                    by_word[ids] += np.outer(ratio, shares)
                    used.update((ids // BLOCK).tolist())
            yield pd.DataFrame({"block": list(used), "told": [learned[b].tobytes() for b in used]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            summed = np.sum([np.frombuffer(x, np.float32) for x in rows["told"]], axis=0, dtype=np.float32)
            return pd.DataFrame({"block": rows["block"][:1], "told": [summed.tobytes()]})

        told = np.zeros((-(-n_terms // BLOCK) * BLOCK, k), np.float32)
        found = dealt.where(F.col("_batch") == batch).select("indices", "values").mapInPandas(learn, "block long, told binary")
        for row in found.groupBy("block").applyInPandas(add, "block long, told binary").collect():
            told[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["told"], np.float32).reshape(BLOCK, k)
        weight = (SLOWDOWN + step) ** -DECAY
        table = ((1 - weight) * table + weight * (eta + total / size * told[:n_terms] * expected)).astype(np.float32)
        shared.unpersist()
    return Topics(table, alpha, eta)


def mixtures(docs: DataFrame, model: Topics, keys: list[str]) -> DataFrame:
    """(*keys, mixture): each document's distribution over the topics, also for documents that the
    model was not fitted on; all zeros without a known term."""
    k = model.k

    def mixture(ids: np.ndarray, values: np.ndarray, gamma: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return gamma / gamma.sum() if np.any(values) else np.zeros(k)

    return _per_document(docs, model, keys, "array<double>", mixture).withColumnRenamed("value", "mixture")


def log_likelihood_bound(docs: DataFrame, model: Topics) -> float:
    """Variational lower bound on the log likelihood of ``docs``."""
    alpha, eta, k = model.alpha, model.eta, model.k

    def bound(ids: np.ndarray, values: np.ndarray, gamma: np.ndarray, expected: np.ndarray) -> float:
        if not len(ids):
            return 0.0
        log_shares = digamma(gamma) - digamma(gamma.sum())
        return float(values @ np.log(expected[ids] @ np.exp(log_shares) + 1e-100) + ((alpha - gamma) * log_shares).sum()
                     + (log_gamma(gamma) - log_gamma(np.array(alpha))).sum() + log_gamma(np.array(k * alpha)) - log_gamma(gamma.sum()))

    of_docs = _per_document(docs, model, [], "double", bound).agg(F.sum("value")).first()[0] or 0.0
    table, sums = model.table.astype(float), model.table.sum(axis=0, dtype=float)
    log_words = digamma(table) - digamma(sums)
    of_words = ((eta - table) * log_words + log_gamma(table) - log_gamma(np.array(eta))).sum()
    return of_docs + float(of_words + (log_gamma(np.array(eta * len(table))) - log_gamma(sums)).sum())
