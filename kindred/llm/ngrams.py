"""Quality scores by logistic regression over hashed word n-grams, trained online.

Every run of one to three words is hashed to one of a fixed number of weights, so the model needs
no vocabulary and keeps its size whatever the corpus'. The weights are learned by following the
regularised leader (McMahan et al., 2013): each has its own learning rate and stays exactly zero
until its n-gram has told enough. A text's score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.labels import labelled_sample
from kindred.llm.language import fold
from kindred.sources.tables import read_table

SAMPLE_ROWS = 8000  # labelled documents learned from, at most
BITS = 18           # the model has 2**BITS weights
LONGEST = 3         # words in the longest n-gram
PASSES = 4          # times that the sample is gone through
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.05, 0.1
# Runs of letters, of digits, or of other signs, in UTF-8; white space only separates.
WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\s]+")
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd multipliers
AGAIN = np.uint64(1)  # stands for a word that repeats the one before it


def ngram_slots(text: bytes, bits: int = BITS) -> np.ndarray:
    """The weight that each n-gram occurrence of a text uses, in any order.

    Within longer n-grams a word that repeats its predecessor counts as a repetition, whatever
    the word, so that stuttering texts resemble each other.
    """
    words = WORD.findall(text)
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    linked = single.copy()
    linked[1:][single[1:] == single[:-1]] = AGAIN
    found, run = [single * MIX[0]], linked
    for n in range(1, LONGEST):
        run = (run[:-1] * MIX[n]) ^ linked[n:]
        found.append(run * MIX[0] + np.uint64(n))
        if len(run) < 2:
            break
    mixed = np.concatenate(found)
    return ((mixed ^ (mixed >> np.uint64(29))) * MIX[1] >> np.uint64(64 - bits)).astype(np.int32)


def sparse_features(text: bytes, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """A text as a unit vector: the weights it uses, ascending, and how much of each."""
    slots, counts = np.unique(ngram_slots(text, bits), return_counts=True)
    return slots, counts / max(np.sqrt((counts.astype(float) ** 2).sum()), 1.0)


@dataclass
class NgramModel:
    """The weights of all n-grams, and the bias."""

    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: bytes) -> float:
        slots, values = sparse_features(text, self.bits)
        return float(1 / (1 + np.exp(-np.clip(self.bias + values @ self.weights[slots], -30, 30))))


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = BITS,
                  passes: int = PASSES) -> NgramModel:
    """Fit the weights to ``rows`` of sparse features, one example after another.

    ``z`` and ``n`` hold each weight's summed gradients and squared gradients; the weight that
    minimises the regularised sum so far follows from them in closed form. The bias is one more
    weight, which every text uses and which isn't regularised.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, L1)
    l1[size] = 0.0

    def leader(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1[at], 0.0)
        return -np.sign(z[at]) * pull / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at, values = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
            now = leader(at)
            gradient = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - labels[i]) * values
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / RATE * now
            n[at] = squared
    found = leader(np.arange(size + 1))
    return NgramModel(found[:size].astype(np.float32), float(found[size]), bits)


def learn_ngram_quality(docs: DataFrame, labels: DataFrame, where=None, sample_rows: int = SAMPLE_ROWS,
                        bits: int = BITS) -> NgramModel:
    """Learn from at most ``sample_rows`` labelled documents (label ``quality``; ``where`` on doc_id).

    Whole texts are turned into sparse features inside the tasks; only those reach the driver,
    as packed numbers.
    Without a labelled document every text scores one half.
    """

    @F.pandas_udf("slots binary, parts binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [sparse_features(t or b"", bits) for t in texts]
        return pd.DataFrame({"slots": [f[0].tobytes() for f in found], "parts": [f[1].astype(np.float32).tobytes() for f in found]})

    sample = labelled_sample(docs, labels, "quality", sample_rows, where)
    rows = (sample.select("doc_id", "label", features(F.col("text").cast("binary")).alias("_f"))
            .select("doc_id", "label", "_f.*").collect())
    rows.sort(key=lambda r: (r["doc_id"], len(r["slots"]), r["slots"]))
    examples = [(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["parts"], np.float32)) for r in rows]
    return follow_leader(examples, np.array([r["label"] for r in rows], float), bits)


def score_ngram_quality(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, the chance that a text is of good quality) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like a text without words, by the bias alone. Repeated rows get
    equal scores; input columns of these names are replaced, others stay. Whole texts are read,
    without a shuffle; the model is a megabyte whatever the corpus' size.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or b"") for t in texts], dtype=float)

    scored = docs.withColumn("score", score.asNondeterministic()(F.col(text_col).cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_ngram_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = learn_ngram_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_ngram_quality(docs.withColumn("held_out", held_out), model).drop("text")
