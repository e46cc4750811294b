"""Toxicity scores: boosted trees over lexicon and style features, with isotonic calibration."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.boosting import Trees, fit_isotonic, fit_trees
from kindred.llm.labels import labelled_sample
from kindred.llm.language import fold
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

SAMPLE_ROWS = 8000
PARTS = 4            # the sample's parts, for lexicons that have not seen the texts they are tried on
LEXICON_TERMS = 5000
STEMS = (4, 5)       # bytes of a word's beginning that the lexicon holds besides whole words
NEAR = 5             # words between an address to the reader and a listed word
# Words for the reader in the corpus' languages.
SECOND_PERSON = {w.encode() for w in ("you your yours yourself du dich dir dein deine ihr euch sie tu te toi ton ta tes "
                                      "vous votre vos tú ti tus usted ustedes vosotros").split()}
LETTERS = bytes(range(0x80, 0x100)) + b"abcdefghijklmnopqrstuvwxyz"
# Lower case for A-Z, spaces for ASCII characters that are no letters; other bytes stay.
PLAIN = bytes(ord(chr(i).lower()) if i < 0x80 and chr(i).isalpha() else i if i >= 0x80 else 32 for i in range(256))


def terms_of(word: bytes) -> list[bytes]:
    """What the lexicon may list of a word: itself and its beginnings, marked by an asterisk."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]
    trees: Trees
    steps: tuple[np.ndarray, np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margin(features), *self.steps).clip(0, 1)


def text_features(text: bytes, weights: dict[bytes, float]) -> list[float]:
    """Dense features of one UTF-8 text; ``weights`` caches each listed word's weight."""
    words = text.translate(PLAIN).split()
    hits = [i for i, w in enumerate(words) if w in weights]
    addressed = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    raw = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    count = lambda kept: len(text) - len(text.translate(None, kept))
    return [len(hits), len(hits) / n, sum(weights[words[i]] for i in hits), max((weights[words[i]] for i in hits), default=0.0),
            addressed / n, count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, text.count(b"!") / size,
            count(b".,;:?-()\"'") / size, (len(words) - len(raw)) / n, count(b"0123456789@$*") / size]


def word_weights(texts: list[bytes], lexicon: dict[bytes, float]) -> dict[bytes, float]:
    """Weight of every word of ``texts`` that the lexicon lists, itself or by its beginning."""
    found = {}
    for word in set().union(*(t.translate(PLAIN).split() for t in texts)):
        if weight := max((lexicon.get(t, 0.0) for t in terms_of(word)), default=0.0):
            found[word] = weight
    return found


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, part, label, n): documents of each part and label that hold a term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text, part, label in zip(batch["text"], batch["part"], batch["label"]):
                held = set()
                for word in set((text or b"").translate(PLAIN).split()):
                    held.update(terms_of(word))
                found.update((t, part, label) for t in held)
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["term", "part", "label", "n"])

    rows = sample.select(F.col("text").cast("binary").alias("text"), "part", "label")
    return (rows.mapInPandas(count, "term binary, part int, label int, n long")
            .groupBy("term", "part", "label").agg(F.sum("n").alias("n")))


def _lexicon(counts: dict[bytes, np.ndarray], totals: np.ndarray, left_out: int | None) -> dict[bytes, float]:
    """Terms far commoner in toxic documents, with their log odds; ``left_out`` is not counted."""
    use = np.array([p != left_out for p in range(PARTS)])
    clean_docs, toxic_docs = totals[use].sum(0) + 1
    lexicon = {}
    for term, by_part in counts.items():
        clean, toxic = by_part[use].sum(0)
        odds = math.log((toxic + 0.1) / toxic_docs) - math.log((clean + 0.1) / clean_docs)
        if toxic >= max(3, 0.01 * toxic_docs) and odds > 2.5:
            lexicon[term] = odds
    return lexicon


def learn_toxicity(docs: DataFrame, labels: DataFrame, where=None, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents (label ``toxic``; ``where`` on doc_id).

    The lexicon is learned as well: words and word beginnings that are far commoner in toxic
    documents. While the trees are fitted, each part of the sample is described by a lexicon of
    the other parts; calibration uses trees fitted without the part that they score.
    """
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    sample = store(labelled_sample(docs, labels, "toxic", sample_rows, where).withColumn("part", part),
                   new_output_dir(spark, "toxicity_sample"))
    totals = np.zeros((PARTS, 2))
    for r in sample.groupBy("part", "label").count().collect():
        totals[r["part"], r["label"]] = r["count"]
    counted = term_counts(sample)
    often = (counted.groupBy("term").agg(F.sum(F.col("n") * F.col("label")).alias("_toxic"), F.sum("n").alias("_all"),
                                         F.collect_list(F.struct("part", "label", "n")).alias("_n"))
             .where(F.col("_toxic") >= 3)
             .orderBy(F.desc(F.col("_toxic") * F.col("_toxic") / F.col("_all")), "term").limit(LEXICON_TERMS))
    counts = {}
    for r in often.collect():
        counts[bytes(r["term"])] = by_part = np.zeros((PARTS, 2))
        for c in r["_n"]:
            by_part[c["part"], c["label"]] = c["n"]
    lexicons = [_lexicon(counts, totals, p) for p in range(PARTS)]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p, rows in batch.groupby("part"):
                texts = [t or b"" for t in rows["text"]]
                weights = word_weights(texts, lexicons[p])
                yield pd.DataFrame({"part": rows["part"], "label": rows["label"],
                                    "features": [text_features(t, weights) for t in texts]})

    rows = (sample.select(F.col("text").cast("binary").alias("text"), "part", "label")
            .mapInPandas(describe, "part int, label int, features array<double>").toPandas())
    if not len(rows):
        return ToxicityModel({}, Trees(0.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2))),
                             (np.array([0.0]), np.array([0.0])))
    features, toxic, parts = np.array(rows["features"].tolist()), rows["label"].to_numpy(float), rows["part"].to_numpy()
    rising = {0: 1, 1: 1, 2: 1, 3: 1, 4: 1}  # more listed words never make a text less toxic
    unseen = np.zeros(len(rows))
    for p in np.unique(parts):
        rest = parts != p if (parts != p).any() else parts == p
        unseen[parts == p] = fit_trees(features[rest], toxic[rest], rising).margin(features[parts == p])
    return ToxicityModel(_lexicon(counts, totals, None), fit_trees(features, toxic, rising), fit_isotonic(unseen, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, the chance that a text is toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like a text without words. Repeated rows get equal scores;
    input columns of these names are replaced, others stay. Whole texts are read, without a
    shuffle; the model is bounded by its lexicon of at most a few thousand terms.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or b"" for t in batch]
            known: dict[bytes, float] = {}
            rows = []
            for i in range(0, len(texts), 256):
                part = texts[i:i + 256]
                known = word_weights(part, model.lexicon)
                rows += [text_features(t, known) for t in part]
            yield pd.Series(model.scores(np.array(rows).reshape(len(rows), -1)) if rows else np.zeros(0))

    scored = docs.withColumn("score", score.asNondeterministic()(F.col(text_col).cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")
