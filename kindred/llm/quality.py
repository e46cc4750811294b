"""Quality rules: fixed limits on repetition and length, then boosted trees over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.boosting import Trees, fit_trees
from kindred.llm.labels import labelled_sample
from kindred.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
PHRASE = 5
MIN_WORDS, MAX_REPEATED = 10, 0.2
SAMPLE_ROWS = 8000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics that the trees see; +1 or -1 where quality may only rise or fall with them.
RATES = {"symbols": -1, "repeated_words": -1, "repeated_lines": -1, "capitals": -1, "exclamations": -1,
         "digits": 0, "word_length": 0, "punctuation": 0, "distinct_words": 0, "line_words": 0}


def repeated_words(words: list[bytes], phrase: int = PHRASE) -> int:
    """Words that lie in a run of ``phrase`` words found at least twice, the first included."""
    runs = list(zip(*(words[i:] for i in range(phrase))))
    if len(set(runs)) == len(runs):
        return 0
    found = Counter(runs)
    twice = np.fromiter((found[r] > 1 for r in runs), bool, len(runs))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + phrase, -1)
    return int((covered.cumsum() > 0).sum())


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts and the rates of one UTF-8 text."""
    words = text.split()  # for bytes: at ASCII white space
    solid = text.translate(None, SPACES)
    chars = len(solid) - len(solid.translate(None, bytes(range(0x80, 0xC0)))) if not solid.isascii() else 0
    chars = len(solid) - chars  # code points: bytes that continue none
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    count = lambda kept: len(solid) - len(solid.translate(None, kept))
    n, size = max(len(words), 1), max(chars, 1)
    rates = [symbols / size, repeats / n, duplicates / max(len(lines), 1),
             count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, solid.count(b"!") / size, count(b"0123456789") / size,
             chars / n, count(b".,;:?-()\"'") / size, len(set(words)) / n, n / max(len(lines), 1)]
    return [len(words), chars, symbols, duplicates, repeats], rates


def statistics_of(docs: DataFrame, text_col: str = "text", trees: Trees | None = None) -> DataFrame:
    """Add the struct ``_stats`` to every row: the counts, the rates and, with ``trees``, a margin."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", rates array<double>, margin double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [text_statistics(t or b"") for t in texts]
            frame = pd.DataFrame([f[0] for f in found], columns=COUNTS)
            rates = np.array([f[1] for f in found], float).reshape(-1, len(RATES))
            frame["rates"] = list(rates)
            frame["margin"] = trees.margin(rates) if trees else 0.0
            yield frame

    return docs.withColumn("_stats", measure.asNondeterministic()(F.col(text_col).cast("binary")))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents (label ``quality``)."""
    sample = statistics_of(labelled_sample(docs, labels, "quality", sample_rows))
    rows = sample.select("label", "_stats.rates").toPandas()
    if not len(rows):
        return Trees(1.0, np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)))
    return fit_trees(np.array(rows["rates"].tolist(), float), rows["label"].to_numpy(float),
                     {i: s for i, s in enumerate(RATES.values()) if s})


def judge_quality(docs: DataFrame, trees: Trees, text_col: str = "text") -> DataFrame:
    """Add counts, ``base_failed``, ``quality_margin`` and ``kept`` to every row.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated five-word runs.
    ``kept``: the rules hold and the trees find good quality likelier than not. Null and empty
    texts count as texts without words and fail. Repeated rows get equal verdicts. Input columns
    of these names are replaced, others stay. Whole texts are measured, without a shuffle.
    """
    judged = statistics_of(docs, text_col, trees)
    failed = ((F.col("_stats.n_words") < MIN_WORDS)
              | (100 * F.col("_stats.n_repeat_words") > 100 * MAX_REPEATED * F.col("_stats.n_words")))
    return judged.withColumns({c: F.col(f"_stats.{c}") for c in COUNTS} | {
        "base_failed": failed, "quality_margin": F.col("_stats.margin"),
        "kept": ~failed & (F.col("_stats.margin") >= 0)}).drop("_stats")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trees = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, trees).drop("text")
