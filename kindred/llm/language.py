"""Language identification by cross-parsing against suffix automata of labelled text.

A text is parsed into phrases, each the longest string that continues it and occurs somewhere in
a language's sample. A text in that language needs few, long phrases, so the language with the
fewest phrases per symbol wins.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.sources.tables import read_table

UNDETERMINED = "und"
LETTERS = 60  # symbols of the models' alphabet beside the gap between words and 'other letter'
SAMPLE_DOCS, SAMPLE_CHARS = 60, 30_000  # per language: bounds of the labelled sample
WINDOW = 512  # symbols parsed from a fresh phrase; windows of many texts are parsed side by side
CHUNK = 250_000  # characters encoded at once, which bounds the memory of a task
GAP, OTHER = 0, 1


@dataclass
class LanguageModel:
    """Per language a transition table (state, symbol) -> state, where 0 ends the phrase."""

    languages: list[str]
    letters: str
    tables: list[np.ndarray]


def _symbols(letters: str) -> np.ndarray:
    """Symbol of every code point: the learned letters in either case, other letters, or a gap."""
    symbols = np.fromiter((OTHER if unicodedata.category(chr(i))[0] == "L" else GAP for i in range(0x110000)), np.uint8, 0x110000)
    for i, letter in enumerate(letters):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                symbols[ord(form)] = i + 2
    return symbols


def _encode(texts: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts end to end, with runs of gaps made one, and each text's count."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = symbols[points]
    ends = np.cumsum([len(t) for t in texts])
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
    return codes[keep], np.diff(kept)


def suffix_automaton(codes: np.ndarray, size: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring of ``codes``.

    State 0 is the start; as no transition leads there, 0 also marks a missing one. The start
    sends symbols that never occur to a last state without transitions, a phrase of one symbol.
    """
    steps, link, length = np.zeros((2 * len(codes) + 2, size), np.int32), [-1], [0]
    last = 0
    for c in codes.tolist():
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and not steps[p, c]:
            steps[p, c] = state
            p = link[p]
        if p >= 0:
            q = int(steps[p, c])
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(length)
                length.append(length[p] + 1)
                link.append(link[q])
                steps[clone] = steps[q]
                link[q] = link[state] = clone
                while p >= 0 and steps[p, c] == q:
                    steps[p, c] = clone
                    p = link[p]
        last = state
    steps[0, steps[0] == 0] = len(length)
    return steps[:len(length) + 1].copy()


def count_phrases(codes: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each text needs, all windows of all texts advancing one symbol at a time."""
    texts = np.repeat(np.arange(len(lengths)), -(-lengths // WINDOW))
    first = np.cumsum(-(-lengths // WINDOW)) - -(-lengths // WINDOW)
    offset = (np.arange(len(texts)) - first[texts]) * WINDOW
    size = np.minimum(WINDOW, lengths[texts] - offset)
    start = (np.cumsum(lengths) - lengths)[texts] + offset
    order = np.argsort(-size, kind="stable")
    start, size, texts = start[order], size[order], texts[order]
    active = np.searchsorted(-size, -np.arange(WINDOW), side="left")  # windows longer than each step
    flat, width = table.ravel(), table.shape[1]
    state, phrases = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    for step in range(WINDOW):
        n = active[step]
        if not n:
            break
        symbol = codes[start[:n] + step].astype(np.int64)
        after = flat[state[:n] * width + symbol]
        ended = after == 0
        phrases[:n] += ended
        state[:n] = np.where(ended, flat[symbol], after)
    return np.bincount(texts, phrases + 1, len(lengths)).astype(np.int64)


def learn_languages(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS,
                    chars_per_language: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from rows (doc_id, text, lang) with text and language.

    Only a bounded sample is read: ``docs_per_language`` texts of each language, the first in
    hash order of doc_id, joined and cut at ``chars_per_language`` symbols. Languages whose
    sample has no letter are not learned.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.struct(F.xxhash64("doc_id"), F.substring("text", 1, chars_per_language).alias("text"))
    cut = F.slice(F.array_sort(F.collect_list("_t")), 1, docs_per_language)
    # Hash ranges thin out each language before anything is gathered.
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, 4 * docs_per_language / n)))]) \
        if counts else F.create_map()
    thin = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    rows = (known.where(thin).select("lang", order.alias("_t")).groupBy("lang").agg(cut.alias("_t"))
            .select("lang", F.col("_t.text").alias("texts")).collect()) if counts else []
    samples = {r.lang: " ".join(r.texts).lower() for r in sorted(rows, key=lambda r: r.lang)}
    common = Counter(c for s in samples.values() for c in s if c.isalpha() and len(c.upper()) == 1 or c == "ß")
    letters = "".join(sorted(c for c, _ in common.most_common(LETTERS)))
    symbols = _symbols(letters)
    encoded = {lang: _encode([s], symbols)[0][:chars_per_language] for lang, s in samples.items()}
    encoded = {lang: codes for lang, codes in encoded.items() if (codes != GAP).any()}
    return LanguageModel(list(encoded), letters, [suffix_automaton(c, LETTERS + 2) for c in encoded.values()])


def identify_texts(texts: list[str], model: LanguageModel, symbols: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and confidence of every text."""
    codes, lengths = _encode(texts, symbols)
    letters = np.bincount(np.repeat(np.arange(len(texts)), lengths), codes != GAP, len(texts)) > 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    phrases = np.stack([count_phrases(codes, lengths, t) for t in model.tables]) / np.maximum(lengths, 1)
    best = phrases.argmin(axis=0)
    ranked = np.sort(phrases, axis=0)
    rival = ranked[1] if len(ranked) > 1 else np.ones(len(texts))
    score = np.where(letters, 1 - ranked[0] / np.maximum(rival, 1e-12), 0.0).clip(0, 1)
    return [model.languages[b] if has else UNDETERMINED for b, has in zip(best, letters)], score


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; other columns stay.

    ``lang_pred`` is a learned language, or 'und' for a null text, a text without any letter, or
    if nothing was learned. ``score`` is 0 to 1: how many phrases fewer than the next best
    language the text needs, as a share. Ties go to the first language by name. Columns of
    these names in the input are replaced. Whole texts are parsed, batch by batch, without a
    shuffle; the model is some ten megabytes a language whatever the corpus' size.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.letters, model.tables))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(*shared.value)
        symbols = _symbols(known.letters)
        for batch in batches:
            texts = [t or "" for t in batch]
            langs, scores, part, chars = [], [], [], 0
            for i, text in enumerate(texts):
                part.append(text)
                chars += len(text)
                if chars > CHUNK or i == len(texts) - 1:
                    found = identify_texts(part, known, symbols)
                    langs += found[0]
                    scores += found[1].tolist()
                    part, chars = [], 0
            yield pd.DataFrame({"lang": langs, "score": np.array(scores, float)})

    return (docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text_col)))
            .withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")}))


def fold(key: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
