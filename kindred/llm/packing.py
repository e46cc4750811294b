"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces only differ by length, so the search for fillings runs on the number of pieces of each
length: at most as many numbers as a sequence has tokens, whatever the corpus' size. What it
finds is a short list of fillings with how often each is used, and every piece looks up its
place there by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.ranking import rank_by
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NODES = 3000   # fillings that the search tries in all
HELD = 500_000 # tokens that a task gathers before it passes them on
BRANCHES = 3   # fillings tried around one largest piece


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks (one base64 token and its id a line), without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def tokenised_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, tokens): ``tokens`` are little-endian unsigned 32-bit
    ids, ``start`` counts the document's ids before the piece. Each document ends with id 0, so
    null and empty texts are one id. Only documents longer than ``capacity`` are cut; the first
    piece takes the remainder. Strings that look like special tokens are ordinary text.
    Repeated rows are documents of their own; an empty table gives no pieces. ``vocabulary`` is a
    file of ranks that every executor can read (default: the one in $TOKENIZER_DIR).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), END_OF_TEXT).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start:first if piece == 0 else start + capacity]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
                held += len(ids)
                if held > HELD:
                    yield pd.DataFrame(rows, columns=COLUMNS)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, tokens binary")


COLUMNS = ["doc_id", "piece", "start", "length", "tokens"]


def _sums(lengths: list[int], sums: int, space: int) -> int:
    """Bit set of all sums up to ``space`` of one of ``lengths`` and one of ``sums``."""
    found = 0
    for length in lengths:
        found |= sums << length
    return found & ((2 << space) - 1)


def _fillings(space: int, counts: np.ndarray, most: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``space``, best first: least waste, then fewest and longest pieces.

    One piece of the exact length dominates every other filling. Else the greatest sum of one,
    two or three pieces is looked up in bit sets, and taken apart with its longest piece first.
    """
    lengths = np.flatnonzero(counts[:space + 1])
    if not len(lengths) or lengths[-1] == space:
        return [(int(x),) for x in lengths[-1:]] or [()]
    each = lengths.tolist()
    one = sum(1 << x for x in each)
    two = _sums(each, one, space)
    three = _sums(each, two, space)
    total = max(one, two, three).bit_length() - 1
    if one >> total & 1:
        return [(total,)]
    found, have = [], counts > 0
    for a in each[::-1]:
        rest = total - a
        if rest <= 0:
            continue
        if two >> total & 1:
            options = [(a, rest)] if rest <= a and have[rest] else []
        else:
            options = [(a, b, rest - b) for b in lengths[(2 * lengths >= rest) & (lengths <= min(a, rest - 1))].tolist()
                       if have[rest - b]][:1] if two >> rest & 1 else []
        found += [o for o in options if all(o.count(x) <= counts[x] for x in o)]
        if len(found) >= most:
            break
    return found[:most] or [(each[-1],)]


def _complete(largest: int, filling: tuple[int, ...], counts: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The filling plus whatever still fits beside it, longest first."""
    pieces, left = [largest, *filling], counts.copy()
    np.subtract.at(left, pieces, 1)
    space = capacity - sum(pieces)
    while space and (fits := np.flatnonzero(left[:space + 1])).size:
        pieces.append(int(fits[-1]))
        left[fits[-1]] -= 1
        space -= int(fits[-1])
    return tuple(pieces)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least space."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: [((), int(counts.sum()))]}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            space = min(x for x in open_bins if x >= length)
            pieces, bins = open_bins[space].pop()
            if not open_bins[space]:
                del open_bins[space]
            fit = space // length  # the fuller bin is the better fit for the next piece as well
            full, rest = divmod(left, fit)
            for times, n in ((min(full, bins), fit), (int(full < bins and rest > 0), rest)):
                if times:
                    open_bins.setdefault(space - n * length, []).append((pieces + (length,) * n, times))
                    bins -= times
                    left -= times * n
            if bins:
                open_bins.setdefault(space, []).append((pieces, bins))
    return [(pieces, times) for bins in open_bins.values() for pieces, times in bins if pieces]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, nodes: int = NODES,
                   branches: int = BRANCHES) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (piece lengths, times used) that together hold ``counts[length]`` pieces.

    Bin completion: the largest piece left is completed by an undominated filling, which is used
    as often as pieces last, so each step uses up a length. Best-fit decreasing is the first
    incumbent. The search takes the best filling first and then others, from the last choice
    backwards; a branch is left once its waste rules out fewer sequences than the incumbent. The
    search ends when the incumbent meets the lower bound or after ``nodes`` steps.
    """
    total = int((counts * np.arange(len(counts))).sum())
    halves = int(counts[capacity // 2 + 1:].sum())
    bound = max(-(-total // capacity), halves)
    best = best_fit(counts, capacity)
    best_size = sum(times for _, times in best)
    stack = [(counts.astype(np.int64), [], 0, 0)]  # counts left, fillings so far, sequences, waste
    while stack and nodes > 0 and best_size > bound:
        left, plan, used, waste = stack.pop()
        if used >= best_size or -(-(total + waste) // capacity) >= best_size:
            continue
        nodes -= 1
        lengths = np.flatnonzero(left)
        if not len(lengths):
            best, best_size = plan, used
            continue
        largest = int(lengths[-1])
        rest = left.copy()
        rest[largest] -= 1
        options = [_complete(largest, f, left, capacity) for f in _fillings(capacity - largest, rest, branches)]
        for pieces in reversed(list(dict.fromkeys(options))):
            use = np.bincount(pieces, minlength=len(left))
            held = use > 0
            times = int((left[held] // use[held]).min())
            stack.append((left - times * use, [*plan, (pieces, times)], used + times,
                          waste + times * (capacity - sum(pieces))))
    return best


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; all other columns stay.

    ``pieces`` has ``length`` (1 to ``capacity``) and the columns doc_id and piece, which order
    pieces of equal length. The list of places has a row for each filling and length in it, a
    bounded number, and is sent to all pieces. Input columns of the two names are replaced.
    """
    spark = pieces.sparkSession
    numbered = rank_by(pieces.drop("sequence_id", "offset"), ["length", "doc_id", "piece"], rank_col="_rank")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    before = np.cumsum(counts) - counts
    places, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            start = int(before[length] + taken[length])
            places.append((length, start, start + each * times, sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    table = spark.createDataFrame(places, "_length long, _from long, _to long, _sequence long, _each long, _offset long")
    nth = F.col("_rank") - 1 - F.col("_from")
    found = numbered.join(F.broadcast(table), (F.col("length") == F.col("_length"))
                          & (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_to")))
    return (found.withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
            .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
            .drop("_rank", *table.columns))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Tokenise and pack documents: the stored pieces with their tokens, and their places.

    The places are (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Tokens are
    written once and stay where they are; only the narrow places are sorted and joined.
    """
    pieces = store(tokenised_pieces(docs, capacity, vocabulary), new_output_dir(docs.sparkSession, "packing"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pieces, place_pieces(narrow, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))[1]
