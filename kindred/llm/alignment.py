"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, a group ends, and
every token of a group is linked with every token of the other side. The number of documents that
link a pair is kept in one dense vector: a minimal perfect hash function gives each distinct pair
its own place there, and the pair stored at that place tells other pairs apart.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.packing import VOCABULARY, load_encoding
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
CHUNK = 1_000_000    # bytes of text aligned at once
HELD = 4_000_000     # distinct pairs that a task counts before it writes them
BLOCK = 8_000_000    # distinct pairs of one hash function, which all tasks hold at once
WIDE = 256           # links of a group from which repeated tokens are counted, not repeated
SPREAD = 1.5         # places tried a key, in each level of a hash function


# ---------------------------------------------------------------------------------------
# Aligning
# ---------------------------------------------------------------------------------------

@dataclass
class Chunk:
    """Tokens of several documents end to end, side a and side b, with each document's numbers of them."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    def align(self, sizes: tuple[np.ndarray, np.ndarray]) -> None:
        """Find the groups; ``sizes`` are the bytes of every token of either vocabulary."""
        end_a, end_b = sizes[0][self.a].cumsum(), sizes[1][self.b].cumsum()
        ends = np.zeros(int(end_a[-1]) + 1 if len(end_a) else 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 2
        both_a, both_b = ends[end_a] == 3, ends[end_b] == 3
        self.group_a, self.group_b = both_a.cumsum() - both_a, both_b.cumsum() - both_b
        self.in_a, self.in_b = np.bincount(self.group_a), np.bincount(self.group_b)
        self.doc_of_group = np.repeat(np.arange(len(self.n_a)), self.n_a)[both_a]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums over each document's groups."""
        return np.bincount(self.doc_of_group, values, len(self.n_a)).astype(np.int64)

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair, times) of all links; a pair is a's id times ``width`` plus b's id.

        A group of many links is written by its distinct ids, so that a run of equal tokens
        makes one row instead of a square of them.
        """
        wide = self.in_a * self.in_b > WIDE
        plain = ~wide[self.group_a]
        a, group = self.a[plain], self.group_a[plain]
        each = self.in_b[group]
        start = (self.in_b.cumsum() - self.in_b)[group]
        nth = np.arange(each.sum()) - np.repeat(each.cumsum() - each, each)
        docs = [np.repeat(self.doc_of_group[group], each)]
        pairs = [np.repeat(a, each) * width + self.b[np.repeat(start, each) + nth]]
        times = [np.ones(len(nth), np.int64)]
        for g in np.flatnonzero(wide):
            ids_a, n_a = np.unique(self.a[slice(*np.searchsorted(self.group_a, (g, g + 1)))], return_counts=True)
            ids_b, n_b = np.unique(self.b[slice(*np.searchsorted(self.group_b, (g, g + 1)))], return_counts=True)
            pairs.append((ids_a[:, None] * width + ids_b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
            docs.append(np.full(len(pairs[-1]), self.doc_of_group[g]))
        return np.concatenate(docs), np.concatenate(pairs), np.concatenate(times)

    def digests(self) -> list[str]:
        """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2``; '' without tokens."""
        first = lambda group: np.diff(group, prepend=-1) != 0
        at_a = np.arange(len(self.a)) + (self.in_b.cumsum() - self.in_b)[self.group_a]
        at_b = np.arange(len(self.b)) + self.in_a.cumsum()[self.group_b]
        cells = np.zeros((len(self.a) + len(self.b), 6), np.uint8)  # a separator and up to five digits
        cells[at_a, 1:], cells[at_b, 1:] = DIGITS[self.a], DIGITS[self.b]
        cells[at_a, 0] = np.where(first(self.group_a), ord(";"), ord(","))
        cells[at_b, 0] = np.where(first(self.group_b), ord("|"), ord(","))
        ends = np.count_nonzero(cells, axis=1).cumsum()
        written, last = cells[cells != 0].tobytes(), (self.n_a + self.n_b).cumsum()
        ends = np.concatenate([[0], ends])[np.concatenate([[0], last])]
        return [hashlib.sha256(written[s + 1:e]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]


# Decimal digits of every 16-bit id, from the left, followed by zero bytes.
DIGITS = np.array([str(i) for i in range(1 << 16)], "S5").view(np.uint8).reshape(-1, 5)


class Tokenizers:
    """A byte-level vocabulary (side a) and a piece vocabulary (side b), with the bytes of all tokens."""

    def __init__(self, ranks: str, pieces: str) -> None:
        self.a = load_encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        plain = lambda i: (bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                           else self.b.id_to_piece(i).replace("▁", " ").encode())
        self.bytes_a = self.a.token_byte_values()  # sorted; put in order of ids below
        self.bytes_a = [t for _, t in sorted((self.a.encode_single_token(t), t) for t in self.bytes_a)]
        self.bytes_b = [plain(i) for i in range(self.b.vocab_size())]

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and the text on both sides; none if either side doesn't spell these bytes."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        whole = b" " + text.encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])


# ---------------------------------------------------------------------------------------
# Minimal perfect hashing
# ---------------------------------------------------------------------------------------

def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level puts each key, 0 to ``size`` - 1."""
    mixed = (keys.astype(np.uint64) + np.uint64(level * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in a few bits a key.

    Each level gives its keys places; those alone at theirs stay there, as a set bit, and the
    others go on to the next level. A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []  # bits by 64, bits set before, places
        left, before = keys, 0
        while len(left):
            words = int(SPREAD * len(left)) // 64 + 1
            at = _place(left, len(self.levels), 64 * words)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            set_bits = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, before + set_bits.cumsum() - set_bits, 64 * words))
            before += int(set_bits.sum())
            left = left[~alone[at]]
        self.keys = np.zeros(before, np.uint32)
        self.keys[self.numbers(keys)] = keys

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; of a key that isn't held, any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for level, (bits, before, size) in enumerate(self.levels):
            at = _place(keys[open_rows], level, size)
            word, shift = bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> shift & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[open_rows[here]] = (before[at >> 6] + np.bitwise_count(lower))[here]
            open_rows = open_rows[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, -1 if it isn't held."""
        at = self.numbers(keys)
        if len(self.keys):
            at[self.keys[at] != keys] = -1
        return at


# ---------------------------------------------------------------------------------------
# Over a corpus
# ---------------------------------------------------------------------------------------

def _merge(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(docs), len(distinct)).astype(np.int64)


def encode_corpus(docs: DataFrame, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Encode every document on both sides and count the documents of each linked pair.

    Returns one row per document (row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and the
    ids a and b as unsigned 16-bit numbers), where ``pairs`` is null, and for each task rows
    with its distinct ``pairs`` and in how many of its ``docs`` each is linked. So texts are
    tokenised once and pairs are combined before they move. ``ranks`` and ``pieces`` are
    files that every executor can read (default: those in $TOKENIZER_DIR).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        both = Tokenizers(ranks or os.path.join(folder, VOCABULARY), pieces or os.path.join(folder, PIECES))
        sizes, width = both.sizes, len(both.bytes_b)
        row = TaskContext.get().partitionId() << 40
        counted: list[list[np.ndarray]] = [[], []]

        def finish(ids: list, encoded: list) -> pd.DataFrame:
            nonlocal row
            chunk = _chunk([a for a, _ in encoded], [b for _, b in encoded])
            chunk.align(sizes)
            doc, pair, _ = chunk.links(width)
            pair, n = np.unique(np.unique(doc << 32 | pair) & 0xFFFFFFFF, return_counts=True)
            counted[0].append(pair)
            counted[1].append(n)
            frame = pd.DataFrame({
                "row": np.arange(row, row + len(ids)), "doc_id": pd.Series(ids, dtype=object), "n_a": chunk.n_a, "n_b": chunk.n_b,
                "n_groups": chunk.per_document(np.ones(len(chunk.in_a))),
                "n_links": chunk.per_document(chunk.in_a * chunk.in_b), "groups_sha256": chunk.digests(),
                "a": [np.array(a, "<u2").tobytes() for a, _ in encoded],
                "b": [np.array(b, "<u2").tobytes() for _, b in encoded], "pairs": None, "docs": None})
            row += len(ids)
            return frame

        def totals() -> pd.DataFrame:
            pair, n = _merge(*counted)
            counted[0], counted[1] = [], []
            empty = dict.fromkeys(["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b"])
            return pd.DataFrame([{**empty, "pairs": pair, "docs": n}])

        for batch in batches:
            ids, encoded, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids.append(doc_id)
                encoded.append(both.encode(text))
                held += len(text or "")
                if held > CHUNK:
                    yield finish(ids, encoded)
                    ids, encoded, held = [], [], 0
            if ids:
                yield finish(ids, encoded)
            if sum(map(len, counted[0])) > HELD:
                counted[:] = [[x] for x in _merge(*counted)]
                if len(counted[0][0]) > HELD // 2:
                    yield totals()
        if counted[0]:
            yield totals()

    return docs.select("doc_id", "text").mapInPandas(
        encode, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "a binary, b binary, pairs array<long>, docs array<long>")


def _chunk(a: list, b: list) -> Chunk:
    join = lambda ids: np.concatenate([np.asarray(x, np.int64) for x in ids]) if ids else np.zeros(0, np.int64)
    count = lambda ids: np.fromiter(map(len, ids), np.int64, len(ids))
    return Chunk(join(a), join(b), count(a), count(b))


def count_vector(totals: DataFrame, index: PerfectHash) -> np.ndarray:
    """Documents of every pair of ``index``, in its order: dense vectors of all tasks, summed in a tree."""
    shared = totals.sparkSession.sparkContext.broadcast(index)

    def dense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = shared.value, None
        for batch in batches:
            for pairs, docs in zip(batch["pairs"], batch["docs"]):
                at = known.find(pairs)
                counts = np.zeros(len(known.keys), np.int64) if counts is None else counts
                counts[at[at >= 0]] += docs[at >= 0]
        if counts is not None:
            yield pd.DataFrame({"counts": [counts.tobytes()]})

    def add(x: np.ndarray | None, y: np.ndarray | None) -> np.ndarray | None:
        return x if y is None else y if x is None else x + y

    vectors = totals.select("pairs", "docs").mapInPandas(dense, "counts binary").rdd
    total = vectors.map(lambda r: np.frombuffer(r["counts"], np.int64)).treeAggregate(None, add, add)
    shared.unpersist()
    return np.zeros(len(index.keys), np.int64) if total is None else total


def _counted(table, width: int):
    """Task body: each pair that the table holds, with its documents."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, counts = table.value
        for batch in batches:
            pair = batch["pair"].to_numpy()
            at = index.find(pair)
            pair = pair[at >= 0]
            yield pd.DataFrame({"a": pair // width, "b": pair % width, "docs": counts[at[at >= 0]]})

    return look_up


def align_corpus(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every document.

    Returns the documents (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)
    and the linked pairs (a, b, docs), where ``docs`` is the number of documents that link them.
    ``count_sum`` adds this number up over a document's links; ``n_best`` counts the links to a
    partner that no other partner of the same a-side token exceeds.

    Null and empty texts, and texts that either side can't spell exactly, have no tokens: zeros,
    and no digest. Repeated rows are documents of their own, an empty table gives no rows, and
    other columns are left out. Distinct pairs are hashed and looked up in blocks of about
    ``block``, one after the other, so their number bounds no machine's memory; each block reads
    the stored ids again and aligns them anew.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "token_alignment")
    encoded = store(encode_corpus(docs, ranks, pieces), f"{out}/encoded")
    totals = encoded.where("pairs is not null")
    distinct = store(totals.select(F.explode("pairs").alias("pair")).distinct(), f"{out}/pairs")
    blocks = max(1, -(-distinct.count() // block))
    both = Tokenizers(ranks or os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY),
                      pieces or os.path.join(os.environ.get("TOKENIZER_DIR", ""), PIECES))
    sizes, width = both.sizes, len(both.bytes_b)
    best = np.zeros(len(both.bytes_a), np.int64)
    tables, linked = [], []
    for i in range(blocks):
        keys = distinct.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == i).toPandas()["pair"].to_numpy(np.int64)
        index = PerfectHash(keys)
        counts = count_vector(totals, index)
        np.maximum.at(best, index.keys // width, counts)
        tables.append(spark.sparkContext.broadcast((index, counts)))
        linked.append(distinct.mapInPandas(_counted(tables[-1], width), "a long, b long, docs long"))
    shared_best = spark.sparkContext.broadcast((best, sizes, width))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = encoded.where("pairs is null")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(kept).schema)

    def look_up(table):
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            (index, counts), (most, token_sizes, wide) = table.value, shared_best.value
            for batch in batches:
                group = (batch["n_a"].cumsum() // CHUNK).to_numpy()
                for g in np.unique(group):
                    part = batch[group == g]
                    chunk = _chunk(*([np.frombuffer(x, "<u2") for x in part[side]] for side in "ab"))
                    chunk.align(token_sizes)
                    doc, pair, times = chunk.links(wide)
                    at = index.find(pair)
                    doc, pair, times, count = (x[at >= 0] for x in (doc, pair, times, counts[at] if len(counts) else at))
                    sums = lambda v: np.bincount(doc, v, len(part)).astype(np.int64)
                    yield part[kept].assign(n_best=sums(times * (count == most[pair // wide])), count_sum=sums(times * count))
        return rows.mapInPandas(score, f"{fields}, n_best long, count_sum long")

    scored = look_up(tables[0])
    pairs = linked[0]
    for table, more in zip(tables[1:], linked[1:]):
        scored, pairs = scored.unionByName(look_up(table)), pairs.unionByName(more)
    documents = (scored.groupBy(*kept).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
    return documents, pairs


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens of two vocabularies correspond."""
    return align_corpus(read_table(spark, tables_dir, "documents"))[0]
