import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from kindred.llm import alignment


def slow_alignment(texts):
    """The counts by their definition, with the tokenizers' own files and plain loops."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    groups = []
    for text in texts:
        if not text:
            groups.append([])
            continue
        made = left.encode(" " + text, add_special_tokens=False)
        b = right.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(right.id_to_piece, b))]
        plain = left.decoder.decode
        ends_a, spelled = [], ""
        for token in made.tokens:  # each character of a byte-level token is one byte
            spelled += token
            ends_a.append(len(spelled))
        whole = (" " + text).encode()
        if b"".join(pieces) != whole or plain([spelled]).encode() != whole:
            groups.append([])
            continue
        ends_b = np.cumsum([len(p) for p in pieces]).tolist()
        found, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            found.append(([i for i, e in zip(made.ids, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
            start = end
        groups.append(found)
    links = [[(a, b) for x, y in g for a in x for b in y] for g in groups]
    counts = Counter(p for found in links for p in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    write = lambda g: ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
    return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found),
             sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
             hashlib.sha256(write(g).encode()).hexdigest() if g else "") for g, found in zip(groups, links)], counts


# Made up: control strings, a sign that one side can't tell from a space, bytes outside both vocabularies.
TEXTS = ["the quick brown fox", "the quick brown fox", "internationalisation, übergroße 語語 😀", None, "", " ", "a▁b",
         "<|endoftext|> </s> <0x41> <unk>", "\t\n\r\x00 x", "a" * 5000, "ab" * 700 + " " * 300 + "1234567890" * 50,
         "the fox " * 400, "naïve café é"]


def check(spark, texts, **options):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found, pairs = alignment.align_corpus(docs, **options)
    want, counts = slow_alignment(texts)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == want
    assert {(r.a, r.b): r.docs for r in pairs.collect()} == dict(counts)


def test_counts_equal_their_definition(spark):
    check(spark, TEXTS)


def test_blocks_of_pairs_add_up(spark):
    check(spark, TEXTS, block=40)


def test_empty_tables_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert alignment.align_corpus(spark.createDataFrame([], schema))[0].count() == 0
    rows = alignment.align_corpus(spark.createDataFrame([(None, "x"), (None, "x"), (2, None)], schema))[0].collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 1, 2), (0, 1, 2), (2, 0, 0)]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**31, 50_000))
    index = alignment.PerfectHash(keys)
    assert np.array_equal(np.sort(index.find(keys)), np.arange(len(keys)))
    others = np.setdiff1d(np.arange(20_000), keys)
    assert (index.find(others) == -1).all()
    assert len(alignment.PerfectHash(keys[:0]).find(keys)) == len(keys)
