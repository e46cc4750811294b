import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from kindred.llm import packing


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_piece_and_beat_best_fit(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 101, rng.integers(1, 3000)), minlength=101)
    best, plan = packing.best_fit(counts, 100), packing.plan_sequences(counts, 100)
    for fillings in (best, plan):
        held = np.zeros(101, int)
        for pieces, times in fillings:
            assert sum(pieces) <= 100
            np.add.at(held, list(pieces), times)
        assert (held == counts).all()
    assert sum(t for _, t in plan) <= sum(t for _, t in best)


def test_plan_is_the_smallest():
    counts = np.bincount([60, 60, 50, 50, 30, 30, 20, 20, 10, 10, 20, 40], minlength=101)  # 400 in all
    assert sum(t for _, t in packing.plan_sequences(counts, 100)) == 4
    assert packing.plan_sequences(np.zeros(101, int), 100) == []


def test_tokens_and_places(documents, odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ["Hello there", None, "", "a<|endoftext|>b", "été 😀 \n\n  x" * 20, "don't " * 100]
    docs = documents([(i, t, "en", "s") for i, t in enumerate(texts)])
    pieces, places = packing.pack_documents(docs, capacity=64)
    tokens = {}
    for p in sorted(pieces.collect(), key=lambda p: (p.doc_id, p.piece)):
        tokens[p.doc_id] = tokens.get(p.doc_id, []) + np.frombuffer(p.tokens, "<u4").tolist()
        assert p.length == 64 or p.piece == 0
    assert tokens == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    end = {}
    for p in sorted(places.collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 64 and sum(end.values()) == sum(map(len, tokens.values()))
    assert packing.pack_documents(odd_documents)[1].where("piece = 0").count() == 7
    assert packing.pack_documents(odd_documents.limit(0))[1].count() == 0
