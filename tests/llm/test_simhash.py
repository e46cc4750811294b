import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from kindred.llm import simhash
from kindred.operators import components


def slow_fingerprint(text, n=3):
    """Bit by bit, as the definition says."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints():
    for text in ["", " \t", "One", "one two", "A b C d É", "x y z x y z x y z", "\x1cone two three four"]:
        assert simhash.text_fingerprint(text.encode(), 3) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2])
def test_masks_cover_every_close_pair(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_links_join_what_lies_within_the_radius(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1)
                     for c in centres for _ in range(12)} | {0, 1, 3, 7, 15, 2**63})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= radius:
            root[find(a)] = find(b)
    frame = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    found = {r.node: r.root for r in components.connected_components(simhash.near_links(frame, radius)).collect()}
    group = lambda key: {frozenset(simhash._signed(p) for p in prints if key(p) == k) for k in map(key, prints)}
    assert group(lambda p: found.get(simhash._signed(p), simhash._signed(p))) == group(find)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def test_groups(documents, odd_documents):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text, "en", "a"), (3, text.upper(), "en", "b"), (5, text + " more", "en", "a"), (1, "quite another text", "en", "a")]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    assert got[9].component_id == got[3].component_id == 3 and got[1].component_id == 1
    odd = simhash.near_duplicates(odd_documents)
    assert {(r.doc_id, r.component_id) for r in odd.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6)}
    assert odd.count() == 7 and simhash.near_duplicates(odd_documents.limit(0)).count() == 0
    assert odd.where(F.col("doc_id") == 2).first().fingerprint == 0
