import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import prefixes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def slow_trie(conversations):
    """All nodes by their definition: {prefix: row}."""
    members = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((conv, len(turns)))
    first = {p: min(c for c, _ in m) for p, m in members.items()}
    rows = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        leaf = [q for q in below if not any(len(r) == len(q) + 1 and r[:-1] == q for r in members)]
        ends = ",".join(map(str, sorted(c for c, n in m if n == len(p))))
        rows.append((first[p], len(p), first[p[:-1]] if p else None, len(m), sum(len(q) == len(p) + 1 for q in below), len(leaf),
                     sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def rows(spark, conversations, **options):
    df = spark.createDataFrame(conversations, SCHEMA).repartition(3)
    return sorted((tuple(r) for r in prefixes.trie_digests(df, **options).collect()), key=lambda r: r[:2])


# Made-up turns, some of which only differ in where the role ends.
TURNS = [("user", "hi"), ("user", ""), ("", "userhi"), ("assistant", "höher 😀"), ("assistant", "1 "), ("a", "ssistant1 ")]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TURNS[:4]), max_size=7), min_size=1, max_size=12))
def test_nodes_equal_their_definition(spark, turns):
    conversations = list(enumerate(turns, -2))
    assert rows(spark, conversations, block=3) == slow_trie(conversations)


def test_long_and_equal_conversations(spark):
    rng = random.Random(3)
    long = [rng.choice(TURNS) for _ in range(60)]
    conversations = [(9000 + i, long[:rng.randrange(61)] + [rng.choice(TURNS)] * (i % 3)) for i in range(60)]
    conversations += [(i, TURNS[:2]) for i in range(0, 30000, 997)] + [(7, []), (8, [])]
    assert rows(spark, conversations) == slow_trie(conversations)


def test_turns_are_gathered_in_order(spark):
    table = [(1, 2, "b", "x", 0), (1, None, None, None, 1), (1, 2, "a", None, 2), (1, 2, "b", "x", 3), (None, 1, "a", "y", 4), (2, 10, "a", "z", 5), (2, 9, "a", "q", 6)]
    given_rows = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, node int")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.gather_turns(given_rows).collect()}
    assert got == {1: [("", ""), ("a", ""), ("b", "x"), ("b", "x")], 2: [("a", "q"), ("a", "z")]}
    assert prefixes.trie_digests(prefixes.gather_turns(given_rows.limit(0))).count() == 0
