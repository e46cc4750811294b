"""Counting fragments that leave markup open equals counting whole documents."""

import random
from collections import Counter

from comparing import rows_of_spark
from kindred.functions.text import QA_RULES
from kindred.operators import corpus, weighting

# Made up: pieces that open, close and hide markup in each other.
PIECES = ["alpha", "beta <b", "gamma>", "<script> delta", "</script> eps", "<!-- zeta", "--> eta", "<style>theta", "</style>",
          "<!-- > <script> iota -->", "kappa < lambda", "<p>my</p>", "nothing here", "SCRIPT <SCRIPT>caps", "x <y z='>' nu"]


def test_counts_equal_whole_documents(spark):
    rng = random.Random(4)
    rows = [("s", u % 7, 1, seq, " ".join(rng.choice(PIECES) for _ in range(rng.randrange(3)))) for u in range(40) for seq in range(u, u + 9)]
    rows += rows[:20] + [("s", 99, 2, i, "never <closed") for i in range(5)] + [("s", None, 1, 1, "<nobody")]
    fragments = spark.createDataFrame(rows, "site string, user_id long, kind int, seq long, text string").repartition(5)
    directory = spark.createDataFrame([("s", i, f"name{i % 3}") for i in (*range(7), 99)], "site string, user_id long, display_name string")
    whole = corpus.author_documents(corpus.user_documents(fragments, directory))
    want = weighting.count_terms(whole, "text", QA_RULES, ["username"])
    got = weighting.qa_author_term_counts(fragments, directory, QA_RULES)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert Counter(r.username for r in got.collect()).keys() == {"name0", "name1", "name2"}


# Made up: one document whose markup closes in a later piece, and one without markup.
PLAIN_AND_OPEN = [("s", 1, 1, 1, "alpha <b"), ("s", 1, 1, 2, "beta> gamma"), ("s", 2, 1, 1, "delta")]


def _user_counts(spark):
    fragments = spark.createDataFrame(PLAIN_AND_OPEN, "site string, user_id long, kind int, seq long, text string")
    directory = spark.createDataFrame([("s", 1, "a"), ("s", 2, "b")], "site string, user_id long, display_name string")
    return weighting.qa_user_term_counts(fragments, directory, QA_RULES)


def test_counts_per_owner_are_written_without_a_given_folder(spark):
    counts = _user_counts(spark)
    assert any("/owner_term_counts/" in f for f in counts.inputFiles())
    assert {(r.user_id, r.term, r.tf) for r in counts.collect()} == {(1, "alpha", 1), (1, "gamma", 1), (2, "delta", 1)}


def test_only_members_of_open_documents_are_joined_to_texts(spark):
    written = [f for f in _user_counts(spark).inputFiles() if "/open_members/" in f]
    assert [r.user_id for r in spark.read.parquet(*written).collect()] == [1]
