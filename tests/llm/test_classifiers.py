import random

import numpy as np
from pyspark.sql import functions as F

from kindred.llm import boosting, ngrams, quality, toxicity


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rng.random(2000) < 0.05)).astype(float)
    trees = boosting.fit_trees(rows, labels, {0: 1, 1: -1})
    fresh = rng.random((500, 3))
    assert (((trees.margin(fresh) > 0) == (fresh[:, 0] > 0.5)).mean()) > 0.95
    for feature, sign in ((0, 1), (1, -1)):
        line = np.repeat(fresh[:20], 50, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 50), 20)
        steps = np.diff(trees.margin(line).reshape(20, 50), axis=1)
        assert (steps * sign >= -1e-9).all()


def test_isotonic_steps_rise():
    scores, labels = np.arange(6.0), np.array([0, 1, 0, 1, 1, 0.0])
    at, chance = boosting.fit_isotonic(scores, labels)
    assert (np.diff(chance) >= 0).all() and np.allclose(np.interp(scores, at, chance), [0, 0.5, 0.5, 2 / 3, 2 / 3, 2 / 3])


def slow_repeats(words):
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)})


def test_counts_equal_their_definition():
    rng = random.Random(5)
    for n in (0, 3, 9, 40, 80):
        text = "".join(rng.choice(["a", "é", "b#", "<c>"]) + rng.choice([" ", "\n", "\x0b"]) for _ in range(n))
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        counts, _ = quality.text_statistics(text.encode())
        assert counts == [len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
                          len(lines) - len(set(lines)), slow_repeats(words)]


def labelled(documents, spark, label, bad):
    """Made-up texts; every third document is of the bad kind."""
    rng = random.Random(2)
    rows = [(i, " ".join(bad(rng) if i % 3 == 0 and rng.random() < 0.4 else f"word{rng.randrange(300)}" for _ in range(60)),
             "en", "s") for i in range(450)]
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (label == "toxic"))) for i in range(300)], f"doc_id long, {label} int")
    return documents(rows), labels


def test_quality_on_held_out_texts(spark, documents, odd_documents):
    docs, labels = labelled(documents, spark, "quality", lambda rng: rng.choice(["$$$", "|", "###"]))
    got = quality.judge_quality(docs, quality.learn_quality(docs, labels)).where("doc_id >= 300")
    assert got.where((F.col("doc_id") % 3 != 0) == F.col("kept")).count() == 150
    odd = quality.judge_quality(odd_documents, quality.learn_quality(docs, labels.limit(0)))
    assert {r.doc_id for r in odd.where("base_failed").collect()} == {1, 2, 3, 4, 5, 6} and odd.count() == 7


def test_toxicity_on_held_out_texts(spark, documents, odd_documents):
    docs, labels = labelled(documents, spark, "toxic", lambda rng: rng.choice(["zorkface", "you", "blarghead"]))
    model = toxicity.learn_toxicity(docs, labels)
    got = toxicity.score_toxicity(docs, model).where("doc_id >= 300")
    assert got.where((F.col("doc_id") % 3 == 0) == (F.col("predicted") == 1)).count() >= 147
    odd = toxicity.score_toxicity(odd_documents, model)
    assert odd.where("score between 0 and 1").count() == 7
    untaught = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(odd_documents, untaught).where("predicted = 0").count() == 7


def test_ngram_quality_on_held_out_texts(spark, documents, odd_documents):
    docs, labels = labelled(documents, spark, "quality", lambda rng: rng.choice(["$$$", "|", "buy now"]))
    model = ngrams.learn_ngram_quality(docs, labels)
    got = ngrams.score_ngram_quality(docs, model).where("doc_id >= 300")
    assert got.where((F.col("doc_id") % 3 != 0) == (F.col("predicted") == 1)).count() >= 148
    odd = ngrams.score_ngram_quality(odd_documents, model)
    assert odd.where("score between 0 and 1").count() == 7 and len({r.score for r in odd.where("doc_id < 4").collect()}) == 1
    untaught = ngrams.learn_ngram_quality(docs, labels.limit(0))
    assert ngrams.score_ngram_quality(odd_documents, untaught).where("score = 0.5").count() == 7


def test_stuttering_shares_ngrams():
    slots = [set(ngrams.ngram_slots(t)) for t in (b"ab ab ab ab", b"x! y", b"cde cde cde cde")]
    assert slots[0] & slots[2] and not slots[0] & slots[1]
    assert len(ngrams.ngram_slots(b"")) == 0 and len(ngrams.ngram_slots(b"a b c d")) == 4 + 3 + 2
