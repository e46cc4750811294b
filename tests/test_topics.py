"""Topic jobs: the laws every fit must satisfy, and the helpers on hand-written topics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from comparing import tables_dir
from kindred.operators import topics as ops
from kindred.operators import variational
from kindred.plans import forum, qa, topics

SCALE = "sf0.001"


def test_qa_topic_tables(spark):
    d = tables_dir(SCALE)
    vocab = {r.term for r in qa.qa_vocabulary(spark, d).collect()}
    rows = topics.qa_topic_summary(spark, d).collect()
    assert len(rows) == 5 * min(10, len(vocab))
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted(by_topic) == list(range(5))
    for t, rs in by_topic.items():
        rs.sort(key=lambda r: r.rank)
        weights = [r.weight for r in rs]
        assert all(w > 0 for w in weights) and weights == sorted(weights, reverse=True)
        assert len({r.word for r in rs}) == len(rs) and all(r.word in vocab for r in rs)
        assert sum(weights) <= 1 + 1e-9
    words = {r.topic: r.words for r in topics.qa_topic_words(spark, d).collect()}
    pairs = {r.topic: r.terms for r in topics.qa_topic_word_weights(spark, d).collect()}
    for t in range(5):
        assert words[t] == [p.word for p in pairs[t]] == [r.word for r in by_topic[t]]


def test_qa_topic_model_and_metrics(spark):
    d = tables_dir(SCALE)
    summary = topics.qa_topic_model(spark, d).first()
    assert summary.k == 5 and summary.max_iter == 10
    assert summary.vocab_size == qa.qa_vocabulary(spark, d).count()
    m = topics.qa_topic_fit_metrics(spark, d).first()
    assert math.isfinite(m.log_likelihood) and math.isfinite(m.log_perplexity)
    assert m.log_likelihood <= 0 and m.log_perplexity >= 0


def test_qa_mixtures_and_ranking(spark):
    d = tables_dir(SCALE)
    mix = topics.qa_topic_mixtures(spark, d).collect()
    for r in mix:
        assert len(r.mixture) == 5 and all(0 <= x <= 1 for x in r.mixture)
        assert abs(sum(r.mixture) - 1) < 1e-6 or sum(r.mixture) == 0
    ranked = topics.qa_topic_author_match(spark, d).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(-1e-9 <= r.score <= 1 + 1e-9 for r in ranked)
    names = {r.username for r in qa.qa_tokens(spark, d).collect()}
    assert {r.username for r in ranked} <= names


def test_forum_topic_laws(spark):
    d = tables_dir(SCALE)
    best = topics.forum_author_match(spark, d).orderBy("rank").collect()
    assert [r.rank for r in best] == list(range(1, len(best) + 1)) and len(best) <= 15
    assert all(r.author != "[deleted]" and -1e-9 <= r.score <= 1 + 1e-9 for r in best)
    terms = topics.forum_topic_terms(spark, d)
    n_vocab = min(10, topics._fit(spark, "forum", d, 160).vocab.count())
    assert terms.count() == 160 * n_vocab
    profile = topics.target_topic_profile(spark, d).orderBy("rank").collect()
    shares = [r.share for r in profile]
    assert shares == sorted(shares, reverse=True) and sum(shares) <= 1 + 1e-9
    links = topics.forum_outreach_export(spark, d).collect()
    assert all(r.score > 0.7 and r.message_url.endswith(r.author) for r in links)


def test_mixture_cosine_worked_case(spark):
    rows = [(True, "", [1.0, 0.0]), (False, "a", [1.0, 0.0]), (False, "b", [0.5, 0.5]),
            (False, "c", [0.0, 1.0]), (False, "d", [0.0, 0.0])]
    df = spark.createDataFrame(rows, "is_target boolean, username string, mixture array<double>")
    got = {r.username: r.score for r in ops.score_mixtures(df, "username").collect()}
    assert abs(got["a"] - 1) < 1e-12 and abs(got["b"] - 0.707107) < 1e-6 and got["c"] == 0
    assert got["d"] is None


def test_topic_words_from_hand_written_topic(spark):
    vocab = spark.createDataFrame([(0, "oak"), (1, "chisel"), (2, "roast")], "term_id int, term string")
    terms = spark.createDataFrame([(0, 1, 2, 0.6), (0, 2, 0, 0.3)], "topic int, rank int, term_id int, weight double")
    named = terms.join(vocab.select("term_id", F.col("term").alias("word")), "term_id").drop("term_id")
    words = ops.topic_words(named).first()
    assert words.words == ["roast", "oak"]


def test_topic_count_sweep_laws(spark):
    rows = topics.topic_count_sweep(spark, tables_dir(SCALE), ks=(2, 3)).collect()
    assert [r.k for r in rows] == [2, 3]
    assert all(math.isfinite(r.log_likelihood) and math.isfinite(r.log_perplexity) for r in rows)
    assert all(r.log_likelihood <= 0 for r in rows)


def test_site_mix_laws(spark):
    d = tables_dir("odd")
    rows = topics.qa_topic_site_mix(spark, d).collect()
    sites = {r.site for r in rows}
    assert sites and len(rows) == 5 * len(sites) == len({(r.site, r.topic) for r in rows})
    for site in sites:
        mine = [r for r in rows if r.site == site]
        assert abs(sum(r.share for r in mine) - 1) < 1e-9 and sum(r.documents for r in mine) == mine[0].site_documents
    assert sum(r.documents for r in rows) <= qa.qa_user_documents(spark, d).count()


def test_communities_rank_their_authors(spark):
    d = tables_dir(SCALE)
    rows = topics.forum_author_match_by_community(spark, d).collect()
    live = forum.forum_comment_current(spark, d).where("author != '[deleted]'").select("community", "author").distinct().collect()
    assert {(r.community, r.author) for r in rows} <= {tuple(r) for r in live} and len({(r.author, r.score) for r in rows}) == len({r.author for r in rows})
    for c in {r.community for r in rows}:
        mine = sorted((r for r in rows if r.community == c), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        assert [(-r.score, r.author) for r in mine] == sorted((-r.score, r.author) for r in mine)


def test_fit_finds_separate_subjects(spark):
    # Made up: every document uses words of one of two subjects; one document is empty.
    rng = np.random.default_rng(1)
    rows = [(i, sorted(rng.choice(10, 5, replace=False).tolist()), [2.0] * 5) for i in range(60)]
    rows = [(i, [t + 10 * (i % 2) for t in ids], w) for i, ids, w in rows] + [(60, [], [])]
    docs = spark.createDataFrame(rows, "doc long, indices array<int>, values array<double>").repartition(3)
    model = variational.fit(docs, 20, 2, 10, 3, ["doc"])
    found = {r.doc: r.mixture for r in variational.mixtures(docs, model, ["doc"]).collect()}
    assert found[60] == [0, 0] and all(abs(sum(found[i]) - 1) < 1e-9 for i in range(60))
    assert len({(i % 2, int(np.argmax(found[i]))) for i in range(60)}) == 2
    other = variational.Topics(np.ones((20, 2), np.float32), 0.5, 0.5)
    assert variational.log_likelihood_bound(docs, other) < variational.log_likelihood_bound(docs, model) < 0


def test_gamma_functions():
    x = np.array([0.01, 0.5, 1, 3.7, 50])
    assert np.allclose(variational.log_gamma(x), [math.lgamma(v) for v in x], atol=1e-7)
    assert np.allclose(variational.digamma(x), [(math.lgamma(v + 1e-5 * v) - math.lgamma(v - 1e-5 * v)) / (2e-5 * v) for v in x], rtol=1e-4)


def test_documents_inferred_together_equal_those_inferred_alone(monkeypatch):
    rng = np.random.default_rng(4)
    table = rng.gamma(1.0, 1.0, (50, 6)).astype(np.float32)
    ids = [np.sort(rng.choice(50, n, replace=False)) for n in (0, 3, 20, 1, 50, 7, 0)]
    docs = pd.DataFrame({"indices": ids, "values": [rng.gamma(2.0, 2.0, len(i)) for i in ids]})
    monkeypatch.setattr(variational, "TOGETHER", 100)
    together = list(variational.inferred(docs, table, 0.2))
    assert len(together) == len(docs)
    for (i, (words, values)), (found_ids, _, gamma, _, ratio) in zip(enumerate(zip(ids, docs["values"])), together):
        alone, _, wanted = variational.infer([values], [table[words]], 0.2)
        assert found_ids is ids[i] and np.allclose(gamma, alone[0]) and np.allclose(ratio, wanted[0])


def test_the_targets_profile_infers_no_other_document(spark, monkeypatch):
    inferred, mixtures = [], topics.mixtures
    monkeypatch.setattr(topics, "mixtures", lambda docs, *rest: inferred.append(docs.count()) or mixtures(docs, *rest))
    topics.target_topic_profile(spark, tables_dir(SCALE))
    assert inferred == [1]


def test_vectors_are_laid_out_by_documents_however_often_they_are_listed(spark, tmp_path):
    weights = spark.createDataFrame([("a", "oak", 1.0), ("b", "ash", 2.0)], "name string, term string, weight double")
    vocab = spark.createDataFrame([(0, "oak"), (1, "ash")], "term_id int, term string")
    listed = spark.range(5 * ops.DOCS_PER_PARTITION).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("name"))
    vectors = ops.weight_vectors(weights, vocab, listed, ["name"], str(tmp_path / "vectors"))
    assert sorted((r.name, r.indices, r.values) for r in vectors.select("name", "indices", F.col("values")).collect()) \
        == [("a", [0], [1.0]), ("b", [1], [2.0])]
    assert spark.read.parquet(str(tmp_path / "vectors_documents")).count() == 2
