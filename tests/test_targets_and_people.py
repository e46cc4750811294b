"""Backtests, reply influence and matching across networks against small exact solutions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from comparing import rows_of_spark, tables_dir
from kindred.functions.text import QA_RULES
from kindred.operators import corpus
from kindred.operators.influence import reply_influence
from kindred.operators.weighting import count_terms
from kindred.plans import forum, qa
from kindred.sources.tables import read_table


def test_backtest_equals_counting_all_pairs(spark):
    base = tables_dir("sf0.001")
    got = {r.site: r for r in qa.qa_match_backtest(spark, base).collect()}
    posts = corpus.with_site(read_table(spark, base, "qa_posts"))
    assert set(got) == {r.site for r in posts.select("site").distinct().collect()}
    directory = defaultdict(set)
    for r in qa.qa_user_directory(spark, base).collect():
        directory[r.site].add(r.display_name)
    fragments = qa.qa_fragments(spark, base)
    for site in sorted(got)[:2]:
        titles = [r.title for r in posts.where(posts.site == site).orderBy("post_id").collect() if r.title is not None]
        target = spark.createDataFrame([(" ".join(titles),)], "text string")
        w = qa.weigh_authors(fragments, qa.qa_user_directory(spark, base), target)
        scores = {r.username: round(r.score, 9) for r in qa.rank_authors(w.weights).collect()}
        own = [s for name, s in scores.items() if name in directory[site]]
        rest = [s for name, s in scores.items() if name not in directory[site]]
        assert (got[site].members, got[site].others) == (len(own), len(rest))
        wins = sum((a > b) + (a == b) / 2 for a in own for b in rest)
        assert abs(got[site].auc - wins / len(own) / len(rest)) < 1e-9


def dense_influence(names, replies, base):
    """Solve the fixed point directly."""
    at = {a: i for i, a in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    for a, b, n in replies:
        step[at[b], at[a]] += n
    sent = step.sum(0)
    start = np.array([base.get(a, 0.0) for a in names])
    step = np.where(sent > 0, step / np.maximum(sent, 1), start[:, None])
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * step, 0.15 * start)))


def test_influence_equals_a_dense_solution(spark):
    names = "abcdefg"
    replies = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "b", 5), ("e", "a", 1), ("f", "g", 2), ("g", "f", 1)]
    # f and g only answer each other, so attention swings between them for long.
    for base, near in (({"a": 0.5, "c": 0.25, "d": 0.25}, 1e-8), ({"f": 1.0}, 1e-2), ({"d": 1.0}, 1e-8)):
        got = reply_influence(spark.createDataFrame(replies, "author string, parent string, n long"),
                              spark.createDataFrame(list(base.items()), "author string, base double"), tolerance=near / 10)
        found = {r.author: r.influence for r in got.collect()}
        want = dense_influence(names, replies, base)
        assert all(abs(found.get(a, 0) - want[a]) < near for a in names) and abs(sum(found.values()) - 1) < 1e-9


def test_forum_influence_follows_the_tables(spark):
    base = tables_dir("odd")
    rows = {r.author: r for r in forum.forum_reply_influence(spark, base).collect()}
    live = {r.comment_id: (r.author, r.parent_id) for r in forum.forum_comment_current(spark, base).collect() if r.author != "[deleted]"}
    assert set(rows) == {a for a, _ in live.values()}
    counts, answered = defaultdict(int), defaultdict(set)
    for author, parent in live.values():
        other = live.get(parent[3:]) if parent.startswith("t1_") else None
        if other and other[0] != author:
            counts[author, other[0]] += 1
            answered[other[0]].add(parent)
    total = sum(r.score for r in rows.values())
    want = dense_influence(sorted(rows), [(a, b, n) for (a, b), n in counts.items()], {a: r.score / total for a, r in rows.items()})
    assert all(abs(r.influence - want[a]) < 1e-7 and r.comments_answered == len(answered[a]) for a, r in rows.items())
