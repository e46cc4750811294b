"""Forum jobs against the SQL statements of their results, and late-arrival flags against
a row-by-row scan."""

from __future__ import annotations

import pandas as pd
import pytest

from comparing import assert_same_rows, duck, tables_dir
from kindred.plans import forum, forum_sql

CASES = [
    (forum.forum_comment_current, forum_sql.COMMENT_CURRENT_SQL),
    (forum.forum_author_documents, forum_sql.AUTHOR_DOCUMENTS_SQL),
    (forum.forum_tokens, forum_sql.TOKENS_SQL),
    (forum.forum_vocabulary, forum_sql.VOCABULARY_SQL),
    (forum.forum_tfidf, forum_sql.TFIDF_SQL),
    (forum.forum_tfidf_match, forum_sql.TFIDF_MATCH_SQL),
    (forum.forum_community_stats, forum_sql.COMMUNITY_STATS_SQL),
    (forum.forum_author_activity, forum_sql.AUTHOR_ACTIVITY_SQL),
    (forum.forum_shortlist_profile, forum_sql.SHORTLIST_PROFILE_SQL),
    (forum.community_match, forum_sql.COMMUNITY_MATCH_SQL),
    (forum.distinct_authors_approx, forum_sql.DISTINCT_AUTHORS_SQL),
    (forum.heavy_terms_approx, forum_sql.HEAVY_TERMS_SQL),
    (forum.forum_community_shortlist, forum_sql.COMMUNITY_SHORTLIST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, tables_dir(scale)), duck(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_arrivals_match_a_scan(spark, scale):
    rows = pd.read_parquet(f"{tables_dir(scale)}/forum_comments.parquet")
    want, seen = [], None
    for r in rows.itertuples():
        if seen is not None:
            mark = seen - pd.Timedelta(days=1)
            if r.created_utc < mark:
                want.append((r.comment_id, int((mark - r.created_utc).total_seconds() // 1)))
        seen = r.created_utc if seen is None else max(seen, r.created_utc)
    got = [(r.comment_id, r.lag_seconds) for r in forum.forum_late_arrivals(spark, tables_dir(scale)).collect()]
    assert sorted(got) == sorted(want)
    assert want


def test_current_comments_ignore_repeats(spark):
    from kindred.operators.corpus import current_comments
    from kindred.sources.tables import read_table
    raw = read_table(spark, tables_dir("sf0.001"), "forum_comments")
    once = current_comments(raw)
    twice = current_comments(raw.unionByName(raw))
    assert once.count() == raw.select("comment_id").distinct().count()
    assert sorted(once.collect()) == sorted(twice.collect())


def test_documents_are_listed_from_the_written_authors(spark):
    documents = forum.forum_weights(spark, tables_dir("sf0.001")).documents
    assert all("/document_authors/" in f for f in documents.inputFiles())
    want = forum.forum_author_documents(spark, tables_dir("sf0.001")).select("author").collect()
    assert sorted(map(tuple, documents.collect())) == sorted([(True, ""), *((False, r.author) for r in want)])
