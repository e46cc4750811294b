"""Q&A jobs against the SQL statements of their results, at the smallest scale and on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck, rows_of_spark, tables_dir
from kindred.plans import qa, qa_sql

CASES = [
    (qa.qa_user_directory, qa_sql.USER_DIRECTORY_SQL),
    (qa.qa_fragments, qa_sql.FRAGMENTS_SQL),
    (qa.qa_unresolved_fragments, qa_sql.UNRESOLVED_FRAGMENTS_SQL),
    (qa.qa_user_documents, qa_sql.USER_DOCUMENTS_SQL),
    (qa.qa_author_documents, qa_sql.AUTHOR_DOCUMENTS_SQL),
    (qa.target_documents, qa_sql.TARGET_DOCUMENTS_SQL),
    (qa.qa_tokens, qa_sql.TOKENS_SQL),
    (qa.markup_strip, qa_sql.MARKUP_STRIP_SQL),
    (qa.site_attribution, qa_sql.SITE_ATTRIBUTION_SQL),
    (qa.cross_site_authors, qa_sql.CROSS_SITE_AUTHORS_SQL),
    (qa.qa_vocabulary, qa_sql.VOCABULARY_SQL),
    (qa.qa_term_frequencies, qa_sql.TERM_FREQUENCIES_SQL),
    (qa.qa_idf, qa_sql.IDF_SQL),
    (qa.qa_tfidf, qa_sql.TFIDF_SQL),
    (qa.qa_target_scores, qa_sql.TARGET_SCORES_SQL),
    (qa.qa_author_match, qa_sql.AUTHOR_RANKING_SQL),
    (qa.qa_top_authors, qa_sql.TOP_AUTHORS_SQL),
    (qa.qa_match_explanations, qa_sql.MATCH_EXPLANATIONS_SQL),
    (qa.qa_shortlist_sites, qa_sql.SHORTLIST_SITES_SQL),
    (qa.qa_site_scores_export, qa_sql.SITE_SCORES_EXPORT_SQL),
    (qa.qa_site_stats, qa_sql.SITE_STATS_SQL),
    (qa.qa_score_one_user, qa_sql.SCORE_ONE_USER_SQL),
    (qa.author_pair_similarity, qa_sql.PAIR_SIMILARITY_SQL),
    (qa.qa_site_match_summary, qa_sql.SITE_MATCH_SUMMARY_SQL),
    (qa.author_neighbors_threshold, qa_sql.SIMILAR_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, tables_dir(scale)), duck(scale), sql)


def test_scores_lie_in_unit_interval(spark):
    rows = qa.qa_target_scores(spark, tables_dir("sf0.001")).collect()
    assert rows and all(r.score is None or -1e-9 <= r.score <= 1 + 1e-9 for r in rows)


def test_one_user_equals_their_row(spark):
    ranking = qa.qa_author_match(spark, tables_dir("sf0.001")).orderBy("rank").collect()
    name = ranking[3].username
    one = qa.qa_score_one_user(spark, tables_dir("sf0.001"), username=name).collect()
    assert len(one) == 1 and abs(one[0].score - ranking[3].score) < 1e-12
    assert qa.qa_score_one_user(spark, tables_dir("sf0.001"), username="no such author").count() == 0


def test_pair_similarity_is_symmetric_and_self_is_one(spark):
    ranking = qa.qa_author_match(spark, tables_dir("sf0.001")).orderBy("rank").collect()
    a, b = ranking[0].username, ranking[1].username
    ab = qa.author_pair_similarity(spark, tables_dir("sf0.001"), a, b).collect()
    ba = qa.author_pair_similarity(spark, tables_dir("sf0.001"), b, a).collect()
    aa = qa.author_pair_similarity(spark, tables_dir("sf0.001"), a, a).collect()
    assert len(ab) == len(ba) == len(aa) == 1
    assert abs(ab[0].score - ba[0].score) < 1e-12
    assert abs(aa[0].score - 1.0) < 1e-9
    assert qa.author_pair_similarity(spark, tables_dir("sf0.001"), a, "no such author").count() == 0


def test_multi_target_equals_one_target_at_a_time(spark):
    got = rows_of_spark(qa.multi_target_match(spark, tables_dir("sf0.001")))
    targets = sorted({r[0] for r in got})
    assert targets
    for t in targets:
        one = qa.qa_author_match(spark, tables_dir("sf0.001"), target_id=t).where("rank <= 5")
        want = sorted(((t, r.rank, r.username, round(r.score, 6)) for r in one.collect()), key=repr)
        assert [g for g in got if g[0] == t] == want


def test_words_that_everyone_uses_weigh_nothing_for_any_target(spark, tmp_path):
    # Made up: two authors and two targets; the only word of one author and target is everyone's.
    source = "allsites/demo.example.com.7zFOLDER/Users.xml"
    users = [(1, source, "ann", "saw"), (2, source, "bob", "saw plane"), (3, source, "cid", "saw")]
    spark.createDataFrame(users, "user_id long, source_file string, display_name string, about_me string") \
        .write.parquet(f"{tmp_path}/qa_users.parquet")
    none = "source_file string, owner_user_id long, user_id long, post_id long, comment_id long, tags string, body string, text string"
    for table in ("qa_posts", "qa_comments"):
        spark.createDataFrame([], none).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame([(1, 1, "saw"), (2, 1, "saw plane"), (3, 1, "plane"), (4, 1, "")],
                          "target_id long, line_no long, text string").write.parquet(f"{tmp_path}/target_lines.parquet")
    got = rows_of_spark(qa.multi_target_match(spark, str(tmp_path)))
    want = [(t, r.rank, r.username, round(r.score, 6)) for t in (1, 2, 3, 4)
            for r in qa.qa_author_match(spark, str(tmp_path), target_id=t).collect()]
    assert got == sorted(want, key=repr) and {r[0] for r in got} == {2, 3}


def test_outreach_links_lead_to_every_shortlisted_account(spark, tmp_path):
    base = tables_dir("sf0.001")
    rows = qa.qa_outreach_links(spark, base, threshold=0.02, out_dir=str(tmp_path)).collect()
    chosen = {r.username: r for r in qa.qa_shortlist_sites(spark, base, threshold=0.02).collect()}
    names = {(r.site, r.user_id): r.display_name for r in qa.qa_user_directory(spark, base).collect()}
    assert rows and {r.username for r in rows} == set(chosen)
    for r in rows:
        assert r.site == chosen[r.username].attributed and names[r.site, r.user_id] == r.username
        assert r.profile_url.startswith(f"https://{r.site}.") and r.profile_url.endswith(f"/users/{r.user_id}")
        assert r.message_url.endswith(f"/message/compose/?to={r.user_id}")
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/profile_urls").collect()) == sorted(r.profile_url for r in rows)


def test_site_stats_counts(spark):
    got = {r.site: r for r in qa.qa_site_stats(spark, tables_dir("sf0.001")).collect()}
    con = duck("sf0.001")
    docs = dict(con.execute(qa_sql._with("SELECT site, count(*) FROM user_docs GROUP BY site")).fetchall())
    for site, r in got.items():
        assert r.documents == docs.get(site, 0)
    tokens = qa.qa_tokens(spark, tables_dir("sf0.001"))
    assert sum(r.words for r in got.values()) >= tokens.selectExpr("sum(size(tokens))").first()[0]


def test_neighbors_equal_sql(spark):
    assert_same_rows(qa.author_neighbors(spark, tables_dir("sf0.001")), duck("sf0.001"), qa_sql.AUTHOR_NEIGHBORS_SQL)


def test_neighbors_are_symmetric(spark):
    rows = qa.author_neighbors(spark, tables_dir("sf0.001"), k=1000).collect()
    score = {(r.username, r.neighbor): r.score for r in rows}
    assert score and all(abs(s - score[(b, a)]) < 1e-12 for (a, b), s in score.items())


def test_approximate_neighbors_keep_exact_scores_and_recall(spark):
    exact = qa.author_neighbors(spark, tables_dir("sf0.001")).collect()
    approx = qa.author_neighbors_approx(spark, tables_dir("sf0.001")).collect()
    full = {(r.username, r.neighbor): r.score for r in qa.author_neighbors(spark, tables_dir("sf0.001"), k=1000).collect()}
    assert all(r.score > 0 and abs(full[(r.username, r.neighbor)] - r.score) < 1e-6 for r in approx)
    want = {(r.username, r.neighbor) for r in exact if r.score >= 0.3}
    got = {(r.username, r.neighbor) for r in approx}
    assert len(want & got) >= 0.9 * len(want)
    for name in {r.username for r in approx}:
        mine = sorted((r for r in approx if r.username == name), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        assert all((a.score, b.neighbor) >= (b.score, a.neighbor) for a, b in zip(mine, mine[1:]))


def test_corpus_profile_within_allowed_error(spark):
    import math
    con = duck("sf0.001")
    sql = qa_sql._with(f"""
        SELECT site, list_filter(regexp_extract_all(lower({qa_sql._clean('text')}), '[A-Za-z0-9_]+'),
               lambda x: NOT list_contains({qa_sql.stop_words_sql_list()}, x) AND length(x) >= 3
                         AND NOT regexp_full_match(x, '_+')) AS tokens
        FROM user_docs""")
    docs = {}
    for site, tokens in con.execute(sql).fetchall():
        docs.setdefault(site, []).append(tokens)
    for r in qa.qa_corpus_profile_approx(spark, tables_dir("sf0.001")).collect():
        toks = docs[r.site]
        assert r.documents == len(toks)
        exact = len({t for d in toks for t in d})
        assert abs(r.distinct_terms - exact) <= 0.05 * exact
        lengths = sorted(len(d) for d in toks)
        n = len(lengths)
        for q, value in ((0.5, r.p50_tokens), (0.9, r.p90_tokens)):
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_corpus_profile_reads_written_counts(spark):
    files = qa.qa_corpus_profile_approx(spark, tables_dir("sf0.001")).inputFiles()
    assert any("/user_term_counts/" in f for f in files) and not any("/owner_term_counts/" in f for f in files)
