"""Plain SQL statements of the Q&A results, for checking the jobs.

They run on DuckDB over views named like the tables (qa_users, qa_posts, qa_comments,
target_lines) and state each result directly from its definition: whole documents are
assembled and tokenised, with no per-fragment shortcuts. Parameters take the jobs'
defaults (target 1).
"""

from kindred.functions.stopwords import stop_words_sql_list

_HOST = r"regexp_extract(source_file, '(?:^|/)([^/]*)\.7zFOLDER/', 1)"
_SITE = f"split_part({_HOST}, '.', 1)"
_NOT_META = f"NOT list_contains(string_split({_HOST}, '.'), 'meta')"
_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[/!?]?[a-z][^>]*>"


def _clean(expr: str) -> str:
    out = f"regexp_replace({expr}, '{_MARKUP}', ' ', 'g')"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"),
                         ("&nbsp;", " "), ("&amp;", "&")):
        out = f"replace({out}, '{entity}', '{char}')"
    return out


# Common table expressions: directory, fragments, user and author documents, the target,
# tokens, counts, vocabulary and weights of the Q&A corpus with target 1.
QA_CORPUS_CTES = f"""
directory AS (
  SELECT {_SITE} AS site, user_id, coalesce(display_name, '') AS display_name
  FROM qa_users WHERE {_NOT_META} AND user_id IS NOT NULL
),
fragments AS (
  SELECT {_SITE} AS site, user_id, 0 AS kind, user_id AS seq, coalesce(about_me, '') AS text
  FROM qa_users WHERE {_NOT_META} AND user_id IS NOT NULL
  UNION ALL
  SELECT {_SITE}, owner_user_id, 1, post_id,
         coalesce(CASE WHEN tags IS NULL THEN body ELSE translate(tags, '<>', '  ') || ' ' || body END, '')
  FROM qa_posts WHERE {_NOT_META}
  UNION ALL
  SELECT {_SITE}, user_id, 2, comment_id, coalesce(text, '')
  FROM qa_comments WHERE {_NOT_META}
),
user_docs AS (
  SELECT site, user_id, display_name, text FROM (
    SELECT f.site, f.user_id, d.display_name,
           coalesce(string_agg(f.text, ' ' ORDER BY f.kind, f.seq, f.text) FILTER (WHERE f.text <> ''), '') AS text
    FROM fragments f JOIN directory d USING (site, user_id)
    GROUP BY f.site, f.user_id, d.display_name)
  WHERE text <> ''
),
author_docs AS (
  SELECT display_name AS username, string_agg(text, ' ' ORDER BY site, user_id, text) AS text,
         count(*) AS n_users
  FROM user_docs GROUP BY display_name
),
target_doc AS (
  SELECT string_agg(text, ' ' ORDER BY line_no, text) AS text FROM target_lines WHERE target_id = 1
),
docs AS (
  SELECT false AS is_target, username, text FROM author_docs
  UNION ALL SELECT true, '', text FROM target_doc WHERE text IS NOT NULL
),
raw_tokens AS (
  SELECT is_target, username, unnest(regexp_extract_all(lower({_clean('text')}), '[A-Za-z0-9_]+')) AS term
  FROM docs
),
kept_tokens AS (
  SELECT * FROM raw_tokens
  WHERE NOT list_contains({stop_words_sql_list()}, term) AND length(term) >= 3
    AND NOT regexp_full_match(term, '_+')
),
tf AS (SELECT is_target, username, term, count(*) AS tf FROM kept_tokens GROUP BY ALL),
n_docs AS (SELECT count(*) AS n FROM (SELECT DISTINCT is_target, username FROM tf)),
vocab AS (
  SELECT * FROM (
    SELECT term, sum(tf) AS term_count, count(*) AS doc_freq,
           row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS term_id
    FROM tf GROUP BY term)
  WHERE term_id < 262144
),
weights AS (
  SELECT tf.is_target, tf.username, tf.term, tf.tf,
         tf.tf * ln((n_docs.n + 1.0) / (vocab.doc_freq + 1.0)) AS weight
  FROM tf JOIN vocab USING (term) CROSS JOIN n_docs
),
target_w AS (SELECT term, weight AS tw FROM weights WHERE is_target),
target_norm AS (SELECT sqrt(sum(tw * tw)) AS tn FROM target_w),
author_scores AS (
  SELECT w.username,
         CASE WHEN sqrt(sum(w.weight * w.weight)) > 0 AND max(target_norm.tn) > 0
              THEN sum(w.weight * coalesce(t.tw, 0)) / (sqrt(sum(w.weight * w.weight)) * max(target_norm.tn))
         END AS score
  FROM weights w LEFT JOIN target_w t USING (term) CROSS JOIN target_norm
  WHERE NOT w.is_target GROUP BY w.username
),
ranking AS (
  SELECT username, score, row_number() OVER (ORDER BY score DESC, username) AS rank
  FROM author_scores WHERE score IS NOT NULL
)
"""


def _with(select: str) -> str:
    return "WITH " + QA_CORPUS_CTES.strip() + "\n" + select.strip() + "\n"


# Directory of users per non-meta site.
USER_DIRECTORY_SQL = _with("SELECT site, user_id, display_name FROM directory")
# All text fragments with site, author id, kind and sequence.
FRAGMENTS_SQL = _with("SELECT site, user_id, kind, seq, text FROM fragments")
# Posts and comments without owner or with an unknown owner, per site and kind.
UNRESOLVED_FRAGMENTS_SQL = _with("""
SELECT site, kind, count(*) AS fragments,
       count(*) FILTER (WHERE user_id IS NULL) AS null_owner,
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM directory d WHERE d.site = f.site AND d.user_id = f.user_id)) AS unknown_owner
FROM fragments f WHERE kind IN (1, 2) GROUP BY site, kind
""")
# One document per user per site.
USER_DOCUMENTS_SQL = _with("SELECT site, user_id, display_name, text FROM user_docs")
# One document per display name.
AUTHOR_DOCUMENTS_SQL = _with("SELECT username, text, n_users FROM author_docs")
# One document per target.
TARGET_DOCUMENTS_SQL = """
SELECT target_id, string_agg(text, ' ' ORDER BY line_no, text) AS text, count(*) AS n_lines
FROM target_lines GROUP BY target_id
"""
# Cleaned tokens of every author document that keeps one.
TOKENS_SQL = _with(f"""
SELECT username, tokens FROM (
  SELECT username,
         list_filter(regexp_extract_all(lower({_clean('text')}), '[A-Za-z0-9_]+'),
                     lambda x: NOT list_contains({stop_words_sql_list()}, x) AND length(x) >= 3
                          AND NOT regexp_full_match(x, '_+')) AS tokens
  FROM author_docs)
WHERE len(tokens) > 0
""")
# Plain text of every post body of non-meta sites.
MARKUP_STRIP_SQL = f"SELECT {_SITE} AS site, post_id, {_clean('body')} AS text FROM qa_posts WHERE {_NOT_META}"
# Site attributed to each author name: smallest site label holding the name.
SITE_ATTRIBUTION_SQL = _with("""
SELECT a.username, coalesce(min(d.site), (SELECT max(site) FROM directory)) AS site
FROM author_docs a LEFT JOIN directory d ON d.display_name = a.username GROUP BY a.username
""")
# Names used on two or more sites.
CROSS_SITE_AUTHORS_SQL = f"""
SELECT display_name, list_sort(list(DISTINCT site)) AS sites, count(DISTINCT site) AS n_sites,
       count(*) AS n_users, count(DISTINCT account_id) AS n_accounts
FROM (SELECT {_SITE} AS site, * FROM qa_users WHERE {_NOT_META})
WHERE user_id IS NOT NULL AND display_name IS NOT NULL AND display_name <> ''
GROUP BY display_name HAVING count(DISTINCT site) >= 2
"""
# Vocabulary with target 1.
VOCABULARY_SQL = _with("SELECT CAST(term_id AS INTEGER) AS term_id, term, term_count, doc_freq FROM vocab")
# Raw counts of vocabulary terms per document.
TERM_FREQUENCIES_SQL = _with("SELECT is_target, username, term, tf FROM tf WHERE term IN (SELECT term FROM vocab)")
# Inverse document frequency per vocabulary term.
IDF_SQL = _with("SELECT term, doc_freq, ln((n + 1.0) / (doc_freq + 1.0)) AS idf FROM vocab CROSS JOIN n_docs")
# TF-IDF weights.
TFIDF_SQL = _with("SELECT is_target, username, term, weight FROM weights")
# Cosine of every author to the target.
TARGET_SCORES_SQL = _with("SELECT username, score FROM author_scores")
# Ranking of authors by cosine to target 1.
AUTHOR_RANKING_SQL = _with("SELECT username, score, rank FROM ranking")
# The five best authors.
TOP_AUTHORS_SQL = _with("SELECT username, score, rank FROM ranking WHERE rank <= 5")
# Terms contributing most to each of the five best authors' scores.
MATCH_EXPLANATIONS_SQL = _with("""
SELECT username, CAST(term_rank AS INTEGER) AS term_rank, term, contribution FROM (
  SELECT w.username, w.term,
         w.weight * t.tw / (n.norm * (SELECT tn FROM target_norm)) AS contribution,
         row_number() OVER (PARTITION BY w.username
                            ORDER BY w.weight * t.tw / (n.norm * (SELECT tn FROM target_norm)) DESC, w.term) AS term_rank
  FROM weights w JOIN target_w t USING (term)
  JOIN (SELECT username, sqrt(sum(weight * weight)) AS norm FROM weights WHERE NOT is_target GROUP BY username) n
    USING (username)
  WHERE NOT w.is_target AND w.username IN (SELECT username FROM ranking WHERE rank <= 5)
    AND w.weight * t.tw > 0)
WHERE term_rank <= 10
""")
# Ranking above 0.02 with the sites each name appears on and its attributed site.
SHORTLIST_SITES_SQL = _with("""
SELECT r.username, r.score, r.rank,
       (SELECT list_sort(list(DISTINCT d.site)) FROM directory d WHERE d.display_name = r.username) AS sites,
       coalesce((SELECT min(d.site) FROM directory d WHERE d.display_name = r.username),
                (SELECT max(site) FROM directory)) AS attributed
FROM ranking r WHERE r.score > 0.02
""")
# Ranking with each author's attributed site.
SITE_SCORES_EXPORT_SQL = _with("""
SELECT r.username, r.score,
       coalesce((SELECT min(d.site) FROM directory d WHERE d.display_name = r.username),
                (SELECT max(site) FROM directory)) AS site,
       r.rank
FROM ranking r
""")
# Every author's five most similar other authors by cosine above 0.
AUTHOR_NEIGHBORS_SQL = _with("""
SELECT username, rank, neighbor, score FROM (
  SELECT username, neighbor, score,
         row_number() OVER (PARTITION BY username ORDER BY score DESC, neighbor) AS rank
  FROM (
    SELECT a.username, b.username AS neighbor,
           sum(a.weight * b.weight) / (max(na.norm) * max(nb.norm)) AS score
    FROM weights a JOIN weights b ON a.term = b.term AND a.username <> b.username
    JOIN (SELECT username, sqrt(sum(weight * weight)) AS norm FROM weights WHERE NOT is_target
          GROUP BY username) na ON na.username = a.username
    JOIN (SELECT username, sqrt(sum(weight * weight)) AS norm FROM weights WHERE NOT is_target
          GROUP BY username) nb ON nb.username = b.username
    WHERE NOT a.is_target AND NOT b.is_target AND na.norm > 0 AND nb.norm > 0
    GROUP BY a.username, b.username)
  WHERE score > 0)
WHERE rank <= 5
""")
# Every pair of authors with a cosine above 0.8.
SIMILAR_PAIRS_SQL = _with("""
SELECT a.username AS name_a, b.username AS name_b, sum(a.weight * b.weight) / (max(na.norm) * max(nb.norm)) AS score
FROM weights a JOIN weights b ON a.term = b.term AND a.username < b.username
JOIN (SELECT username, sqrt(sum(weight * weight)) AS norm FROM weights WHERE NOT is_target GROUP BY username) na ON na.username = a.username
JOIN (SELECT username, sqrt(sum(weight * weight)) AS norm FROM weights WHERE NOT is_target GROUP BY username) nb ON nb.username = b.username
WHERE NOT a.is_target AND NOT b.is_target AND na.norm > 0 AND nb.norm > 0
GROUP BY a.username, b.username HAVING score > 0.8
""")

# Per site: users, questions, answers, comments, user documents and their tokens.
SITE_STATS_SQL = _with(f"""
SELECT s.site, coalesce(u.users, 0) AS users, coalesce(p.questions, 0) AS questions,
       coalesce(p.answers, 0) AS answers, coalesce(c.comments, 0) AS comments,
       coalesce(d.documents, 0) AS documents, coalesce(d.words, 0) AS words
FROM (SELECT site FROM directory UNION SELECT {_SITE} FROM qa_posts WHERE {_NOT_META}
      UNION SELECT {_SITE} FROM qa_comments WHERE {_NOT_META}) s
LEFT JOIN (SELECT site, count(*) AS users FROM directory GROUP BY site) u USING (site)
LEFT JOIN (SELECT {_SITE} AS site, count(*) FILTER (WHERE post_type_id = 1) AS questions,
                  count(*) FILTER (WHERE post_type_id = 2) AS answers
           FROM qa_posts WHERE {_NOT_META} GROUP BY ALL) p USING (site)
LEFT JOIN (SELECT {_SITE} AS site, count(*) AS comments FROM qa_comments WHERE {_NOT_META} GROUP BY ALL) c
  USING (site)
LEFT JOIN (SELECT site, count(*) AS documents,
                  sum(len(list_filter(regexp_extract_all(lower({_clean('text')}), '[A-Za-z0-9_]+'),
                      lambda x: NOT list_contains({stop_words_sql_list()}, x) AND length(x) >= 3
                                AND NOT regexp_full_match(x, '_+')))) AS words
           FROM user_docs GROUP BY site) d USING (site)
""")
# Score of the author named 'Community'.
SCORE_ONE_USER_SQL = _with("SELECT username, score FROM author_scores WHERE username = 'Community'")
# Cosine of the author named 'Community' with itself.
PAIR_SIMILARITY_SQL = _with("""
SELECT 'Community' AS name_a, 'Community' AS name_b,
       CASE WHEN sum(weight * weight) > 0 THEN sum(weight * weight) / sum(weight * weight) END AS score
FROM weights WHERE NOT is_target AND username = 'Community'
HAVING count(*) > 0
""")
# Per attributed site: ranked authors, authors above 0.02, best and mean score, best author.
SITE_MATCH_SUMMARY_SQL = _with("""
SELECT site, count(*) AS authors, count(*) FILTER (WHERE score > 0.02) AS above_threshold,
       max(score) AS best_score, avg(score) AS mean_score, arg_min(username, (-score, username)) AS best_author
FROM (SELECT r.username, r.score,
             coalesce((SELECT min(d.site) FROM directory d WHERE d.display_name = r.username),
                      (SELECT max(site) FROM directory)) AS site
      FROM ranking r)
GROUP BY site
""")
