"""Plain SQL statements of the forum results, for checking the jobs.

They run on DuckDB over views named like the tables (forum_comments, target_lines) and
assemble and tokenise whole documents. Parameters take the jobs' defaults (target 1,
minimum document frequency 5, best 15).
"""

from kindred.functions.stopwords import stop_words_sql_list

_TOKENS = (f"list_filter(regexp_extract_all(lower(coalesce(text, '')), '[A-Za-z0-9_]+'), "
           f"lambda x: NOT list_contains({stop_words_sql_list()}, x))")

# Current comments, live comments, author documents, tokens, vocabulary and weights.
FORUM_CTES = f"""
current AS (
  SELECT * FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC) = 1
),
live AS (SELECT * FROM current WHERE author <> '[deleted]'),
author_docs AS (
  SELECT author, text, n_comments FROM (
    SELECT author,
           coalesce(string_agg(body, '. ' ORDER BY created_utc, comment_id, body)
                    FILTER (WHERE body IS NOT NULL), '') AS text,
           count(*) AS n_comments
    FROM live GROUP BY author)
  WHERE text <> ''
),
target_doc AS (
  SELECT string_agg(text, ' ' ORDER BY line_no, text) AS text FROM target_lines WHERE target_id = 1
),
docs AS (
  SELECT false AS is_target, author, text FROM author_docs
  UNION ALL SELECT true, '', text FROM target_doc WHERE text IS NOT NULL
),
tokens AS (SELECT is_target, author, {_TOKENS} AS tokens FROM docs),
tf AS (
  SELECT is_target, author, term, count(*) AS tf
  FROM (SELECT is_target, author, unnest(tokens) AS term FROM tokens) GROUP BY ALL
),
n_docs AS (SELECT count(*) AS n FROM docs),
vocab AS (
  SELECT * FROM (
    SELECT term, sum(tf) AS term_count, count(*) AS doc_freq,
           row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS term_id
    FROM tf GROUP BY term HAVING count(*) >= 5)
  WHERE term_id < 262144
),
weights AS (
  SELECT tf.is_target, tf.author, tf.term, tf.tf * ln((n_docs.n + 1.0) / (vocab.doc_freq + 1.0)) AS weight
  FROM tf JOIN vocab USING (term) CROSS JOIN n_docs
),
target_w AS (SELECT term, weight AS tw FROM weights WHERE is_target),
target_norm AS (SELECT sqrt(sum(tw * tw)) AS tn FROM target_w),
author_scores AS (
  SELECT w.author,
         CASE WHEN sqrt(sum(w.weight * w.weight)) > 0 AND max(target_norm.tn) > 0
              THEN sum(w.weight * coalesce(t.tw, 0)) / (sqrt(sum(w.weight * w.weight)) * max(target_norm.tn))
         END AS score
  FROM weights w LEFT JOIN target_w t USING (term) CROSS JOIN target_norm
  WHERE NOT w.is_target GROUP BY w.author
),
best AS (
  SELECT author, score, row_number() OVER (ORDER BY score DESC, author) AS rank
  FROM author_scores WHERE score IS NOT NULL QUALIFY rank <= 15
),
activity AS (
  SELECT author, sum(n) AS comments, count(*) AS communities, min(f) AS first_created,
         max(l) AS last_created, arg_min(community, (-n, community)) AS top_community,
         max(n) / sum(n) AS top_share
  FROM (SELECT author, community, count(*) AS n, min(created_utc) AS f, max(created_utc) AS l
        FROM live GROUP BY author, community)
  GROUP BY author
)
"""


def _with(select: str, more_ctes: str = "") -> str:
    ctes = FORUM_CTES.strip() + ("," + more_ctes.rstrip() if more_ctes else "")
    return "WITH " + ctes + "\n" + select.strip() + "\n"


# One current row per comment.
COMMENT_CURRENT_SQL = _with("""
SELECT comment_id, author, body, score_hidden, community, created_utc, retrieved_on, score, parent_id, link_id
FROM current
""")
# One document per live author.
AUTHOR_DOCUMENTS_SQL = _with("SELECT author, text, n_comments FROM author_docs")
# Tokens of every author document.
TOKENS_SQL = _with("SELECT author, tokens FROM tokens WHERE NOT is_target")
# Vocabulary cut at five documents.
VOCABULARY_SQL = _with("SELECT CAST(term_id AS INTEGER) AS term_id, term, term_count, doc_freq FROM vocab")
# Weights over the cut vocabulary.
TFIDF_SQL = _with("SELECT is_target, author, term, weight FROM weights")
# The 15 authors closest to the target in term space.
TFIDF_MATCH_SQL = _with("SELECT author, score, rank FROM best")
# Per community statistics over current comments.
COMMUNITY_STATS_SQL = _with("""
SELECT community, count(*) AS comments, count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS authors,
       count(*) FILTER (WHERE author = '[deleted]' OR body IN ('[deleted]', '[removed]')) AS removed,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM current GROUP BY community
""")
# Activity per live author.
AUTHOR_ACTIVITY_SQL = _with("""
SELECT author, comments, communities, first_created, last_created, top_community, top_share FROM activity
""")
# The shortlist with activity.
SHORTLIST_PROFILE_SQL = _with("""
SELECT b.rank, b.author, b.score, a.comments, a.communities, a.top_community, a.last_created,
       'https://forum.example.com/user/' || b.author AS profile_url
FROM best b LEFT JOIN activity a USING (author)
""")
# Communities ranked by cosine of their combined comments to the target.
COMMUNITY_MATCH_SQL = _with(
    "SELECT community, score, row_number() OVER (ORDER BY score DESC, community) AS rank "
    "FROM cs WHERE score IS NOT NULL", f"""
cdocs AS (
  SELECT false AS is_target, community AS name,
         coalesce(string_agg(body, '. ' ORDER BY created_utc, comment_id, body) FILTER (WHERE body IS NOT NULL), '') AS text
  FROM live GROUP BY community
  UNION ALL SELECT true, '', text FROM target_doc WHERE text IS NOT NULL
),
ctf AS (
  SELECT is_target, name, term, count(*) AS tf
  FROM (SELECT is_target, name, unnest({_TOKENS}) AS term FROM cdocs) GROUP BY ALL
),
cn AS (SELECT (SELECT count(DISTINCT community) FROM live) + 1 AS n),
cw AS (
  SELECT is_target, name, term, tf * ln((cn.n + 1.0) / (d.df + 1.0)) AS weight
  FROM ctf JOIN (SELECT term, count(*) AS df FROM ctf GROUP BY term) d USING (term) CROSS JOIN cn
),
ct AS (SELECT term, weight AS tw FROM cw WHERE is_target),
ctn AS (SELECT sqrt(sum(tw * tw)) AS tn FROM ct),
cs AS (
  SELECT w.name AS community,
         CASE WHEN sqrt(sum(w.weight * w.weight)) > 0 AND max(ctn.tn) > 0
              THEN sum(w.weight * coalesce(ct.tw, 0)) / (sqrt(sum(w.weight * w.weight)) * max(ctn.tn)) END AS score
  FROM cw w LEFT JOIN ct USING (term) CROSS JOIN ctn WHERE NOT w.is_target GROUP BY w.name
)
""")
# Distinct live authors per community and month.
DISTINCT_AUTHORS_SQL = _with("""
SELECT community, CAST(date_trunc('month', created_utc AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT author) AS authors
FROM live GROUP BY ALL
""")
# The 100 most frequent terms of author documents.
HEAVY_TERMS_SQL = _with("""
SELECT term, sum(tf) AS estimate FROM tf WHERE NOT is_target GROUP BY term
ORDER BY estimate DESC, term LIMIT 100
""")
# Distinct current comments per community and UTC day of writing.
COMMUNITY_DAILY_SQL = _with("""
SELECT community, CAST(created_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS comments FROM current GROUP BY ALL
""")
# Per community, the five best-scoring authors whose top community it is.
COMMUNITY_SHORTLIST_SQL = _with("""
SELECT community, rank, author, score FROM (
  SELECT a.top_community AS community, s.author, s.score,
         row_number() OVER (PARTITION BY a.top_community ORDER BY s.score DESC, s.author) AS rank
  FROM author_scores s JOIN activity a USING (author) WHERE s.score IS NOT NULL)
WHERE rank <= 5
""")
