"""Plain SQL statements of the outreach results, for checking the jobs on DuckDB."""

from kindred.functions.stopwords import stop_words_sql_list
from kindred.plans.qa_sql import _NOT_META, _SITE, _clean

# Discussions ranked against target 1, with the known users who took part.
THREAD_MATCH_SQL = f"""
WITH posts AS (SELECT {_SITE} AS site, * FROM qa_posts WHERE {_NOT_META}),
comments AS (SELECT {_SITE} AS site, * FROM qa_comments WHERE {_NOT_META}),
directory AS (SELECT DISTINCT {_SITE} AS site, user_id FROM qa_users WHERE {_NOT_META} AND user_id IS NOT NULL),
questions AS (SELECT site, post_id AS question_id, title FROM posts WHERE post_type_id = 1),
placed AS (
  SELECT site, post_id AS question_id, post_id, owner_user_id AS user_id, title, tags, body FROM posts WHERE post_type_id = 1
  UNION ALL
  SELECT p.site, p.parent_id, p.post_id, p.owner_user_id, NULL, NULL, p.body
  FROM posts p JOIN questions q ON q.site = p.site AND q.question_id = p.parent_id WHERE p.post_type_id = 2
),
pieces AS (
  SELECT site, question_id, user_id, unnest([title, translate(tags, '<>', '  '), body]) AS text FROM placed
  UNION ALL
  SELECT site, p.question_id, c.user_id, c.text FROM comments c JOIN placed p USING (site, post_id)
),
docs AS (
  SELECT false AS is_target, site, question_id, text FROM pieces
  UNION ALL
  SELECT true, '', 0, string_agg(text, ' ' ORDER BY line_no, text) FROM target_lines WHERE target_id = 1
),
tokens AS (
  SELECT is_target, site, question_id, unnest(regexp_extract_all(lower({_clean('text')}), '[A-Za-z0-9_]+')) AS term FROM docs
),
tf AS (
  SELECT is_target, site, question_id, term, count(*) AS tf FROM tokens
  WHERE NOT list_contains({stop_words_sql_list()}, term) AND length(term) >= 3 AND NOT regexp_full_match(term, '_+')
  GROUP BY ALL
),
n_docs AS (SELECT count(*) AS n FROM (SELECT DISTINCT is_target, site, question_id FROM tf)),
idf AS (SELECT term, ln((any_value(n) + 1.0) / (count(*) + 1.0)) AS idf FROM tf CROSS JOIN n_docs GROUP BY term),
weights AS (SELECT is_target, site, question_id, term, tf * idf AS weight FROM tf JOIN idf USING (term)),
target AS (SELECT term, weight AS tw FROM weights WHERE is_target),
scores AS (
  SELECT site, question_id, sum(weight * coalesce(tw, 0)) / sqrt(sum(weight * weight)) / (SELECT sqrt(sum(tw * tw)) FROM target) AS score
  FROM weights LEFT JOIN target USING (term) WHERE NOT is_target GROUP BY site, question_id HAVING sum(weight * weight) > 0
),
took_part AS (
  SELECT site, question_id, list(DISTINCT user_id ORDER BY user_id) AS participants
  FROM pieces JOIN directory USING (site, user_id) GROUP BY site, question_id
)
SELECT site, question_id, title, score,
       row_number() OVER (ORDER BY round(score, 9) DESC, site, question_id) AS rank, coalesce(participants, []) AS participants
FROM scores JOIN questions USING (site, question_id) LEFT JOIN took_part USING (site, question_id)
"""

# Linked accounts and forum authors merged into people, with the author who wrote last.
LINKED_PEOPLE_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT account_id, forum_author FROM account_links WHERE forum_author <> '[deleted]' AND account_id IS NOT NULL
),
reached(account_id, other) AS (
  SELECT account_id, account_id FROM links
  UNION
  SELECT r.account_id, b.account_id FROM reached r JOIN links a ON a.account_id = r.other JOIN links b ON b.forum_author = a.forum_author
),
people AS (SELECT account_id, min(other) AS person_id FROM reached GROUP BY account_id),
live AS (
  SELECT author, max(created_utc) AS last FROM (
    SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_on DESC) = 1)
  GROUP BY author
),
members AS (SELECT * FROM people JOIN links USING (account_id) LEFT JOIN live ON author = forum_author),
contacts AS (
  SELECT person_id, author AS contact FROM members WHERE author IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY last DESC, author) = 1
)
SELECT person_id, list(DISTINCT account_id ORDER BY account_id) AS account_ids,
       list(DISTINCT forum_author ORDER BY forum_author) AS forum_authors, any_value(contact) AS contact,
       'https://forum.example.com/message/compose/?to=' || any_value(contact) AS message_url
FROM members LEFT JOIN contacts USING (person_id) GROUP BY person_id
"""
