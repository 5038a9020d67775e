"""DuckDB SQL equivalents of the reports in `texts`."""

from threadtide.plans import corpus_sql as views
from threadtide.plans.corpus_sql import INSTANT, tokenized_cte

_IS_ALPHABETIC = r"regexp_full_match(word, '\p{L}+')"
_WHITESPACE_TOKENS = r"regexp_extract_all(lower(text), '[^\s\x0b]+')"

UNIFIED_POSTS = f"""WITH {views.POSTS}
SELECT post_type, id, {INSTANT} AS created, author, text, score, thread AS link_id, week FROM posts"""

SEPARATE_TEXTS = f"""WITH {views.TEXTS}
SELECT {INSTANT} AS created, author, text, score, thread AS link_id, comment_id, permalink, is_title,
    (day - DATE '2012-01-01')::INT AS day_index, week AS week_index, dayofyear(day)::INT AS day_of_year
FROM texts"""

READABLE_POSTS = """
SELECT * FROM (
    SELECT 'comments' AS post_type, id, author, created_utc, body AS text FROM forum_comments
    UNION ALL
    SELECT 'submissions', id, author, created_utc, selftext FROM forum_submissions)
WHERE NOT contains(text, '[deleted]') AND NOT contains(text, '[removed]')"""

TOP_POSTS_PER_WEEK = f"""WITH {views.POSTS},
best AS (
    SELECT * FROM posts WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY week, post_type, id ORDER BY score DESC, text NULLS LAST) = 1)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY score DESC, post_type, id)::INT AS place,
    post_type, id, score, text
FROM best QUALIFY place <= 20"""

STOP_WORD_UNION = f"""WITH {views.BODIES}, {tokenized_cte("bodies")},
uses AS (SELECT word, count(*) AS uses FROM (SELECT unnest(tokens) AS word FROM tokenized) GROUP BY word),
entries AS (SELECT lower(word) AS word, list_sort(list(DISTINCT list_name)) AS lists FROM stop_words GROUP BY 1)
SELECT word, lists, coalesce(uses, 0) AS removed FROM entries LEFT JOIN uses USING (word)"""

POST_TOKENS = f"""WITH {views.ALL_POSTS}, {tokenized_cte("all_posts")}
SELECT post_type, id, tokens, words AS filtered_tokens FROM tokenized"""

ALPHABETIC_TITLE_TOKENS = f"""
WITH titles AS (SELECT id, title AS text FROM forum_submissions WHERE title IS NOT NULL),
{tokenized_cte("titles", f"{views.LONG_WORD_FILTER} AND {_IS_ALPHABETIC}", split=_WHITESPACE_TOKENS)}
SELECT id, words FROM tokenized"""

# Omits `doc_id` because its values are arbitrary.
COMMENT_LEMMAS = f"""WITH {views.BODIES}, {tokenized_cte("bodies", _IS_ALPHABETIC)},
placed AS (SELECT doc, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM tokenized),
replaced AS (
    SELECT doc, list(coalesce(lemma, token) ORDER BY place) AS lemmas
    FROM placed LEFT JOIN (SELECT token, min(lemma) AS lemma FROM lemmas GROUP BY token) USING (token)
    GROUP BY doc)
SELECT id, coalesce(lemmas, []) AS words FROM tokenized LEFT JOIN replaced USING (doc)"""
