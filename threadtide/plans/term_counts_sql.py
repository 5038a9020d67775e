"""DuckDB SQL equivalents of the jobs in `term_counts`."""

from threadtide.plans.corpus_sql import POST_COUNTS

WEEKLY_TERM_COUNTS = f"WITH {POST_COUNTS} SELECT * FROM counts"

TOP_TERMS = f"""WITH {POST_COUNTS}
SELECT row_number() OVER (ORDER BY total DESC, term)::INT AS place, term, total
FROM totals QUALIFY place <= 100"""

WEEKLY_TOP_TERMS = f"""WITH {POST_COUNTS}
SELECT week, row_number() OVER (PARTITION BY week ORDER BY occurrences DESC, term)::INT AS place,
    term, occurrences
FROM counts QUALIFY place <= 10"""

POST_TERMS = f"""WITH {POST_COUNTS}
SELECT post_type, id, week,
    words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) AS terms
FROM tokenized"""

POST_TOP_TERMS = f"""WITH {POST_COUNTS}
SELECT post_type, id, row_number() OVER (PARTITION BY doc ORDER BY count(*) DESC, term)::INT AS place,
    term, count(*)::INT AS occurrences
FROM terms GROUP BY doc, post_type, id, term QUALIFY place <= 5"""

TOP_VARIANCE_TERMS = f"""WITH {POST_COUNTS},
moments AS (
    SELECT term, sum(occurrences) AS total,
        574 * sum(occurrences * occurrences) - total * total AS spread
    FROM counts WHERE week BETWEEN 1 AND 574 GROUP BY term)
SELECT row_number() OVER (ORDER BY spread DESC, term)::INT AS place, term, total::BIGINT AS total,
    total / 574 AS mean, spread / (574 * 574) AS variance
FROM moments QUALIFY place <= 20"""

VOCABULARY = f"WITH {POST_COUNTS} SELECT *, total >= 200 AS frequent FROM vocabulary"

ENCODED_POSTS = f"""WITH {POST_COUNTS},
known AS (SELECT doc, term_id, count(*)::INT AS uses FROM terms JOIN vocabulary USING (term) GROUP BY ALL),
vectors AS (
    SELECT doc, list(term_id ORDER BY term_id) AS ids, list(uses ORDER BY term_id) AS uses
    FROM known GROUP BY doc)
SELECT post_type, id, week, coalesce(ids, []) AS term_ids, coalesce(uses, []) AS counts
FROM tokenized LEFT JOIN vectors USING (doc)"""

WEEKLY_TERM_VECTORS = f"""WITH {POST_COUNTS},
frequent AS (SELECT * FROM vocabulary WHERE total >= 200),
vectors AS (
    SELECT week, list(term_id ORDER BY term_id) AS ids, list(occurrences ORDER BY term_id) AS uses
    FROM counts JOIN frequent USING (term) GROUP BY week)
SELECT week, (SELECT count(*) FROM frequent)::INT AS vector_size,
    coalesce(ids, []) AS term_ids, coalesce(uses, []) AS counts
FROM (SELECT DISTINCT week FROM posts) LEFT JOIN vectors USING (week)"""
