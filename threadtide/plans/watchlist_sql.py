"""DuckDB SQL equivalents of the reports in `watchlist`."""

from threadtide.plans import corpus_sql as views

THREAD_REPORT = f"""WITH {views.DECADE_POSTS}, {views.tokenized_cte("posts")}, {views.terms("tokens")},
{views.WATCHED_TERMS},
tallied AS (SELECT thread, week, term, count(*) AS uses FROM terms JOIN watched USING (term) GROUP BY ALL)
SELECT thread AS agg_link_id, uses AS num_occurrences_agg, author, title, week, term
FROM tallied JOIN forum_submissions ON id = thread
WHERE year({views.UTC_DATE}) BETWEEN 2013 AND 2022"""

KEYWORD_MENTIONS = f"""WITH {views.ALL_POSTS}, {views.tokenized_cte("all_posts")}, {views.terms()},
{views.WATCHED_TERMS}
SELECT term,
    (SELECT count(*) FROM all_posts WHERE contains(lower(text), watched.term)) AS substring_posts,
    (SELECT count(DISTINCT doc) FROM terms WHERE terms.term = watched.term) AS term_posts
FROM watched"""

PEAK_WEEK_POSTS = f"""WITH {views.POST_COUNTS}, {views.WATCHED_TERMS},
busiest AS (
    SELECT term, week, occurrences AS peak_count FROM counts JOIN watched USING (term)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY occurrences DESC, week) = 1)
SELECT term, week AS peak_week, peak_count, post_type, id, count(*) AS occurrences
FROM terms JOIN busiest USING (term, week) GROUP BY term, week, peak_count, post_type, id, doc"""

TERM_THREADS = f"""WITH {views.TEXTS}, {views.tokenized_cte("texts")}, {views.terms()}, {views.WATCHED_TERMS}
SELECT term, thread, count(DISTINCT doc) AS texts, count(*) AS occurrences, bool_or(is_title) AS in_title,
    row_number() OVER (PARTITION BY term ORDER BY count(DISTINCT doc) DESC, thread)::INT AS place
FROM terms JOIN watched USING (term) GROUP BY term, thread"""

TERM_CORRELATION = f"""WITH {views.POST_SERIES}, {views.WATCHED_TERMS}
SELECT a.term, b.term AS other_term,
    CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM series AS a JOIN watched USING (term) JOIN series AS b ON b.week = a.week AND b.term <> a.term
GROUP BY a.term, b.term"""
