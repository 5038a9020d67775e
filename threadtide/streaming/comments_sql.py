"""DuckDB SQL for the expected results of the `comments` streaming jobs once all comments are processed."""

from threadtide.plans import corpus_sql as views

_COMMENTS = f"""{views.POSTS}, replies AS (SELECT * FROM posts WHERE post_type = 'comments'),
{views.tokenized_cte("replies")}, {views.terms()}, {views.COUNTS}, {views.WATCHED_TERMS}"""

WEEKLY_TERM_COUNTS = f"WITH {_COMMENTS} SELECT * FROM counts"

WATCHLIST_THREADS = f"""WITH {_COMMENTS},
titles AS (SELECT id AS thread, min(title) AS title FROM forum_submissions GROUP BY id)
SELECT term, thread, week, count(*) AS occurrences, count(DISTINCT doc) AS comment_rows, title
FROM terms JOIN watched USING (term) LEFT JOIN titles USING (thread) GROUP BY ALL"""

BURST_ALERTS = f"""WITH RECURSIVE {_COMMENTS}, {views.series(of="watched")}, {views.smoothed(10, 50)}
SELECT term, week, x, baseline FROM smoothed WHERE signal <> 0"""
