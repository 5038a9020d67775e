"""DuckDB SQL equivalents of the reports in `archive`."""

from threadtide.plans.corpus_sql import ALL_POSTS, ALL_TEXTS, INSTANT, POSTS, UTC_DATE

COLUMN_FILL = " UNION ALL ".join(
    f"""
SELECT '{post_type}' AS post_type, column_name,
    (SELECT count(*) FROM forum_{post_type}) AS row_count, non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM forum_{post_type})
    ON COLUMNS(*) INTO NAME column_name VALUE non_null)"""
    for post_type in ("comments", "submissions")
)

TOP_AUTHORS = f"""WITH {ALL_POSTS}
SELECT post_type, row_number() OVER (PARTITION BY post_type ORDER BY count(*) DESC, author)::INT AS place,
    author, count(*) AS posts
FROM all_posts WHERE author IS NOT NULL GROUP BY post_type, author QUALIFY place <= 25"""

FLAIR_FREQUENCY = """
SELECT link_flair_css_class, link_flair_text, count(*) AS submission_rows,
    count(DISTINCT id) AS threads, sum(score)::BIGINT AS total_score
FROM forum_submissions GROUP BY ALL"""

POSTING_ACTIVITY = f"""
WITH dated AS (
    SELECT 'comments' AS post_type, {UTC_DATE} AS day, created_utc, author IS NOT NULL AS counted
    FROM forum_comments
    UNION ALL
    SELECT 'submissions', {UTC_DATE}, created_utc, title IS NOT NULL FROM forum_submissions),
days AS (
    SELECT post_type, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated GROUP BY post_type),
periods AS (
    SELECT *, unnest(['day', 'month']) AS grain, unnest([day, date_trunc('month', day)::DATE]) AS period_start
    FROM days)
SELECT post_type, grain, period_start, count(DISTINCT created_utc) FILTER (counted) AS posts
FROM periods LEFT JOIN dated USING (post_type, day) GROUP BY ALL"""

SUBSCRIBER_GROWTH = f"""
WITH dated AS (
    SELECT date_trunc('month', {UTC_DATE})::DATE AS month_start,
        CASE WHEN regexp_full_match(forum_subscribers, '[0-9]+') THEN forum_subscribers::BIGINT
            ELSE 0 END AS members
    FROM forum_submissions),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated)
SELECT month_start, max(members) AS subscribers FROM months LEFT JOIN dated USING (month_start) GROUP BY ALL"""

WEEKLY_POST_VOLUME = f"""WITH {POSTS}
SELECT week, DATE '2013-01-01' + 7 * (week - 1) AS converted_week, min({INSTANT}) AS first_created,
    count(*) FILTER (post_type = 'comments') AS comment_rows,
    count(*) FILTER (post_type = 'submissions') AS submission_rows, count(DISTINCT author) AS authors
FROM posts GROUP BY week"""

DAILY_TEXT_VOLUME = f"""WITH {ALL_TEXTS}
SELECT day, min({INSTANT}) AS first_created, count(*) AS texts, count(*) FILTER (is_title) AS titles
FROM all_texts GROUP BY day"""

_THREADED_CTE = "threaded AS (SELECT *, string_split(link_id, '_')[-1] AS thread FROM forum_comments)"

COMMENTS_WITH_TITLES = f"""WITH {_THREADED_CTE},
titles AS (SELECT DISTINCT id AS opener, title, permalink FROM forum_submissions)
SELECT id, thread, created_utc, author, body, title, permalink, opener IS NOT NULL AS matched
FROM threaded LEFT JOIN titles ON opener = thread"""

BUSIEST_THREADS = """
WITH sizes AS (SELECT substr(link_id, 4) AS thread, count(*) AS comment_rows FROM forum_comments GROUP BY ALL)
SELECT row_number() OVER (ORDER BY comment_rows DESC, thread)::INT AS place, thread,
    (SELECT min(title) FROM forum_submissions WHERE id = thread) AS title, comment_rows
FROM sizes QUALIFY place <= 25"""

ORPHAN_THREADS = f"""WITH {_THREADED_CTE}
SELECT thread, count(*) AS comment_rows, count(DISTINCT id) AS distinct_comments,
    min(created_utc) AS first_created, max(created_utc) AS last_created
FROM threaded WHERE thread NOT IN (SELECT id FROM forum_submissions) GROUP BY thread"""

MEGATHREADS = """
WITH opened AS (
    SELECT id, min(title) AS title, min(created_utc) AS created_utc
    FROM forum_submissions WHERE contains(title, 'MEGATHREAD') GROUP BY id)
SELECT opened.*, count(DISTINCT reply.id) AS distinct_comments, count(DISTINCT reply.author) AS commenters
FROM opened LEFT JOIN forum_comments AS reply ON substr(reply.link_id, 4) = opened.id GROUP BY ALL"""

HEADS_AND_TAILS = """
WITH timed AS (SELECT substr(link_id, 4) AS thread, id, min(created_utc) AS created FROM forum_comments GROUP BY ALL),
listed AS (SELECT thread, list(id ORDER BY created, id) AS ids FROM timed GROUP BY thread)
SELECT thread, len(ids) AS distinct_comments, ids[:5] AS first_ids, ids[-5:] AS last_ids FROM listed"""
