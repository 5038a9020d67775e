"""DuckDB SQL equivalents of the jobs in `trends`."""

from threadtide.plans import corpus_sql as views

_BURSTS = f"""{views.SCORES}, bursts AS MATERIALIZED (
    SELECT term_id, term, peak_weeks, peak_weeks[1] AS peak_time,
        ratio_season, ratio_trend, ratio_resid
    FROM scores JOIN vocabulary USING (term) WHERE len(peak_weeks) > 0)"""

_WITH_BURSTS = f"""WITH {views.POST_SERIES}, {_BURSTS},
week_dates AS (SELECT week, min(day) AS first_day FROM posts GROUP BY week)"""

_EMPTY_TOKENS_FALLBACK = "['none']"

BURSTING_TERMS = f"""{_WITH_BURSTS}
SELECT term_id, term AS term_name, peak_weeks, ratio_season, ratio_trend, ratio_resid FROM bursts"""

TRENDING_THREADS = f"""{_WITH_BURSTS},
tallied AS (
    SELECT thread, week, term_id, term, peak_time, count(*) AS uses, count(DISTINCT doc) AS docs
    FROM terms JOIN bursts USING (term) GROUP BY ALL)
SELECT thread AS agg_link_id, uses AS num_occurrences_agg, author, title, week AS agg_week, term_id,
    term, docs AS term_count, peak_time, DATE '2013-01-01' + 7 * (week - 1) AS converted_week
FROM tallied JOIN forum_submissions ON id = thread
WHERE year({views.UTC_DATE}) >= 2013"""

RUN_DIAGNOSTICS = f"""{_WITH_BURSTS}
SELECT *, burst_terms / nullif(kept_terms, 0) AS burst_rate FROM (SELECT
    (SELECT count(*) FROM forum_comments) AS num_comments,
    (SELECT count(*) FROM forum_submissions) AS num_submissions,
    (SELECT count(*) FROM posts WHERE post_type = 'comments') AS subset_comments,
    (SELECT count(*) FROM posts WHERE post_type = 'submissions') AS subset_submissions,
    (SELECT count(*) FROM posts) AS total_posts,
    (SELECT count(*) FROM vocabulary) AS vocabulary_size,
    (SELECT count(*) FROM vocabulary WHERE total >= 200) AS kept_terms,
    (SELECT count(*) FROM bursts) AS burst_terms)"""

RAW_PAIR_TRENDS = f"""WITH {views.DECADE_POSTS}, {views.tokenized_cte("posts", empty=_EMPTY_TOKENS_FALLBACK)},
{views.terms("tokens")}, {views.COUNTS}, {views.series(1, 522)}, {_BURSTS}
SELECT term_id, term AS term_name, peak_weeks, ratio_season, ratio_trend, ratio_resid,
    list(x ORDER BY week) AS weekly_counts
FROM bursts JOIN series USING (term) GROUP BY ALL"""

THREE_WAY_TRENDS = f"""WITH {views.TEXTS}, {views.tokenized_cte("texts", empty=_EMPTY_TOKENS_FALLBACK)},
{views.terms()}, {views.COUNTS}, {views.series(0, 573)}, {views.SCORES}
SELECT term, total, peak_weeks, ratio_season, ratio_trend, ratio_resid
FROM scores JOIN totals USING (term)"""

BURST_SERIES = f"""{_WITH_BURSTS}
SELECT term_id, term, week, DATE '2013-01-01' + 7 * (week - 1) AS converted_week, x,
    list_contains(peak_weeks, week) AS is_peak
FROM bursts JOIN series USING (term)"""

BURST_DATES = f"""{_WITH_BURSTS}
SELECT term_id, term, week, list_position(peak_weeks, week) AS peak_number, x, first_day AS peak_date
FROM bursts JOIN series USING (term) LEFT JOIN week_dates USING (week)
WHERE list_contains(peak_weeks, week)"""

BURST_BATCHES = f"""{_WITH_BURSTS},
placed AS (SELECT *, row_number() OVER (ORDER BY peak_time, term) - 1 AS place FROM bursts),
batches AS (
    SELECT (place // 5)::INT AS batch, list(term ORDER BY place) AS terms,
        first(peak_time ORDER BY place) AS opens, last(peak_weeks[-1] ORDER BY place) AS closes
    FROM placed GROUP BY ALL)
SELECT batch, terms,
    (SELECT first_day FROM week_dates WHERE week = opens) AS date_from,
    (SELECT first_day FROM week_dates WHERE week = closes) AS date_to
FROM batches"""

POST_BURST_HITS = f"""{_WITH_BURSTS},
hits AS (
    SELECT doc, post_type, id, thread, week, term_id, term, peak_time, count(*)::INT AS occurrences
    FROM terms JOIN bursts USING (term) GROUP BY ALL)
SELECT post_type, id, thread, week,
    list(struct_pack(term_id, occurrences, term, peak_time) ORDER BY term_id) AS hits
FROM hits GROUP BY doc, post_type, id, thread, week"""

BURST_STORY_LINES = f"""{_WITH_BURSTS},
links AS (
    SELECT id AS thread, min(title) AS title, min(permalink) AS permalink
    FROM forum_submissions GROUP BY id)
SELECT week, term, thread, count(*) AS occurrences,
    coalesce(title, '') AS title, coalesce(permalink, '') AS permalink
FROM terms JOIN bursts USING (term) LEFT JOIN links USING (thread)
WHERE list_contains(peak_weeks, week) GROUP BY ALL"""

BURST_STORIES = f"""
SELECT week, term, sum(uses)::BIGINT AS occurrences,
    list(thread ORDER BY uses DESC, thread) AS threads,
    list(uses ORDER BY uses DESC, thread) AS counts,
    list(title ORDER BY uses DESC, thread) AS titles,
    list(permalink ORDER BY uses DESC, thread) AS permalinks
FROM ({BURST_STORY_LINES}) AS lines(week, term, thread, uses) GROUP BY week, term"""
