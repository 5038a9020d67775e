"""DuckDB table expressions for the views in `corpus`, shared by the other `_sql` modules.

Those modules state, in plain SQL and with no regard for speed, what the jobs beside them
compute. The tests hold each job to its statement.
"""

_WORDS = r"""regexp_extract_all(
    regexp_replace(lower(coalesce(text, '')), '[[:punct:]]', '', 'g'), '[^\s\x0b\x{85}\p{Z}]+')"""
UTC_DATE = "(DATE '1970-01-01' + floor(created_utc / 86400)::INT)"
INSTANT = "make_timestamp(created_utc * 1000000)"

ALL_POSTS = f"""all_posts AS (
    SELECT *, {UTC_DATE} AS day FROM (
        SELECT 'comments' AS post_type, id, created_utc, author, score,
            substr(link_id, 4) AS thread, body AS text
        FROM forum_comments
        UNION ALL
        SELECT 'submissions', id, created_utc, author, score, id, concat_ws(' ', selftext, title)
        FROM forum_submissions))"""

POSTS = f"""{ALL_POSTS}, posts AS (
    SELECT *, ceil((day - DATE '2013-01-01') / 7)::INT AS week
    FROM all_posts WHERE year(day) >= 2013)"""

DECADE_POSTS = f"""{ALL_POSTS}, posts AS (
    SELECT *, ceil((day - DATE '2012-12-31') / 7)::INT AS week
    FROM all_posts WHERE year(day) BETWEEN 2013 AND 2022)"""

ALL_TEXTS = f"""all_texts AS (
    SELECT *, {UTC_DATE} AS day, string_split(link, '_')[-1] AS thread FROM (
        SELECT created_utc, author, score, body AS text, link_id AS link, id AS comment_id,
            NULL AS permalink, false AS is_title
        FROM forum_comments
        UNION ALL
        SELECT created_utc, author, score, selftext, id, NULL, permalink, false
        FROM forum_submissions
        UNION ALL
        SELECT created_utc, author, score, title, id, NULL, permalink, true FROM forum_submissions)
    WHERE text IS NOT NULL)"""

TEXTS = f"""{ALL_TEXTS}, texts AS (
    SELECT *, ((day - DATE '2012-01-01') // 7)::INT AS week FROM all_texts
    WHERE created_utc > epoch(DATE '2012-01-01') AND created_utc < epoch(DATE '2023-01-01'))"""

BODIES = (
    "bodies AS (SELECT id, body AS text FROM forum_comments WHERE body IS NOT NULL)"
)

TITLES = """titles AS (
    SELECT id, min(title) AS text FROM forum_submissions WHERE title IS NOT NULL GROUP BY id)"""

WATCHED_TERMS = "watched AS (SELECT DISTINCT lower(term) AS term FROM watch_terms)"


def tokenized_cte(
    source: str, keep: str = "true", empty: str = "[]", split: str = _WORDS
) -> str:
    """`tokenized`: the rows of `source`, numbered as `doc`, with `tokens` and `words`."""
    return f"""split AS (
    SELECT *, {split} AS tokens,
        (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM {source}),
tokenized AS MATERIALIZED (
    SELECT * EXCLUDE (stop_list), row_number() OVER () AS doc,
        list_filter(tokens, lambda word: NOT list_contains(stop_list, word) AND {keep}) AS kept,
        CASE WHEN len(kept) > 0 THEN kept ELSE {empty} END AS words
    FROM split)"""


def terms(pairs_from: str = "words") -> str:
    """`terms`: one row of `tokenized` per occurrence of a `term`."""
    return f"""terms AS (
    SELECT * EXCLUDE (text, tokens, kept, words), unnest(words || list_transform(
        range(1, len({pairs_from})), lambda i: {pairs_from}[i] || ' ' || {pairs_from}[i + 1])) AS term
    FROM tokenized)"""


COUNTS = """counts AS MATERIALIZED (SELECT week, term, count(*) AS occurrences FROM terms GROUP BY ALL),
totals AS (SELECT term, sum(occurrences)::BIGINT AS total, count(*) AS weeks FROM counts GROUP BY term),
vocabulary AS (
    SELECT (row_number() OVER (ORDER BY total DESC, term) - 1)::INT AS term_id, *
    FROM totals WHERE weeks >= 10 QUALIFY term_id < 1048576)"""


def series(
    first: int = 1, last: int = 574, of: str = "totals WHERE total >= 200"
) -> str:
    """`series`: (term, week, x) without gaps."""
    return f"""series AS MATERIALIZED (
    SELECT term, week::INT AS week, coalesce(occurrences, 0) AS x
    FROM (SELECT term, unnest(range({first}, {last} + 1)) AS week FROM {of})
    LEFT JOIN counts USING (term, week))"""


def yearly_mean_sql(value: str) -> str:
    """The mean of `value` over this week and the 52 before, both ends half-weighted."""
    return f"""(sum({value}) OVER (PARTITION BY term ORDER BY week ROWS 52 PRECEDING)
        - ({value} + lag({value}, 52) OVER (PARTITION BY term ORDER BY week)) / 2) / 52"""


def decomposed_cte(remove: str = "-", defined: str = "true") -> str:
    """`decomposed`: `series` with trend, seasonal and resid, taken out by the operator `remove`."""
    return f"""trended AS (
    SELECT *, week % 52 AS phase, CASE WHEN {defined} THEN {yearly_mean_sql("x")} END AS trend
    FROM series),
phases AS (SELECT term, phase, avg(x {remove} trend) AS mean FROM trended GROUP BY ALL),
seasons AS (
    SELECT term, phase, mean {remove} avg(mean) OVER (PARTITION BY term) AS seasonal FROM phases),
decomposed AS (
    SELECT term, week, x, trend, seasonal, x {remove} trend {remove} seasonal AS resid
    FROM trended JOIN seasons USING (term, phase))"""


SCORES = f"""{decomposed_cte()},
scores AS (
    SELECT term,
        coalesce(list(week ORDER BY week) FILTER (resid > 50 AND resid > bar), []) AS peak_weeks,
        var_pop(seasonal) + var_pop(trend) + var_pop(resid) AS total_variance,
        var_pop(seasonal) / nullif(total_variance, 0) AS ratio_season,
        var_pop(trend) / nullif(total_variance, 0) AS ratio_trend,
        var_pop(resid) / nullif(total_variance, 0) AS ratio_resid
    FROM decomposed
    JOIN (SELECT term, avg(resid) + 5 * stddev_pop(resid) AS bar FROM decomposed GROUP BY term)
        USING (term)
    GROUP BY term)"""


def smoothed(sigmas: int, min_count: int) -> str:
    """`smoothed`: `series` with signal, baseline and the `recent` damped values. Recursive."""
    return f"""smoothed AS (
    SELECT term, week, x, 0 AS signal, NULL::DOUBLE AS baseline, [x::DOUBLE] AS recent
    FROM series WHERE week = 1
    UNION ALL
    SELECT term, week, x, CASE WHEN hit THEN sign(x - mean) ELSE 0 END, mean,
        list_append(recent, CASE WHEN hit THEN (x + recent[-1]) / 2 ELSE x END)[-52:]
    FROM (
        SELECT now.*, recent, list_avg(recent) AS mean,
            now.week > 52 AND now.x > {min_count}
                AND abs(now.x - mean) > {sigmas} * list_stddev_pop(recent) AS hit
        FROM smoothed AS past JOIN series AS now ON now.term = past.term AND now.week = past.week + 1))"""


def weights(document: str = "doc") -> str:
    """`idf` and `weights` over `tokenized`, whose rows form documents by the column `document`."""
    return f"""postings AS (
    SELECT {document}, word, count(*) AS tf
    FROM (SELECT {document}, unnest(words) AS word FROM tokenized) GROUP BY ALL),
idf AS (
    SELECT word, count(*) AS df,
        1 + ln(((SELECT count(DISTINCT {document}) FROM tokenized) + 1) / (count(*) + 1)) AS idf
    FROM postings GROUP BY word),
weights AS MATERIALIZED (
    SELECT *, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {document})) AS weight,
        row_number() OVER (PARTITION BY {document} ORDER BY tf * idf DESC, word)::INT AS place
    FROM postings JOIN idf USING (word))"""


LONG_WORD_FILTER = "length(word) > 1"
POST_COUNTS = f"{POSTS}, {tokenized_cte('posts')}, {terms()}, {COUNTS}"
POST_SERIES = f"{POST_COUNTS}, {series()}"
TITLE_WEIGHTS = (
    f"{TITLES}, {tokenized_cte('titles', LONG_WORD_FILTER)}, {weights('id')}"
)
