"""DuckDB reference queries for the jobs in `keywords`."""

from threadtide.plans import corpus_sql as views
from threadtide.plans.corpus_sql import LONG_WORD_FILTER, tokenized_cte, weights

_WITH_TEXTS = f"WITH {views.ALL_TEXTS}, {tokenized_cte('all_texts', LONG_WORD_FILTER)}, {weights()}"

IDF_TABLE = f"{_WITH_TEXTS} SELECT * FROM idf"

LOWEST_IDF_WORDS = f"""{_WITH_TEXTS}
SELECT row_number() OVER (ORDER BY idf, word)::INT AS place, * FROM idf QUALIFY place <= 20"""

IDF_QUANTILE_BAND = f"""{_WITH_TEXTS},
ordered AS (SELECT list(idf ORDER BY idf) AS rising, count(*) - 1 AS steps FROM idf),
bounds AS (
    SELECT rising[floor(spot)::INT + 1] AS below,
        below + (rising[ceil(spot)::INT + 1] - below) * (spot - floor(spot)) AS bound
    FROM (SELECT rising, unnest([0.001, 0.999])::DOUBLE * steps AS spot FROM ordered))
SELECT * FROM (
    SELECT *, (SELECT min(bound) FROM bounds) AS low, (SELECT max(bound) FROM bounds) AS high FROM idf)
WHERE low < idf AND idf < high"""

TOP_MEAN_TFIDF = f"""{_WITH_TEXTS},
means AS (
    SELECT word, df, sum(weight) / (SELECT count(*) FROM all_texts) AS mean_tfidf
    FROM weights GROUP BY word, df)
SELECT row_number() OVER (ORDER BY round(mean_tfidf, 13) DESC, word)::INT AS place, *
FROM means QUALIFY place <= 20"""

TITLE_TFIDF = f"WITH {views.TITLE_WEIGHTS} SELECT id, word, tf, weight FROM weights"

COMMENT_KEYWORDS = f"""WITH {views.BODIES}, {tokenized_cte("bodies", LONG_WORD_FILTER)}, {weights()}
SELECT id, place, word, idf, weight AS tfidf, idf * weight AS product
FROM weights JOIN tokenized USING (doc) WHERE place <= 25"""

WEEKLY_KEYWORDS = f"""WITH {views.POSTS}, {tokenized_cte("posts", LONG_WORD_FILTER)}, {weights("week")}
SELECT week, place, word, tf, weight FROM weights WHERE place <= 25"""
