"""DuckDB SQL equivalents of the reports in `term_series`."""

from threadtide.plans.corpus_sql import (
    POST_SERIES,
    SCORES,
    decomposed_cte,
    smoothed,
    yearly_mean_sql,
)

DENSE_SERIES = f"""WITH {POST_SERIES}
SELECT *, x / nullif(sum(x) OVER (PARTITION BY term), 0) AS share FROM series"""

MOVING_STATS = f"""WITH {POST_SERIES}
SELECT *,
    CASE WHEN week >= 52 THEN avg(x) OVER past_year END AS moving_mean,
    CASE WHEN week >= 52 THEN stddev_pop(x) OVER past_year END AS moving_std,
    avg(x) OVER (PARTITION BY term ORDER BY week) AS expanding_mean
FROM series WINDOW past_year AS (PARTITION BY term ORDER BY week ROWS 51 PRECEDING)"""

TREND_BAND = f"""WITH {POST_SERIES},
means AS (SELECT *, {yearly_mean_sql("x")} AS trend, {yearly_mean_sql("x * x")} AS squares FROM series)
SELECT term, week, x, trend, sqrt(greatest(squares - trend * trend, 0)) AS sigma,
    trend - 5 * sigma AS band_low, trend + 5 * sigma AS band_high
FROM means WHERE week >= 53"""

HOT_RUNS = f"""WITH {POST_SERIES},
flagged AS (SELECT *, x > 1.96 * stddev_pop(x) OVER (PARTITION BY term) AS hot FROM series),
runs AS (SELECT *, count(*) FILTER (NOT hot) OVER (PARTITION BY term ORDER BY week) AS run FROM flagged)
SELECT term, min(week) AS start_week, count(*)::INT AS run_weeks, sum(x)::BIGINT AS occurrences
FROM runs WHERE hot GROUP BY term, run HAVING count(*) >= 4"""

ADDITIVE_COMPONENTS = f"WITH {POST_SERIES}, {decomposed_cte()} SELECT * FROM decomposed"

MULTIPLICATIVE_COMPONENTS = f"""WITH {POST_SERIES},
{decomposed_cte("/", "min(x) OVER (PARTITION BY term) > 0")}
SELECT * FROM decomposed"""

VARIANCE_RATIOS = (
    f"WITH {POST_SERIES}, {SCORES} SELECT * EXCLUDE (peak_weeks) FROM scores"
)

COMPONENT_RANKINGS = f"""WITH {POST_SERIES}, {SCORES},
ratios AS (
    SELECT unnest(['season', 'trend', 'resid']) AS component, term,
        round(unnest([ratio_season, ratio_trend, ratio_resid]), 9) AS ratio
    FROM scores WHERE total_variance > 0),
ordered AS (
    SELECT component, list(ratio ORDER BY ratio) AS rising, 0.99::DOUBLE * (count(*) - 1) AS spot
    FROM ratios GROUP BY component),
cutoffs AS (
    SELECT component, rising[floor(spot)::INT + 1] AS below,
        below + (rising[ceil(spot)::INT + 1] - below) * (spot - floor(spot)) AS cutoff
    FROM ordered)
SELECT component, term, ratio,
    row_number() OVER (PARTITION BY component ORDER BY ratio DESC, term)::INT AS place,
    cutoff, ratio > cutoff AS is_top
FROM ratios JOIN cutoffs USING (component)"""

ZSCORE_PEAKS = f"""WITH RECURSIVE {POST_SERIES}, {smoothed(10, 50)}
SELECT term, week, x, signal, baseline FROM smoothed WHERE signal <> 0"""

ZSCORE_BANDS = f"""WITH RECURSIVE {POST_SERIES}, {smoothed(15, 15)}
SELECT term, week, x, signal, list_avg(recent) AS avg_filter, list_stddev_pop(recent) AS std_filter
FROM smoothed"""

AUTOCORRELATION = f"""WITH {POST_SERIES},
centred AS (SELECT term, week, x - avg(x) OVER (PARTITION BY term) AS d FROM series),
products AS (
    SELECT a.term, a.lag::INT AS lag, sum(a.d * b.d) AS product
    FROM (SELECT *, unnest(range(53)) AS lag FROM centred) AS a
    JOIN centred AS b ON b.term = a.term AND b.week = a.week + a.lag GROUP BY ALL)
SELECT term, lag, product / nullif(first(product) OVER (PARTITION BY term ORDER BY lag), 0) AS acf
FROM products"""

SPECTRUM = f"""WITH {POST_SERIES},
waves AS (SELECT term, x, week, unnest(range(1, 365))::INT AS k FROM series WHERE x > 0 OR week = 1)
SELECT term, k, 574 / k AS period_weeks,
    sum(x * cos(2 * pi() * (k * (week - 1) % 574) / 574)) AS real_part,
    sqrt(real_part ** 2 + sum(x * sin(2 * pi() * (k * (week - 1) % 574) / 574)) ** 2) AS amplitude
FROM waves GROUP BY term, k"""
