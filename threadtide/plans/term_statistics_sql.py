"""DuckDB SQL equivalents of the reports in `term_statistics`."""

from threadtide.plans.corpus_sql import POST_SERIES, decomposed_cte


def _mann_kendall(period: int) -> str:
    return f"""WITH {POST_SERIES},
seasoned AS (SELECT *, week % {period} AS season FROM series),
signs AS (
    SELECT term, sum(sign(b.x - a.x))::BIGINT AS s, count(*) AS pairs
    FROM seasoned AS a JOIN seasoned AS b USING (term, season) WHERE a.week < b.week GROUP BY term),
sizes AS (
    SELECT term, count(*) AS n, 1 AS side FROM seasoned GROUP BY term, season
    UNION ALL
    SELECT term, count(*), -1 FROM seasoned GROUP BY term, season, x),
variances AS (SELECT term, sum(side * n * (n - 1) * (2 * n + 5)) / 18 AS var_s FROM sizes GROUP BY term)
SELECT term, s, var_s, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt(var_s) END AS z,
    s / pairs AS tau,
    CASE WHEN z > 1.959964 THEN 'increasing' WHEN z < -1.959964 THEN 'decreasing'
        ELSE 'no trend' END AS direction
FROM signs JOIN variances USING (term)"""


MANN_KENDALL = _mann_kendall(1)

SEASONAL_MANN_KENDALL = f"SELECT * EXCLUDE (tau) FROM ({_mann_kendall(52)})"

RESIDUAL_SEGMENTS = f"""WITH {POST_SERIES}, {decomposed_cte()}
SELECT term, len(list_filter([53, 157, 261, 366, 470], lambda opens: week >= opens))::INT AS segment,
    min(week) AS first_week, max(week) AS last_week, var_pop(resid) AS resid_variance,
    var_pop(1 / cbrt(resid)) FILTER (abs(resid) >= 1e-9) AS transformed_variance
FROM decomposed WHERE resid IS NOT NULL GROUP BY term, segment"""
