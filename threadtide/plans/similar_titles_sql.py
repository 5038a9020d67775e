"""DuckDB SQL equivalents of the jobs in `similar_titles`."""

from threadtide.plans.corpus_sql import TITLE_WEIGHTS

_PAIRS = f"""{TITLE_WEIGHTS}, pairs AS MATERIALIZED (
    SELECT a.id AS id_a, b.id AS id_b, sum(a.weight * b.weight) AS similarity
    FROM weights AS a JOIN weights AS b ON a.word = b.word AND a.id < b.id
    GROUP BY ALL HAVING similarity > 0.6)"""

SIMILAR_PAIRS = f"WITH {_PAIRS} SELECT * FROM pairs"

TITLE_GROUPS = f"""WITH RECURSIVE {_PAIRS},
links AS (SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other FROM pairs),
reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id))
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_size >= 10 AS is_big
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)"""

GROUP_SIZES = f"""
SELECT group_size, count(DISTINCT group_id) AS group_count, is_big FROM ({TITLE_GROUPS}) GROUP BY ALL"""
