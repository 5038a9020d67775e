"""DuckDB equivalents of the `jobs` results that can be expressed in SQL."""

SHARD_POSITIONS_SQL = """
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
    summed AS (
        SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING) AS through,
            sum(size) OVER () AS total
        FROM sized),
    placed AS (SELECT *, CAST((2 * through - size) * 24 // (2 * total) AS INTEGER) AS shard FROM summed)
    SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY through) - 1 AS slot FROM placed"""
