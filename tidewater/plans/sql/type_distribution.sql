-- Rows per non-null type with share and rank (ties by type, binary order).
WITH c AS (SELECT type, count(*) AS count FROM event_archive WHERE type IS NOT NULL GROUP BY type)
SELECT type, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, type COLLATE "binary" ASC) AS INTEGER) AS rank
FROM c
