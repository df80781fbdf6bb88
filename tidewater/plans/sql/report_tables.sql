-- All report sections of the stored event table as (section, key, value).
WITH base AS (SELECT * FROM event_archive),
tops AS (
  SELECT repo_name, count(*) AS events FROM base WHERE repo_name IS NOT NULL GROUP BY repo_name
  ORDER BY events DESC, repo_name COLLATE "binary" ASC LIMIT 10
)
SELECT 'rows' AS section, CAST(NULL AS VARCHAR) AS key, count(*) AS value FROM base
UNION ALL SELECT 'column', name, pos FROM (VALUES ('id', 1), ('type', 2), ('actor_login', 3), ('repo_name', 4),
  ('commits', 5), ('created_at', 6), ('ingest_ts', 7), ('event_ts', 8), ('date', 9)) AS t(name, pos)
UNION ALL SELECT 'commits_count', NULL, CAST(coalesce(sum(len(commits)), 0) AS BIGINT) FROM base
UNION ALL SELECT 'top_repos', repo_name, events FROM tops
UNION ALL SELECT 'event_types', type, count(*) FROM base WHERE type IS NOT NULL GROUP BY type
UNION ALL SELECT 'events_per_minute',
  strftime(to_timestamp(floor(epoch(event_ts) / 60) * 60) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), count(*)
  FROM base WHERE event_ts IS NOT NULL GROUP BY 2
