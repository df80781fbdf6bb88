-- The ten non-null repositories with most stored rows, ties by name.
WITH c AS (SELECT repo_name, count(*) AS events FROM event_archive WHERE repo_name IS NOT NULL GROUP BY repo_name)
SELECT repo_name, events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY events DESC, repo_name COLLATE "binary" ASC) AS rank FROM c
) WHERE rank <= 10
