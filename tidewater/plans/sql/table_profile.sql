-- Row count and column names of the stored event table.
SELECT count(*) AS rows,
       ['id', 'type', 'actor_login', 'repo_name', 'commits', 'created_at', 'ingest_ts', 'event_ts', 'date'] AS columns
FROM event_archive
