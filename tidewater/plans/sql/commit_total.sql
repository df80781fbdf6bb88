-- Commit elements over all stored rows.
SELECT CAST(coalesce(sum(len(commits)), 0) AS BIGINT) AS commits FROM event_archive
