-- Stored rows per UTC minute of event time.
SELECT (to_timestamp(floor(epoch(event_ts) / 60) * 60) AT TIME ZONE 'UTC') AS minute, count(*) AS count
FROM event_archive WHERE event_ts IS NOT NULL GROUP BY ALL
