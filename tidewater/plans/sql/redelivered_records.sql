-- Groups of identical records (topic, key, value, headers; nulls equal) with copies.
SELECT topic, min("offset") AS first_offset, count(*) AS copies,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts, max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM event_messages GROUP BY topic, key, value, headers HAVING count(*) >= 2
