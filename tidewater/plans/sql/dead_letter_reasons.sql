-- Dead-letter records per UTC hour of their ts field and reason.
WITH d AS (
  SELECT try(decode(value)) AS s0 FROM event_messages WHERE topic = 'dev_events_dlq'
), v AS (
  SELECT CASE WHEN json_valid(s0) THEN s0 END AS s FROM d
), o AS (
  SELECT s, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM v
)
SELECT CASE WHEN ok AND json_type(s, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN to_timestamp(floor(CAST(json_extract(s, '$.ts') AS DOUBLE) / 3600) * 3600) AT TIME ZONE 'UTC' END AS hour,
       CASE WHEN ok THEN json_extract_string(s, '$.reason') END AS reason,
       count(*) AS count
FROM o GROUP BY ALL
