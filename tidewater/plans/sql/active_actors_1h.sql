-- Events with a non-null id per actor login and UTC hour of event time.
WITH recs AS (
  SELECT *, try(decode(value)) AS s FROM event_messages
  WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
), valid AS (
  SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM recs
), parsed AS (
  SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM valid
), ev AS (
  SELECT topic, "partition", "offset",
    CASE WHEN ok THEN json_extract_string(s, '$.id') END AS id,
    CASE WHEN ok THEN json_extract_string(s, '$.type') END AS type,
    CASE WHEN ok AND json_type(s, '$.repo') = 'OBJECT' THEN json_extract_string(s, '$.repo.name') END AS repo_name,
    CASE WHEN ok AND json_type(s, '$.payload') = 'OBJECT' AND json_type(s, '$.payload.commits') = 'ARRAY'
         THEN json_extract(s, '$.payload.commits[*]') END AS commits,
    CASE WHEN ok AND json_type(s, '$.actor') = 'OBJECT' THEN json_extract_string(s, '$.actor.display_login') END AS actor_login,
    CASE WHEN ok THEN json_extract_string(s, '$.created_at') END AS created_at
  FROM parsed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(created_at AS TIMESTAMPTZ) END AS event_ts
  FROM ev
)
SELECT (to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AT TIME ZONE 'UTC') AS window_start,
       (to_timestamp(floor(epoch(event_ts) / 3600) * 3600 + 3600) AT TIME ZONE 'UTC') AS window_end,
       actor_login, count(id) AS events,
       CAST(to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AT TIME ZONE 'UTC' AS DATE) AS date
FROM timed WHERE event_ts IS NOT NULL
GROUP BY ALL
