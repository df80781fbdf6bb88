-- Records per UTC hour of event time and the share that carry a valid traceparent.
WITH recs AS (
  SELECT *, try(decode(value)) AS s FROM event_messages
  WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
), valid AS (
  SELECT * REPLACE (CASE WHEN json_valid(s) THEN s END AS s) FROM recs
), parsed AS (
  SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM valid
), ev AS (
  SELECT topic, "partition", "offset", headers,
    CASE WHEN ok THEN json_extract_string(s, '$.id') END AS id,
    CASE WHEN ok THEN json_extract_string(s, '$.type') END AS type,
    CASE WHEN ok AND json_type(s, '$.repo') = 'OBJECT' THEN json_extract_string(s, '$.repo.name') END AS repo_name,
    CASE WHEN ok AND json_type(s, '$.payload') = 'OBJECT' AND json_type(s, '$.payload.commits') = 'ARRAY'
         THEN json_extract(s, '$.payload.commits[*]') END AS commits,
    CASE WHEN ok THEN json_extract_string(s, '$.created_at') END AS created_at
  FROM parsed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(created_at AS TIMESTAMPTZ) END AS event_ts
  FROM ev
)
, tp AS (
  SELECT *, (
    SELECT last(try(decode(h.value)) ORDER BY i) FROM (
      SELECT unnest(headers) AS h, generate_subscripts(headers, 1) AS i
    ) WHERE h IS NOT NULL AND h.key = 'traceparent'
  ) AS traceparent FROM timed
), parts AS (
  SELECT *, CASE WHEN regexp_full_match(traceparent, '00-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}') THEN traceparent END AS ok_tp
  FROM tp
)
SELECT to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AT TIME ZONE 'UTC' AS window_start,
       count(*) AS records, count(ok_tp) AS traced, count(ok_tp) / count(*) AS share
FROM parts WHERE event_ts IS NOT NULL GROUP BY ALL
