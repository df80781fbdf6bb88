-- One row per commit element with its position, repository and event time.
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
    CASE WHEN ok THEN json_extract_string(s, '$.created_at') END AS created_at
  FROM parsed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(created_at AS TIMESTAMPTZ) END AS event_ts
  FROM ev
)
, commit_rows AS (
  SELECT topic, "partition", "offset", repo_name, event_ts,
         CAST(generate_subscripts(commits, 1) - 1 AS INTEGER) AS pos, unnest(commits) AS c
  FROM timed WHERE commits IS NOT NULL
)
SELECT topic, "partition", "offset", pos, repo_name,
       CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.sha') END AS sha,
       CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.message') END AS message,
       CASE WHEN json_type(c) = 'OBJECT' AND json_type(c, '$.author') = 'OBJECT'
            THEN json_extract_string(c, '$.author.name') END AS author_name,
       event_ts AT TIME ZONE 'UTC' AS event_ts
FROM commit_rows
