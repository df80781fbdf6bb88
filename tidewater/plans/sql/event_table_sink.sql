-- The stored flat event row: flat fields plus event time and its UTC date.
WITH recs AS (
  SELECT *, try(decode(value)) AS s0 FROM event_messages
  WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
), valid AS (
  SELECT *, CASE WHEN json_valid(s0) THEN s0 END AS s FROM recs
), parsed AS (
  SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS ok FROM valid
), fields AS (
  SELECT topic, "partition", "offset", "timestamp", headers, NOT ok AS bad,
    CASE WHEN ok THEN json_extract_string(s, '$.id') END AS id,
    CASE WHEN ok THEN json_extract_string(s, '$.type') END AS type,
    CASE WHEN ok AND json_type(s, '$.actor') = 'OBJECT' THEN struct_pack(
      id := json_extract_string(s, '$.actor.id'),
      display_login := json_extract_string(s, '$.actor.display_login'),
      url := json_extract_string(s, '$.actor.url')) END AS actor,
    CASE WHEN ok AND json_type(s, '$.repo') = 'OBJECT' THEN struct_pack(
      id := json_extract_string(s, '$.repo.id'),
      name := json_extract_string(s, '$.repo.name'),
      url := json_extract_string(s, '$.repo.url')) END AS repo,
    CASE WHEN ok AND json_type(s, '$.payload') = 'OBJECT' THEN struct_pack(
      commits := CASE WHEN json_type(s, '$.payload.commits') = 'ARRAY' THEN list_transform(
        json_extract(s, '$.payload.commits[*]'),
        lambda c: CASE WHEN json_type(c) = 'OBJECT' THEN struct_pack(
          sha := json_extract_string(c, '$.sha'),
          message := json_extract_string(c, '$.message'),
          author := CASE WHEN json_type(c, '$.author') = 'OBJECT'
                         THEN struct_pack(name := json_extract_string(c, '$.author.name')) END) END) END,
      ref := json_extract_string(s, '$.payload.ref')) END AS payload,
    CASE WHEN ok THEN json_extract_string(s, '$.created_at') END AS created_at
  FROM parsed
), timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(created_at AS TIMESTAMPTZ) END AS event_ts
  FROM fields
)
SELECT topic, "partition", "offset", id, type, actor.display_login AS actor_login, repo.name AS repo_name,
       payload.commits AS commits, created_at, "timestamp" AT TIME ZONE 'UTC' AS ingest_ts, headers,
       event_ts AT TIME ZONE 'UTC' AS event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM timed
