-- One sentiment-labelled row per commit element, with the UTC date of its event.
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
, msgs AS (
  SELECT topic, "partition", "offset", pos, event_ts, repo_name,
         CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.sha') END AS sha,
         CASE WHEN json_type(c) = 'OBJECT' THEN json_extract_string(c, '$.message') END AS message
  FROM commit_rows
), tok AS (
  SELECT *, list_filter(
      list_transform(
        regexp_split_to_array(lower(message), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
        lambda t: regexp_replace(t, '^[^\p{L}\p{N}'']+|[^\p{L}\p{N}'']+$', '', 'g')),
      lambda t: t <> '') AS toks
  FROM msgs
), each_token AS (
  SELECT topic, "partition", "offset", pos, toks, unnest(toks) AS token, generate_subscripts(toks, 1) AS i
  FROM tok WHERE message IS NOT NULL
), scored AS (
  SELECT e.topic, e."partition", e."offset", e.pos,
         sum(l.valence * CASE WHEN len(list_filter(list_slice(e.toks, greatest(1, e.i - 3), e.i - 1),
                                          lambda x: x IN ('not', 'no', 'never', 'without') OR suffix(x, 'n''t'))) > 0
                              THEN -0.74 ELSE 1.0 END) AS s
  FROM each_token e JOIN sentiment_lexicon l ON e.token = l.token
  GROUP BY ALL
), labelled AS (
  SELECT m.topic, m."partition", m."offset", m.pos, m.repo_name, m.sha, m.event_ts, m.message,
         CASE WHEN CASE WHEN m.message IS NOT NULL
            THEN coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) END >= 0.05 THEN 'positive'
              WHEN CASE WHEN m.message IS NOT NULL
            THEN coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) END <= -0.05 THEN 'negative'
              ELSE 'neutral' END AS sentiment
  FROM msgs m LEFT JOIN scored s USING (topic, "partition", "offset", pos)
)
SELECT topic, "partition", "offset", pos, repo_name, sha, message, event_ts AT TIME ZONE 'UTC' AS event_ts,
       sentiment, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS date
FROM labelled
