-- Feed elements that are not JSON objects, as processing_exception dead letters.
WITH pages AS (
  SELECT DISTINCT feed, poll_seq, fetched_at, body, CASE WHEN json_valid(body) THEN body END AS js
  FROM feed_pages
), arr AS (
  SELECT feed, poll_seq, fetched_at,
         CASE WHEN json_type(js) = 'ARRAY' THEN json_extract(js, '$[*]') END AS items
  FROM pages
), el AS (
  SELECT feed, poll_seq, fetched_at, unnest(items) AS e,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos
  FROM arr WHERE items IS NOT NULL
), elements AS (
  SELECT feed, poll_seq, fetched_at, pos, CASE WHEN json_type(e) <> 'NULL' THEN CAST(e AS VARCHAR) END AS element,
         coalesce(json_type(e) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id') END AS id,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.type') END AS type
  FROM el
), kinds AS (
  SELECT *, is_object AND id IS NOT NULL AND id <> '' AS publishable FROM elements
)
SELECT feed, poll_seq, pos, 'processing_exception' AS reason, element AS original FROM kinds WHERE NOT is_object
