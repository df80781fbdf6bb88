-- Polls whose publishable ids all lie above the cursor, with the oldest of them.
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
  SELECT feed, poll_seq, fetched_at, pos,
         coalesce(json_type(e) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.id') END AS id,
         CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.type') END AS type
  FROM el
), kinds AS (
  SELECT *, is_object AND id IS NOT NULL AND id <> '' AS publishable FROM elements
), heads AS (
  SELECT feed, poll_seq, max(CASE WHEN pos = 0 AND publishable THEN id END) AS head
  FROM kinds GROUP BY feed, poll_seq
), cursors AS (
  SELECT feed, poll_seq, head,
         last_value(head IGNORE NULLS) OVER (PARTITION BY feed ORDER BY poll_seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
  FROM heads
), annotated AS (
  SELECT k.*, c.cursor,
         k.publishable AND (c.cursor IS NULL OR length(k.id) > length(c.cursor)
                            OR (length(k.id) = length(c.cursor) AND k.id > c.cursor)) AS is_new
  FROM kinds k JOIN cursors c USING (feed, poll_seq)
)
SELECT feed, poll_seq, any_value(fetched_at) AT TIME ZONE 'UTC' AS fetched_at, any_value(cursor) AS cursor,
       arg_min(id, lpad(length(id)::VARCHAR, 20, '0') || id) AS oldest_id
FROM annotated
WHERE publishable AND cursor IS NOT NULL
GROUP BY feed, poll_seq
HAVING bool_and(length(id) > length(cursor) OR (length(id) = length(cursor) AND id > cursor))
