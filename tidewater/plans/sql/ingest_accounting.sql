-- What became of every landed feed element, per feed.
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
), page_facts AS (
  SELECT DISTINCT feed, poll_seq, body IS NULL AS failed,
         body IS NOT NULL AND NOT coalesce(json_type(js) = 'ARRAY', false) AS unreadable
  FROM pages
), page_stats AS (
  SELECT feed, count(*) AS pages, count(*) FILTER (WHERE failed) AS failed_pages,
         count(*) FILTER (WHERE unreadable) AS unreadable_pages
  FROM page_facts GROUP BY feed
), element_stats AS (
  SELECT feed, count(*) AS elements, count(*) FILTER (WHERE NOT is_object) AS dead_letters,
         count(*) FILTER (WHERE is_object AND NOT publishable) AS no_id,
         count(*) FILTER (WHERE publishable AND NOT is_new) AS not_new,
         count(*) FILTER (WHERE is_new) AS emitted
  FROM annotated GROUP BY feed
)
SELECT p.feed, p.pages, p.failed_pages, p.unreadable_pages,
       coalesce(e.elements, 0) AS elements, coalesce(e.dead_letters, 0) AS dead_letters,
       coalesce(e.no_id, 0) AS no_id, coalesce(e.not_new, 0) AS not_new, coalesce(e.emitted, 0) AS emitted
FROM page_stats p LEFT JOIN element_stats e USING (feed)
