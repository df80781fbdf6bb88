-- Stored commit elements per sentiment label, largest first, ties by label.
WITH rows AS (
  SELECT *, row_number() OVER () AS rid FROM event_archive
), commit_rows AS (
  SELECT rid, repo_name, event_ts, unnest(commits) AS c, generate_subscripts(commits, 1) AS pos
  FROM rows WHERE commits IS NOT NULL AND len(commits) > 0
), msgs AS (
  SELECT rid, pos, repo_name, event_ts, c.message AS message FROM commit_rows
), tok AS (
  SELECT *, list_filter(
      list_transform(regexp_split_to_array(lower(message), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                     lambda t: regexp_replace(t, '^[^\p{L}\p{N}'']+|[^\p{L}\p{N}'']+$', '', 'g')),
      lambda t: t <> '') AS toks
  FROM msgs
), each_token AS (
  SELECT rid, pos, toks, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM tok WHERE message IS NOT NULL
), scored AS (
  SELECT e.rid, e.pos,
         sum(l.valence * CASE WHEN len(list_filter(list_slice(e.toks, greatest(1, e.i - 3), e.i - 1),
                                          lambda x: x IN ('not', 'no', 'never', 'without') OR suffix(x, 'n''t'))) > 0
                              THEN -0.74 ELSE 1.0 END) AS s
  FROM each_token e JOIN sentiment_lexicon l ON e.token = l.token GROUP BY ALL
), labelled AS (
  SELECT m.event_ts, m.message,
         CASE WHEN m.message IS NOT NULL AND coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) >= 0.05 THEN 'positive'
              WHEN m.message IS NOT NULL AND coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) <= -0.05 THEN 'negative'
              ELSE 'neutral' END AS sentiment
  FROM msgs m LEFT JOIN scored s USING (rid, pos)
)
SELECT sentiment, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) AS INTEGER) AS rank
FROM labelled GROUP BY sentiment
