-- One header entry (key, UTF-8 bytes) per entry of each record's header map.
WITH recs AS (
  SELECT topic, "partition", "offset", coalesce(headers, []) AS hs FROM event_messages
  WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
), usable AS (
  SELECT *, list_filter(hs, lambda h: h IS NOT NULL AND h.key IS NOT NULL) AS u FROM recs
), last_only AS (
  SELECT *, list_filter(u, lambda h, i: NOT coalesce(list_bool_or(list_transform(list_slice(u, i + 1, len(u)),
                                                               lambda later: later.key = h.key)), false)) AS l
  FROM usable
), entries AS (
  SELECT topic, "partition", "offset", unnest(l) AS h FROM last_only
)
SELECT topic, "partition", "offset", h.key AS key, encode(try(decode(h.value))) AS value FROM entries
