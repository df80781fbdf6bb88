-- Each record's headers as a text map: nulls skipped, last duplicate wins, invalid UTF-8 gives null.
WITH recs AS (
  SELECT topic, "partition", "offset", coalesce(headers, []) AS hs FROM event_messages
  WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
), usable AS (
  SELECT *, list_filter(hs, lambda h: h IS NOT NULL AND h.key IS NOT NULL) AS u FROM recs
), last_only AS (
  SELECT *, list_filter(u, lambda h, i: NOT coalesce(list_bool_or(list_transform(list_slice(u, i + 1, len(u)),
                                                               lambda later: later.key = h.key)), false)) AS l
  FROM usable
)
SELECT topic, "partition", "offset",
       map_from_entries(list_transform(l, lambda h: struct_pack(k := h.key, v := try(decode(h.value))))) AS headers_map
FROM last_only
