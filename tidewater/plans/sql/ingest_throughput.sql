-- Event-topic records per 30-second interval of broker time, rate and running total.
WITH c AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 30) * 30) AS ws, count(*) AS count
  FROM event_messages WHERE starts_with(topic, 'dev_events.') AND length(topic) > 11
  GROUP BY ALL
)
SELECT ws AT TIME ZONE 'UTC' AS window_start, (ws + INTERVAL 30 SECOND) AT TIME ZONE 'UTC' AS window_end,
       count, count / 30.0 AS per_second,
       sum(count) OVER (ORDER BY ws ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM c
