-- Time zone whose 15:00 is the middle of each developer's activity on a 24-hour circle.
WITH times AS (
  SELECT DISTINCT actor_login, event_ts FROM event_archive WHERE actor_login IS NOT NULL AND event_ts IS NOT NULL
), points AS (
  SELECT actor_login, (epoch_us(event_ts) % 86400000000) / 86400000000 * 2 * pi() AS angle FROM times
), sums AS (
  SELECT actor_login, count(*) AS active_times, sum(cos(angle)) AS x, sum(sin(angle)) AS y FROM points GROUP BY actor_login
), offsets AS (
  SELECT *, CAST(floor(round(15 - CASE WHEN atan2(y, x) < 0 THEN atan2(y, x) * 12 / pi() + 24 ELSE atan2(y, x) * 12 / pi() END, 9)
                       + 0.5) AS INT) AS nearest FROM sums
), shifted AS (
  SELECT *, CASE WHEN nearest > 12 THEN nearest - 24 ELSE nearest END AS h FROM offsets
)
SELECT actor_login, active_times,
       CASE WHEN active_times >= 10 AND round(sqrt(x * x + y * y) / active_times, 9) >= 0.2
            THEN format('UTC{}{:02d}:00', CASE WHEN h < 0 THEN '-' ELSE '+' END, abs(h)) END AS timezone
FROM shifted
