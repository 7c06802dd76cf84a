WITH ev AS (
  SELECT DISTINCT event_id, ts, appId FROM install_events WHERE appId IS NOT NULL
), placed AS (
  SELECT appId, (epoch_ms(ts) // 2000) * 2 - 2 * s.i AS start_s
  FROM ev, (VALUES (0), (1)) AS s(i)
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 4) AS window_end,
       appId, count(*) AS n
FROM placed
GROUP BY ALL
