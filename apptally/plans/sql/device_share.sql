WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, deviceType FROM install_events WHERE appId IS NOT NULL
), c AS (
  SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start, appId, deviceType, count(*) AS n
  FROM ev WHERE deviceType IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, appId, deviceType) AS rank FROM c
), kept AS (SELECT * FROM r WHERE rank <= 5)
SELECT window_start, appId, deviceType, n AS y,
       CASE WHEN sum(n) OVER (PARTITION BY window_start, appId) = 0 THEN 0.0
            ELSE 100.0 * n / sum(n) OVER (PARTITION BY window_start, appId) END AS share
FROM kept
