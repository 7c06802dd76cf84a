WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country, deviceType FROM install_events WHERE appId IS NOT NULL
), keyed AS (
  SELECT ts, appId, 'geo' AS measure, country AS key FROM ev WHERE country IS NOT NULL
  UNION ALL
  SELECT ts, appId, 'devices', deviceType FROM ev WHERE deviceType IS NOT NULL
  UNION ALL
  SELECT ts, appId, 'total', 'installs' FROM ev
)
SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start,
       to_timestamp((epoch_ms(ts) // 2000) * 2 + 2) AS window_end,
       measure, appId, key, count(*) AS n
FROM keyed
GROUP BY ALL
