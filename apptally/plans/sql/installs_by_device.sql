WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, deviceType FROM install_events WHERE appId IS NOT NULL
)
SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start,
       to_timestamp((epoch_ms(ts) // 2000) * 2 + 2) AS window_end,
       appId, deviceType, count(*) AS n
FROM ev WHERE deviceType IS NOT NULL
GROUP BY ALL
