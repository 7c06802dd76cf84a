WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, deviceType FROM install_events WHERE appId IS NOT NULL
), c AS (
  SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start,
         to_timestamp((epoch_ms(ts) // 2000) * 2 + 2) AS window_end,
         appId, deviceType, count(*) AS n
  FROM ev WHERE deviceType IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, appId, deviceType) AS INTEGER) AS rank FROM c
)
SELECT window_start, window_end, rank, appId, deviceType, n FROM r WHERE rank <= 5
