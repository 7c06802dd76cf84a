WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country FROM install_events WHERE appId IS NOT NULL
), c AS (
  SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start,
         to_timestamp((epoch_ms(ts) // 2000) * 2 + 2) AS window_end,
         appId, country, count(*) AS n
  FROM ev WHERE country IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, appId, country) AS INTEGER) AS rank FROM c
)
SELECT window_start, window_end, rank, appId, country, n FROM r WHERE rank <= 100
