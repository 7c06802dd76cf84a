WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country FROM install_events WHERE appId IS NOT NULL AND country IS NOT NULL
), c AS (
  SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start, appId, country, count(*) AS n
  FROM ev GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, appId, country) AS rank FROM c
)
SELECT window_start, appId, sum(n)::BIGINT AS counted,
       coalesce(sum(n) FILTER (WHERE rank <= 100), 0)::BIGINT AS kept,
       (sum(n) - coalesce(sum(n) FILTER (WHERE rank <= 100), 0))::BIGINT AS dropped,
       coalesce(sum(n) FILTER (WHERE rank <= 100), 0) / sum(n) AS kept_share
FROM r GROUP BY window_start, appId
