WITH ev AS (
  SELECT DISTINCT event_id, ts, country FROM install_events WHERE appId IS NOT NULL AND country IS NOT NULL
)
SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start,
       to_timestamp((epoch_ms(ts) // 2000) * 2 + 2) AS window_end,
       count(*) AS with_country,
       count(*) FILTER (WHERE country IN (SELECT code FROM countries WHERE code IS NOT NULL)) AS mapped,
       count(*) FILTER (WHERE country NOT IN (SELECT code FROM countries WHERE code IS NOT NULL)) AS unmapped,
       count(*) FILTER (WHERE country IN (SELECT code FROM countries WHERE code IS NOT NULL)) / count(*) AS mapped_share
FROM ev GROUP BY ALL
