WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country FROM install_events WHERE appId IS NOT NULL
)
SELECT to_timestamp((epoch_ms(ev.ts) // 2000) * 2) AS window_start,
       to_timestamp((epoch_ms(ev.ts) // 2000) * 2 + 2) AS window_end,
       ev.appId, c.continent, count(*) AS n
FROM ev LEFT JOIN countries c ON c.code = ev.country
GROUP BY ALL
