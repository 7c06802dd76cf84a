WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country, deviceType FROM install_events WHERE appId IS NOT NULL
)
SELECT to_timestamp((epoch_ms(ts) // 2000) * 2) AS window_start, appId,
       count(*) AS total,
       count(country) AS by_country, count(*) FILTER (WHERE country IS NULL) AS no_country,
       count(deviceType) AS by_device, count(*) FILTER (WHERE deviceType IS NULL) AS no_device
FROM ev
GROUP BY ALL
