WITH ev AS (
  SELECT DISTINCT event_id, appId, country, deviceType, ip FROM install_events WHERE appId IS NOT NULL
)
SELECT grouping(appId) = 0 AS by_app, grouping(country) = 0 AS by_country, grouping(deviceType) = 0 AS by_device,
  appId, country, deviceType, count(*) AS installs, count(DISTINCT ip) AS addresses
FROM ev GROUP BY CUBE (appId, country, deviceType)
