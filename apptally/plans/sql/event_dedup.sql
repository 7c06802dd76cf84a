SELECT DISTINCT event_id, ts, appId, ip, deviceType, country, city
FROM install_events
