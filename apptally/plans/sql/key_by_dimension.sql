SELECT DISTINCT event_id, ts, appId, country AS key
FROM install_events
WHERE appId IS NOT NULL AND country IS NOT NULL
