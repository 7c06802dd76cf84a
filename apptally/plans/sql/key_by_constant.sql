SELECT DISTINCT event_id, ts, appId, 'installs' AS key
FROM install_events
WHERE appId IS NOT NULL
