SELECT s.store, (SELECT count(DISTINCT appId) FROM stats_writes w WHERE w.store = s.store AND s.store <> 'device_stats')::BIGINT AS "rows"
FROM (VALUES ('geo_stats'), ('device_stats'), ('total_stats')) AS s(store)
