SELECT * FROM (VALUES ('geo_stats', 0::BIGINT), ('device_stats', 0::BIGINT), ('total_stats', 0::BIGINT)) AS t(store, "rows")
