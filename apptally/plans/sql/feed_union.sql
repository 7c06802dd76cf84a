WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
)
SELECT CASE store WHEN 'geo_stats' THEN 'geo' WHEN 'device_stats' THEN 'devices' ELSE 'total' END AS type,
       appId, stats, window_end
FROM cur WHERE store IN ('geo_stats', 'device_stats', 'total_stats')
