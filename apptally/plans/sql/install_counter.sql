WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
)
SELECT appId, CASE WHEN stats IS NOT NULL AND list_contains(map_keys(stats), 'installs') THEN stats['installs'] END AS installs
FROM cur WHERE store = 'total_stats'
