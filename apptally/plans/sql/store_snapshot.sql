SELECT appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
       arg_max_null(window_end, batch_id) AS window_end
FROM stats_writes WHERE store = 'geo_stats' GROUP BY appId
