WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
), p AS (
  SELECT appId,
    any_value(stats) FILTER (WHERE store = 'geo_stats') AS geo,
    any_value(stats) FILTER (WHERE store = 'device_stats') AS devices,
    any_value(stats['installs']) FILTER (WHERE store = 'total_stats') AS installs,
    any_value(window_end) FILTER (WHERE store = 'geo_stats') AS geo_end,
    any_value(window_end) FILTER (WHERE store = 'device_stats') AS devices_end,
    any_value(window_end) FILTER (WHERE store = 'total_stats') AS total_end
  FROM cur WHERE store IN ('geo_stats', 'device_stats', 'total_stats') GROUP BY appId
)
SELECT *, len(list_distinct(list_filter([geo_end, devices_end, total_end], lambda x: x IS NOT NULL))) > 1 AS mixed FROM p
