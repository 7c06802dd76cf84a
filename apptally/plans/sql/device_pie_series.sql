WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
), e AS (SELECT appId, unnest(map_entries(stats)) AS e FROM cur WHERE store = 'device_stats'),
p AS (SELECT appId, e.key AS name, e.value AS y FROM e)
SELECT appId, name, y,
  CASE WHEN sum(y) OVER (PARTITION BY appId) = 0 THEN 0.0 ELSE 100.0 * y / sum(y) OVER (PARTITION BY appId) END AS share
FROM p
