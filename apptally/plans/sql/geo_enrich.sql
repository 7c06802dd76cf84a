WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
), e AS (SELECT appId, unnest(map_entries(stats)) AS e FROM cur WHERE store = 'geo_stats'),
p AS (SELECT appId, e.key AS code, e.value AS z FROM e)
SELECT p.appId, p.code, p.z, c.name, c.continent FROM p LEFT JOIN countries c ON c.code = p.code
