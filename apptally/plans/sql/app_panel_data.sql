WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
), busiest AS (
  SELECT appId FROM (SELECT appId, count(*) AS w FROM (SELECT DISTINCT batch_id, store, appId FROM stats_writes) GROUP BY appId)
  ORDER BY w DESC, appId LIMIT 1
), mine AS (SELECT * FROM cur WHERE appId = (SELECT appId FROM busiest)),
g AS (SELECT unnest(map_entries(stats)) AS e FROM mine WHERE store = 'geo_stats'),
d AS (SELECT unnest(map_entries(stats)) AS e FROM mine WHERE store = 'device_stats'),
ds AS (SELECT e.key AS name, e.value AS y FROM d)
SELECT 'map' AS panel, g.e.key AS label, g.e.value AS value, c.name AS name, NULL::DOUBLE AS share
FROM g LEFT JOIN countries c ON c.code = g.e.key
UNION ALL
SELECT 'pie', name, y, NULL,
  CASE WHEN sum(y) OVER () = 0 THEN 0.0 ELSE 100.0 * y / sum(y) OVER () END FROM ds
UNION ALL
SELECT 'counter', 'installs',
  CASE WHEN stats IS NOT NULL AND list_contains(map_keys(stats), 'installs') THEN stats['installs'] END, NULL, NULL
FROM mine WHERE store = 'total_stats'
