WITH cur AS (
  SELECT store, appId, arg_max_null(stats, batch_id) AS stats FROM stats_writes GROUP BY store, appId
),
g AS (SELECT appId, unnest(map_entries(stats)) AS e FROM cur WHERE store = 'geo_stats'),
d AS (SELECT appId, unnest(map_entries(stats)) AS e FROM cur WHERE store = 'device_stats'),
ds AS (SELECT appId, e.key AS name, e.value AS y FROM d)
SELECT g.appId, 'map' AS panel, g.e.key AS label, g.e.value AS value, c.name AS name, NULL::DOUBLE AS share
FROM g LEFT JOIN countries c ON c.code = g.e.key
UNION ALL
SELECT appId, 'pie', name, y, NULL,
  CASE WHEN sum(y) OVER (PARTITION BY appId) = 0 THEN 0.0 ELSE 100.0 * y / sum(y) OVER (PARTITION BY appId) END FROM ds
UNION ALL
SELECT appId, 'counter', 'installs',
  CASE WHEN stats IS NOT NULL AND list_contains(map_keys(stats), 'installs') THEN stats['installs'] END, NULL, NULL
FROM cur WHERE store = 'total_stats'
