WITH w AS (
  SELECT DISTINCT batch_id, store, appId, stats, window_end,
    CASE store WHEN 'geo_stats' THEN 'geo' WHEN 'device_stats' THEN 'devices' WHEN 'total_stats' THEN 'total' END AS type
  FROM stats_writes
), l AS (
  SELECT *, lag(stats) OVER (PARTITION BY type, appId ORDER BY batch_id) AS prev_stats,
            lag(batch_id) OVER (PARTITION BY type, appId ORDER BY batch_id) AS prev_batch
  FROM w WHERE type IS NOT NULL
), changes AS (
  SELECT type, appId, batch_id, window_end, prev_stats AS old_stats, stats AS new_stats
  FROM l
  WHERE prev_batch IS NULL
     OR (prev_stats IS NULL) <> (stats IS NULL)
     OR list_sort(map_entries(prev_stats)) IS DISTINCT FROM list_sort(map_entries(stats))
), busiest AS (
  SELECT appId FROM (SELECT appId, count(*) AS w FROM (SELECT DISTINCT batch_id, store, appId FROM stats_writes) GROUP BY appId)
  ORDER BY w DESC, appId LIMIT 1
)
SELECT type, batch_id,
  json_object('type', type, 'data', json_object('appId', appId, 'stats', CAST(new_stats AS JSON)))::VARCHAR AS body
FROM changes WHERE appId = (SELECT appId FROM busiest)
