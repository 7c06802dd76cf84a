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
), k AS (
  SELECT type, appId, batch_id, old_stats, new_stats,
    unnest(list_distinct(list_concat(coalesce(map_keys(old_stats), []), coalesce(map_keys(new_stats), [])))) AS key
  FROM changes
), e AS (
  SELECT type, appId, batch_id, key,
    CASE WHEN old_stats IS NOT NULL AND list_contains(map_keys(old_stats), key) THEN old_stats[key] END AS old_n,
    CASE WHEN new_stats IS NOT NULL AND list_contains(map_keys(new_stats), key) THEN new_stats[key] END AS new_n
  FROM k
)
SELECT * FROM e WHERE old_n IS DISTINCT FROM new_n
