WITH w AS (
  SELECT DISTINCT batch_id, store, appId, stats FROM stats_writes
), l AS (
  SELECT *, lag(stats) OVER (PARTITION BY store, appId ORDER BY batch_id) AS prev_stats,
            lag(batch_id) OVER (PARTITION BY store, appId ORDER BY batch_id) AS prev_batch
  FROM w
), f AS (
  SELECT batch_id, store,
         prev_batch IS NULL AS first,
         prev_batch IS NULL
           OR (prev_stats IS NULL) <> (stats IS NULL)
           OR list_sort(map_entries(prev_stats)) IS DISTINCT FROM list_sort(map_entries(stats)) AS changed
  FROM l
), per AS (
  SELECT batch_id, store, count(*) AS documents_written,
         count(*) FILTER (WHERE changed) AS documents_changed,
         count(*) FILTER (WHERE first) AS new_apps
  FROM f GROUP BY batch_id, store
)
SELECT batch_id, store, documents_written, documents_changed, new_apps,
       (sum(new_apps) OVER (PARTITION BY store ORDER BY batch_id))::BIGINT AS apps_stored
FROM per
