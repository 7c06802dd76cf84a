WITH cur AS (
  SELECT store, appId, arg_max(batch_id, batch_id) AS batch_id, arg_max_null(stats, batch_id) AS stats,
         arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes GROUP BY store, appId
), busiest AS (
  SELECT appId FROM (SELECT appId, count(*) AS w FROM (SELECT DISTINCT batch_id, store, appId FROM stats_writes) GROUP BY appId)
  ORDER BY w DESC, appId LIMIT 1
)
SELECT store, appId, stats, window_end FROM cur WHERE appId = (SELECT appId FROM busiest)
