WITH cur AS (
  SELECT store, appId, arg_max_null(window_end, batch_id) AS window_end
  FROM stats_writes WHERE store IN ('geo_stats', 'device_stats', 'total_stats') GROUP BY store, appId
), nw AS (SELECT store, max(window_end) AS newest_end FROM cur GROUP BY store)
SELECT cur.store, appId, window_end, newest_end,
       ((epoch_ms(newest_end) - epoch_ms(window_end)) // 2000)::BIGINT AS windows_behind
FROM cur JOIN nw USING (store)
WHERE (epoch_ms(newest_end) - epoch_ms(window_end)) // 2000 > 5
