WITH d AS (SELECT batch_id, store, appId, count(*) AS c FROM stats_writes GROUP BY ALL)
SELECT batch_id, sum(c)::BIGINT AS "rows", count(*) AS documents,
       CASE WHEN min(c) = max(c) THEN min(c) END AS copies
FROM d GROUP BY batch_id
