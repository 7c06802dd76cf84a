WITH t AS (SELECT DISTINCT * FROM window_counts WHERE key IS NOT NULL),
last AS (
  SELECT measure, window_start, appId, key, arg_max(n, (emitted_at, seq)) AS n
  FROM t GROUP BY ALL
)
SELECT to_timestamp((epoch_ms(window_start) // 60000) * 60) AS window_start,
       to_timestamp((epoch_ms(window_start) // 60000) * 60 + 60) AS window_end,
       measure, appId, key, sum(n)::BIGINT AS n, count(*) AS windows
FROM last GROUP BY ALL
