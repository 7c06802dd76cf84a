WITH t AS (SELECT DISTINCT * FROM window_counts WHERE key IS NOT NULL),
l AS (SELECT *, lag(emitted_at) OVER (PARTITION BY measure, appId ORDER BY emitted_at, seq) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(emitted_at) - epoch_us(prev) > 1000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY measure, appId ORDER BY emitted_at, seq) AS burst FROM l),
b AS (SELECT *, min(emitted_at) OVER (PARTITION BY measure, appId, burst) AS burst_start FROM s),
k AS (SELECT measure, appId, burst_start, key, arg_max(n, (emitted_at, seq)) AS n, count(*) AS c, max(emitted_at) AS last_at
      FROM b GROUP BY ALL)
SELECT measure, appId, burst_start, max(last_at) AS burst_end, sum(c)::BIGINT AS tuples,
       map_from_entries(list(struct_pack(k := key, v := n) ORDER BY key)) AS stats
FROM k GROUP BY measure, appId, burst_start
