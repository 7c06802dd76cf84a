WITH t AS (SELECT DISTINCT * FROM window_counts WHERE key IS NOT NULL),
k AS (SELECT measure, appId, key, arg_max(n, (emitted_at, seq)) AS n, max(emitted_at) AS last_at FROM t GROUP BY ALL)
SELECT measure, appId, map_from_entries(list(struct_pack(k := key, v := n) ORDER BY key)) AS stats, max(last_at) AS last_emitted_at
FROM k GROUP BY measure, appId
