WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, ip FROM install_events WHERE appId IS NOT NULL AND ip IS NOT NULL
), c AS (
  SELECT appId, ip, ts, count(*) OVER (PARTITION BY appId, ip ORDER BY epoch_us(ts)
    RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
  FROM ev
), p AS (
  SELECT appId, ip, max(n) AS peak, count(*) AS installs FROM c GROUP BY ALL
)
SELECT p.appId, p.ip, p.peak, min(c.ts) AS peak_start, any_value(p.installs) AS installs
FROM p JOIN c ON p.appId = c.appId AND p.ip = c.ip AND c.n = p.peak
WHERE p.peak >= 5 GROUP BY p.appId, p.ip, p.peak
