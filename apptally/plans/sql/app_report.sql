WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country, deviceType, ip FROM install_events WHERE appId IS NOT NULL
), a AS (
  SELECT appId, count(*) AS installs, count(DISTINCT ip) AS addresses FROM ev GROUP BY appId
), c AS (
  SELECT appId, country, count(*) AS n FROM ev WHERE country IS NOT NULL GROUP BY appId, country
  QUALIFY row_number() OVER (PARTITION BY appId ORDER BY count(*) DESC, country) = 1
), d AS (
  SELECT appId, deviceType, count(*) AS n FROM ev WHERE deviceType IS NOT NULL GROUP BY appId, deviceType
  QUALIFY row_number() OVER (PARTITION BY appId ORDER BY count(*) DESC, deviceType) = 1
), m AS (
  SELECT appId, epoch_ms(ts) // 60000 AS minute FROM ev GROUP BY appId, minute
  QUALIFY row_number() OVER (PARTITION BY appId ORDER BY count(*) DESC, epoch_ms(ts) // 60000) = 1
)
SELECT CAST(row_number() OVER (ORDER BY installs DESC, a.appId) AS INTEGER) AS rank, a.appId, installs,
  100.0 * installs / sum(installs) OVER () AS share, country AS top_country, c.n AS top_country_installs,
  deviceType AS top_device, d.n AS top_device_installs, addresses, to_timestamp(minute * 60) AS peak_minute
FROM a LEFT JOIN c USING (appId) LEFT JOIN d USING (appId) JOIN m USING (appId)
