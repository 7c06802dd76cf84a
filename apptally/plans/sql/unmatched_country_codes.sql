WITH ev AS (
  SELECT DISTINCT event_id, appId, country FROM install_events
  WHERE appId IS NOT NULL AND country IS NOT NULL
)
SELECT country, count(*) AS events, count(DISTINCT appId) AS apps
FROM ev
WHERE country NOT IN (SELECT code FROM countries WHERE code IS NOT NULL)
GROUP BY country
