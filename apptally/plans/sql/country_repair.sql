WITH ev AS (
  SELECT DISTINCT event_id, ts, appId, country, translate(trim(country, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
  FROM install_events
), k AS (
  SELECT code, translate(trim(code, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS c,
         translate(trim(name, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS n
  FROM countries WHERE code IS NOT NULL
), m AS (
  SELECT ev.*, (SELECT min(code) FROM k WHERE k.code = country) AS exact, (SELECT min(code) FROM k WHERE k.c = loose) AS by_code,
         (SELECT min(code) FROM k WHERE k.n = loose) AS by_name
  FROM ev
)
SELECT event_id, ts, appId, country, coalesce(exact, by_code, by_name) AS code,
  CASE WHEN exact IS NOT NULL THEN 'exact' WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name' END AS matched_by
FROM m
