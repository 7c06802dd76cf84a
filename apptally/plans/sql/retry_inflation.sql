WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM install_messages
), t AS (
  SELECT *, decode(value) AS payload FROM rec
), j AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN NULL
         WHEN json_valid(payload) THEN (CASE WHEN json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END)
         WHEN json_valid(regexp_extract(payload, '^\s*(\{.*\})', 1, 's'))
              AND json_type(regexp_extract(payload, '^\s*(\{.*\})', 1, 's')::JSON) = 'OBJECT'
           THEN regexp_extract(payload, '^\s*(\{.*\})', 1, 's')::JSON
    END AS obj
  FROM t
), p AS (
  SELECT topic, value, "partition", "offset", "timestamp" AS ts, payload, obj IS NOT NULL AS ok,
    json_extract_string(obj, '$.appId') AS appId,
    json_extract_string(obj, '$.ip') AS ip,
    json_extract_string(obj, '$.deviceType') AS deviceType,
    json_extract_string(obj, '$.country') AS country,
    json_extract_string(obj, '$.city') AS city,
    CASE WHEN payload IS NULL THEN 'null_value'
         WHEN regexp_full_match(payload, '\s*') THEN 'empty'
         WHEN obj IS NULL AND json_valid(payload) THEN 'not_object'
         WHEN obj IS NULL THEN 'invalid_json'
         WHEN json_extract_string(obj, '$.appId') IS NULL THEN 'no_app'
    END AS reason,
    obj
  FROM j
), e AS (
  SELECT topic, "partition", "offset", epoch_us(ts) AS us, value, appId FROM p WHERE reason IS NULL
), r AS (
  SELECT DISTINCT e.topic, e."partition", e."offset" FROM e JOIN e AS o
    ON o.topic = e.topic AND o."partition" = e."partition" AND o.value = e.value
    AND o."offset" < e."offset" AND abs(o.us - e.us) <= 1000000
)
SELECT appId, count(*) AS installs, count(r."offset") AS retries
FROM e LEFT JOIN r ON r.topic = e.topic AND r."partition" = e."partition" AND r."offset" = e."offset" GROUP BY appId
