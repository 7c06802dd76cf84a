WITH m AS (
  SELECT DISTINCT seq, sent_at, body FROM stats_envelopes
), j AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v FROM m
), p AS (
  SELECT seq, sent_at, body, v,
    v IS NOT NULL AND coalesce(json_type(v, '$.type') = 'VARCHAR', false)
      AND coalesce(json_type(v, '$.data') = 'OBJECT', false)
      AND coalesce(json_type(v, '$.data.appId') = 'VARCHAR', false) AS importable,
    json_extract_string(v, '$.type') AS type,
    json_extract_string(v, '$.data.appId') AS appId,
    CASE WHEN json_type(v, '$.data.stats') = 'OBJECT' THEN CAST(json_extract(v, '$.data.stats') AS MAP(VARCHAR, JSON)) END AS sm
  FROM j
), q AS (
  SELECT *,
    CASE WHEN sm IS NOT NULL
          AND coalesce(list_bool_and(list_transform(map_values(sm), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true)
         THEN map_from_entries(list_sort(map_entries(CAST(sm AS MAP(VARCHAR, BIGINT))))) END AS stats
  FROM p
), r AS (
  SELECT *,
    CASE WHEN regexp_full_match(body, '\s*') THEN 'empty'
         WHEN v IS NULL THEN 'invalid_json'
         WHEN NOT importable THEN 'no_data'
         WHEN type NOT IN ('geo', 'total', 'devices') THEN 'unknown_type'
         WHEN stats IS NULL THEN 'bad_stats'
    END AS reason
  FROM q
)
SELECT seq, sent_at, reason FROM r WHERE reason IS NOT NULL
