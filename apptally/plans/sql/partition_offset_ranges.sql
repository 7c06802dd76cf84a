WITH r AS (
  SELECT "partition", "offset", count(*) AS copies FROM install_messages GROUP BY ALL
)
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, sum(copies)::BIGINT AS "rows", sum(copies)::BIGINT - count(*) AS replays,
       max("offset") - min("offset") + 1 - count(*) AS gaps
FROM r GROUP BY ALL
