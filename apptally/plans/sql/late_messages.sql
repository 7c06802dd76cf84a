WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM install_messages
), s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM rec
)
SELECT "partition", "offset", "timestamp", seen, epoch_ms(seen) - epoch_ms("timestamp") AS lag_ms
FROM s WHERE seen - INTERVAL 10 SECOND > "timestamp"
