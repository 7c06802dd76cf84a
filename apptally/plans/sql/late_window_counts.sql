WITH t AS (SELECT DISTINCT * FROM window_counts)
SELECT seq, measure, appId, window_end, emitted_at, (epoch_us(emitted_at) - epoch_us(window_end)) // 1000 AS delay_ms
FROM t WHERE epoch_us(emitted_at) - epoch_us(window_end) > 5000000
