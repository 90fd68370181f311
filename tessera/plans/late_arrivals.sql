-- Rows, late rows (over one hour), largest delay and corrections per series; exact copies count once.
WITH d AS (SELECT DISTINCT series_id, ts, received_at, value FROM readings)
SELECT series_id, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_seconds,
       count(*) - count(DISTINCT ts) AS n_corrections
FROM d GROUP BY series_id
