-- Every clean value with its 0-based position in its series by time.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, ts, value FROM clean
