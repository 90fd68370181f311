-- Least-squares line of value on position for every series of at least 10 clean values.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
idx AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, value FROM clean)
SELECT series_id, count(*) AS n, coalesce(regr_slope(value, i), 0.0) AS slope,
       coalesce(regr_intercept(value, i), 0.0) AS intercept
FROM idx GROUP BY series_id HAVING count(*) >= 10
