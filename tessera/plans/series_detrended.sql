-- Every value of a series of 10 or more values minus its least-squares line on position.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
idx AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, value FROM clean),
f AS (SELECT series_id, coalesce(regr_slope(value, i), 0.0) AS b, coalesce(regr_intercept(value, i), 0.0) AS a
      FROM idx GROUP BY series_id HAVING count(*) >= 10)
SELECT series_id, i, a + b * i AS trend, value - (a + b * i) AS detrended FROM idx JOIN f USING (series_id)
