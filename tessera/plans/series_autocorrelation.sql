-- Autocorrelation at lags 1 .. min(20, n div 4 - 1) around the series mean, over the population variance.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
idx AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, value FROM clean),
s AS (SELECT series_id, count(*) AS n, avg(value) AS m, var_pop(value) AS v
      FROM idx GROUP BY series_id HAVING count(*) >= 10),
lags AS (SELECT series_id, n, m, v, lag FROM s CROSS JOIN range(1, 21) r(lag) WHERE lag <= least(20, n // 4 - 1)),
prods AS (
    SELECT l.series_id, l.lag, sum((a.value - l.m) * (b.value - l.m)) AS sp
    FROM lags l JOIN idx a ON a.series_id = l.series_id
    JOIN idx b ON b.series_id = l.series_id AND b.i = a.i - l.lag
    GROUP BY l.series_id, l.lag)
SELECT l.series_id, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN l.v > 0 THEN coalesce(p.sp, 0) / (l.n - l.lag) / l.v ELSE 0.0 END AS acf
FROM lags l LEFT JOIN prods p ON p.series_id = l.series_id AND p.lag = l.lag
