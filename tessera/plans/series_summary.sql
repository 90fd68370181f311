-- Descriptive statistics of every clean series (exact quartiles by position, sample-deviation moments).
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS v
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
m AS (SELECT series_id, count(*) AS n, avg(v) AS mean, coalesce(stddev_samp(v), 0) AS sd,
             min(v) AS mn, max(v) AS mx FROM clean GROUP BY series_id),
c AS (SELECT clean.series_id, sum(power(v - mean, 3)) AS s3, sum(power(v - mean, 4)) AS s4
      FROM clean JOIN m ON clean.series_id = m.series_id GROUP BY clean.series_id),
r AS (SELECT series_id, v, row_number() OVER (PARTITION BY series_id ORDER BY v) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n FROM clean),
q AS (SELECT series_id,
             max(CASE WHEN i = n // 4 THEN v END) AS q1,
             max(CASE WHEN i = (3 * n) // 4 THEN v END) AS q3,
             max(CASE WHEN i = (n - 1) // 2 THEN v END) AS lo,
             max(CASE WHEN i = n // 2 THEN v END) AS hi
      FROM r GROUP BY series_id)
SELECT m.series_id, n, mean, sd AS std, mn AS "min", q1, (lo + hi) / 2 AS median, q3, mx AS "max",
       CASE WHEN sd = 0 THEN 0.0 ELSE s3 / (n * power(sd, 3)) END AS skew,
       CASE WHEN sd = 0 THEN 0.0 ELSE s4 / (n * power(sd, 4)) - 3 END AS kurt,
       mx - mn AS "range", q3 - q1 AS iqr
FROM m JOIN c ON m.series_id = c.series_id JOIN q ON m.series_id = q.series_id
