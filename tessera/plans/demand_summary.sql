-- Descriptive statistics of the numeric columns of distinct monthly_demand rows.
WITH d AS (SELECT DISTINCT * FROM monthly_demand),
long AS (
    SELECT 'month' AS col, CAST(month AS DOUBLE) AS v FROM d
    UNION ALL SELECT 'temperature', temperature FROM d
    UNION ALL SELECT 'promotion', CAST(promotion AS DOUBLE) FROM d
    UNION ALL SELECT 'price', price FROM d
    UNION ALL SELECT 'demand', demand FROM d
),
clean AS (SELECT col, v FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
m AS (SELECT col, count(*) AS n, avg(v) AS mean, coalesce(stddev_samp(v), 0) AS sd,
             min(v) AS mn, max(v) AS mx FROM clean GROUP BY col),
c AS (SELECT clean.col, sum(power(v - mean, 3)) AS s3, sum(power(v - mean, 4)) AS s4
      FROM clean JOIN m ON clean.col = m.col GROUP BY clean.col),
r AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) - 1 AS i,
             count(*) OVER (PARTITION BY col) AS n FROM clean),
q AS (SELECT col,
             max(CASE WHEN i = n // 4 THEN v END) AS q1,
             max(CASE WHEN i = (3 * n) // 4 THEN v END) AS q3,
             max(CASE WHEN i = (n - 1) // 2 THEN v END) AS lo,
             max(CASE WHEN i = n // 2 THEN v END) AS hi
      FROM r GROUP BY col)
SELECT m.col AS "column", n, mean, sd AS std, mn AS "min", q1, (lo + hi) / 2 AS median, q3,
       mx AS "max",
       CASE WHEN sd = 0 THEN 0.0 ELSE s3 / (n * power(sd, 3)) END AS skew,
       CASE WHEN sd = 0 THEN 0.0 ELSE s4 / (n * power(sd, 4)) - 3 END AS kurt,
       mx - mn AS "range", q3 - q1 AS iqr
FROM m JOIN c ON m.col = c.col JOIN q ON m.col = q.col
