-- Whole profile of the distinct flower rows as long rows: shape, statistics, correlations, frequent species.
WITH d AS (SELECT DISTINCT * FROM flowers),
long AS (
    SELECT flower_id, 'sepal_length' AS c, sepal_length AS v FROM d
    UNION ALL SELECT flower_id, 'sepal_width', sepal_width FROM d
    UNION ALL SELECT flower_id, 'petal_length', petal_length FROM d
    UNION ALL SELECT flower_id, 'petal_width', petal_width FROM d),
clean AS (SELECT c, v FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
m AS (SELECT c, count(*) AS n, avg(v) AS mean, coalesce(stddev_samp(v), 0) AS sd, min(v) AS mn, max(v) AS mx
      FROM clean GROUP BY c),
k AS (SELECT clean.c, sum(power(v - mean, 3)) AS s3, sum(power(v - mean, 4)) AS s4
      FROM clean JOIN m ON clean.c = m.c GROUP BY clean.c),
r AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) - 1 AS i, count(*) OVER (PARTITION BY c) AS n
      FROM clean),
q AS (SELECT c, max(CASE WHEN i = n // 4 THEN v END) AS q1, max(CASE WHEN i = (3 * n) // 4 THEN v END) AS q3,
             max(CASE WHEN i = (n - 1) // 2 THEN v END) AS lo, max(CASE WHEN i = n // 2 THEN v END) AS hi
      FROM r GROUP BY c),
s AS (SELECT m.c, CAST(n AS DOUBLE) AS n, mean, sd AS std, mn AS "min", q1, (lo + hi) / 2 AS median, q3,
             mx AS "max", CASE WHEN sd = 0 THEN 0.0 ELSE s3 / (n * power(sd, 3)) END AS skew,
             CASE WHEN sd = 0 THEN 0.0 ELSE s4 / (n * power(sd, 4)) - 3 END AS kurt,
             mx - mn AS "range", q3 - q1 AS iqr
      FROM m JOIN k ON m.c = k.c JOIN q ON m.c = q.c),
pairs AS (
    SELECT a.c AS col_a, b.c AS col_b, count(*) AS n, regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx,
           regr_syy(b.v, a.v) AS syy
    FROM long a JOIN long b ON a.flower_id = b.flower_id
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY a.c, b.c),
cats AS (SELECT species, count(*) AS n FROM d GROUP BY species),
ranked AS (SELECT species, n, row_number() OVER (ORDER BY n DESC, species ASC NULLS LAST) AS rk FROM cats)
SELECT 'shape' AS section, NULL AS col_a, NULL AS col_b, 'rows' AS stat, NULL AS category,
       CAST(count(*) AS DOUBLE) AS value FROM d
UNION ALL SELECT 'shape', NULL, NULL, 'columns', NULL, 7.0
UNION ALL SELECT 'shape', NULL, NULL, 'numeric_columns', NULL, 4.0
UNION ALL SELECT 'describe', c, NULL, stat, NULL, value
FROM (UNPIVOT s ON n, mean, std, "min", q1, median, q3, "max", skew, kurt, "range", iqr INTO NAME stat VALUE value)
UNION ALL SELECT 'correlation', col_a, col_b, 'r', NULL,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END
            ELSE 0.0 END
FROM pairs
UNION ALL SELECT 'category', 'species', NULL, 'count', species, CAST(n AS DOUBLE) FROM ranked WHERE rk <= 10
