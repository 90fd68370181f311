-- Pearson correlation of every ordered pair of numeric monthly_demand columns.
WITH d AS (SELECT DISTINCT * FROM monthly_demand),
long AS (
    SELECT record_id, 'month' AS col, CAST(month AS DOUBLE) AS v FROM d
    UNION ALL SELECT record_id, 'temperature', temperature FROM d
    UNION ALL SELECT record_id, 'promotion', CAST(promotion AS DOUBLE) FROM d
    UNION ALL SELECT record_id, 'price', price FROM d
    UNION ALL SELECT record_id, 'demand', demand FROM d
),
pairs AS (
    SELECT a.col AS col_a, b.col AS col_b, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.record_id = b.record_id
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL AND NOT isnan(a.v) AND NOT isnan(b.v)
),
s AS (SELECT col_a, col_b, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy FROM pairs GROUP BY col_a, col_b),
cols AS (SELECT DISTINCT col FROM long)
SELECT a.col AS col_a, b.col AS col_b, coalesce(s.n, 0) AS n_pairs,
       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0
            THEN CASE WHEN a.col = b.col THEN 1.0 ELSE s.sxy / sqrt(s.sxx * s.syy) END
            ELSE 0.0 END AS r
FROM cols a CROSS JOIN cols b LEFT JOIN s ON s.col_a = a.col AND s.col_b = b.col
