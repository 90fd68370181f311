-- Sample covariance of every ordered pair of flower measurements over distinct complete rows.
WITH d AS (
    SELECT DISTINCT flower_id, sepal_length, sepal_width, petal_length, petal_width FROM flowers
    WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
      AND petal_length IS NOT NULL AND petal_width IS NOT NULL),
long AS (
    SELECT flower_id, 'sepal_length' AS c, sepal_length AS v FROM d
    UNION ALL SELECT flower_id, 'sepal_width', sepal_width FROM d
    UNION ALL SELECT flower_id, 'petal_length', petal_length FROM d
    UNION ALL SELECT flower_id, 'petal_width', petal_width FROM d)
SELECT a.c AS col_a, b.c AS col_b, covar_samp(a.v, b.v) AS cov
FROM long a JOIN long b ON a.flower_id = b.flower_id
GROUP BY a.c, b.c
