-- Residuals of the least-squares line ranked ascending (ties by sample_id), with plotting positions and tail scores.
WITH d AS (SELECT DISTINCT sample_id, x, y FROM xy_samples WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM d),
e AS (SELECT sample_id, y - (a + b * x) AS residual FROM d CROSS JOIN f),
r AS (SELECT sample_id, residual, row_number() OVER (ORDER BY residual, sample_id) - 1 AS rank,
             count(*) OVER () AS n FROM e)
SELECT sample_id, residual, rank, (rank + 0.5) / n AS p,
       CASE WHEN (rank + 0.5) / n < 0.5 THEN -sqrt(-2 * ln((rank + 0.5) / n))
            ELSE sqrt(-2 * ln(1 - (rank + 0.5) / n)) END AS tail_score
FROM r
