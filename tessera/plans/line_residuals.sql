-- Fitted value and residual of every distinct complete sample under the least-squares line.
WITH d AS (SELECT DISTINCT sample_id, x, y FROM xy_samples WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM d)
SELECT sample_id, x, a + b * x AS y_pred, y - (a + b * x) AS residual FROM d CROSS JOIN f
