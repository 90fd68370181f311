-- Fitted value of every sample with a band of 1.96 RMSE of the least-squares line on either side.
WITH d AS (SELECT DISTINCT sample_id, x, y FROM xy_samples WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM d),
e AS (SELECT sample_id, a + b * x AS y_pred, y - (a + b * x) AS r FROM d CROSS JOIN f),
m AS (SELECT sqrt(avg(r * r)) AS rmse FROM e)
SELECT sample_id, y_pred, y_pred - 1.96 * rmse AS y_lower, y_pred + 1.96 * rmse AS y_upper FROM e CROSS JOIN m
