-- n, R squared (0 for a constant y), RMSE and MAE of the least-squares line of y on x.
WITH d AS (SELECT DISTINCT sample_id, x, y FROM xy_samples WHERE x IS NOT NULL AND y IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS my FROM d),
e AS (SELECT y, y - (a + b * x) AS r, my FROM d CROSS JOIN f)
SELECT count(*) AS n,
       CASE WHEN sum((y - my) * (y - my)) = 0 THEN 0.0
            ELSE 1 - sum(r * r) / sum((y - my) * (y - my)) END AS r2,
       sqrt(sum(r * r) / count(*)) AS rmse, avg(abs(r)) AS mae
FROM e
