-- Z-scores of the usable flowers' measurements with population deviations (0 becomes 1).
WITH d AS (
    SELECT DISTINCT flower_id, sepal_length, sepal_width, petal_length, petal_width FROM flowers
    WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
      AND isfinite(petal_length) AND isfinite(petal_width)),
s AS (
    SELECT avg(sepal_length) AS m1, coalesce(nullif(stddev_pop(sepal_length), 0), 1) AS s1,
           avg(sepal_width) AS m2, coalesce(nullif(stddev_pop(sepal_width), 0), 1) AS s2,
           avg(petal_length) AS m3, coalesce(nullif(stddev_pop(petal_length), 0), 1) AS s3,
           avg(petal_width) AS m4, coalesce(nullif(stddev_pop(petal_width), 0), 1) AS s4 FROM d)
SELECT flower_id, (sepal_length - m1) / s1 AS sepal_length, (sepal_width - m2) / s2 AS sepal_width,
       (petal_length - m3) / s3 AS petal_length, (petal_width - m4) / s4 AS petal_width
FROM d CROSS JOIN s
