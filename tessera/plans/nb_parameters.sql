-- Gaussian naive Bayes parameters per species and measurement of the usable flowers.
WITH d AS (
    SELECT DISTINCT flower_id, sepal_length, sepal_width, petal_length, petal_width, species FROM flowers
    WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
      AND isfinite(petal_length) AND isfinite(petal_width)),
long AS (
    SELECT species, 'sepal_length' AS feature, sepal_length AS v FROM d
    UNION ALL SELECT species, 'sepal_width', sepal_width FROM d
    UNION ALL SELECT species, 'petal_length', petal_length FROM d
    UNION ALL SELECT species, 'petal_width', petal_width FROM d)
SELECT species, feature, count(*) / (SELECT count(*) FROM d) AS prior, avg(v) AS mean,
       var_pop(v) + 1e-9 AS var
FROM long GROUP BY species, feature
