-- Row count and mean measurements per species of the distinct complete flowers.
WITH d AS (
    SELECT DISTINCT * FROM flowers
    WHERE species IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
      AND petal_length IS NOT NULL AND petal_width IS NOT NULL)
SELECT species, count(*) AS n, avg(sepal_length) AS sepal_length, avg(sepal_width) AS sepal_width,
       avg(petal_length) AS petal_length, avg(petal_width) AS petal_width
FROM d GROUP BY species
