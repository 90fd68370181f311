-- Distinct flowers with four finite measurements and a species.
SELECT DISTINCT flower_id, measured_at, sepal_length, sepal_width, petal_length, petal_width, species
FROM flowers
WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
  AND isfinite(petal_length) AND isfinite(petal_width)
