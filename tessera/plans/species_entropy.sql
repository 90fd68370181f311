-- Entropy in bits of the species of distinct flowers that have one.
WITH d AS (SELECT DISTINCT * FROM flowers WHERE species IS NOT NULL),
c AS (SELECT species, count(*) AS k FROM d GROUP BY species),
t AS (SELECT sum(k) AS total FROM c)
SELECT CAST(coalesce(max(t.total), 0) AS BIGINT) AS n, count(c.species) AS n_classes,
       coalesce(-sum((c.k / t.total) * log2(c.k / t.total)), 0.0) + 0.0 AS entropy
FROM c CROSS JOIN t
