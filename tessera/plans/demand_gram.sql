-- Sums of products of the design terms (one, temperature, promotion, price) and of term x demand.
WITH d AS (
    SELECT DISTINCT record_id, temperature, promotion, price, demand FROM monthly_demand
    WHERE temperature IS NOT NULL AND promotion IS NOT NULL AND price IS NOT NULL AND demand IS NOT NULL),
long AS (
    SELECT record_id, 'one' AS t, 1.0 AS v FROM d
    UNION ALL SELECT record_id, 'temperature', temperature FROM d
    UNION ALL SELECT record_id, 'promotion', CAST(promotion AS DOUBLE) FROM d
    UNION ALL SELECT record_id, 'price', price FROM d),
tgt AS (SELECT record_id, 'demand' AS t, demand AS v FROM d)
SELECT a.t AS row_term, b.t AS col_term, coalesce(sum(a.v * b.v), 0.0) AS value
FROM long a JOIN (SELECT * FROM long UNION ALL SELECT * FROM tgt) b ON a.record_id = b.record_id
GROUP BY a.t, b.t
