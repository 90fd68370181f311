-- Temperature, price and demand of distinct records rescaled to [0, 1]; constant columns give 0.
WITH d AS (SELECT DISTINCT record_id, temperature, price, demand FROM monthly_demand),
s AS (SELECT min(temperature) AS t0, max(temperature) AS t1, min(price) AS p0, max(price) AS p1,
             min(demand) AS d0, max(demand) AS d1 FROM d)
SELECT record_id,
       CASE WHEN t1 > t0 THEN (temperature - t0) / (t1 - t0) ELSE temperature - t0 END AS temperature,
       CASE WHEN p1 > p0 THEN (price - p0) / (p1 - p0) ELSE price - p0 END AS price,
       CASE WHEN d1 > d0 THEN (demand - d0) / (d1 - d0) ELSE demand - d0 END AS demand
FROM d CROSS JOIN s
