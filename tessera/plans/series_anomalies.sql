-- Values more than 2.5 population deviations from their series' mean (series of 10 or more values).
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
idx AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, ts, value FROM clean),
s AS (SELECT series_id, avg(value) AS m, coalesce(nullif(stddev_pop(value), 0), 1) AS sd
      FROM idx GROUP BY series_id HAVING count(*) >= 10)
SELECT series_id, i, ts, value, (value - m) / sd AS z
FROM idx JOIN s USING (series_id) WHERE abs((value - m) / sd) > 2.5
