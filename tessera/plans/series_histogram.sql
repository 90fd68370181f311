-- Twenty-two equal-width bins of every clean series, empty bins included.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
s AS (SELECT series_id, min(value) AS lo,
             CASE WHEN max(value) > min(value) THEN (max(value) - min(value)) / 22 ELSE 1.0 END AS w
      FROM clean GROUP BY series_id),
b AS (SELECT c.series_id, CAST(least(21, floor((c.value - s.lo) / s.w)) AS INTEGER) AS bin
      FROM clean c JOIN s USING (series_id)),
counts AS (SELECT series_id, bin, count(*) AS n FROM b GROUP BY series_id, bin)
SELECT s.series_id, CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.w AS lower, coalesce(counts.n, 0) AS n
FROM s CROSS JOIN range(0, 22) g(bin)
LEFT JOIN counts ON counts.series_id = s.series_id AND counts.bin = g.bin
