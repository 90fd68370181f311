-- Centred moving average with half-width max(3, n div 20), shortened at the ends, from prefix sums.
WITH clean AS (
    SELECT series_id, ts, arg_max(value, received_at) AS value
    FROM (SELECT DISTINCT * FROM readings WHERE isfinite(value))
    GROUP BY series_id, ts),
idx AS (SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i, value,
               count(*) OVER (PARTITION BY series_id) AS n,
               sum(value) OVER (PARTITION BY series_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS cs
        FROM clean),
w AS (SELECT *, greatest(3, n // 20) AS w FROM idx WHERE n >= 10)
SELECT a.series_id, a.i, a.value,
       (hi.cs - coalesce(lo.cs, 0)) / (least(a.n - 1, a.i + a.w) - greatest(0, a.i - a.w) + 1) AS moving_avg
FROM w a
JOIN w hi ON hi.series_id = a.series_id AND hi.i = least(a.n - 1, a.i + a.w)
LEFT JOIN w lo ON lo.series_id = a.series_id AND lo.i = a.i - a.w - 1
