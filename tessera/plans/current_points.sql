-- The latest good version of every point (ties in arrival to the larger value) and its good versions.
WITH good AS (
    SELECT r.* FROM readings r
    WHERE isfinite(r.value) AND r.received_at >= r.ts
      AND r.series_id IN (SELECT series_id FROM series_meta))
SELECT series_id, ts, arg_max(value, (received_at, value)) AS value, max(received_at) AS received_at,
       count(*) AS n_versions
FROM good GROUP BY series_id, ts
