-- Points assigned and their summed squared distance to the nearest given centroid.
WITH d AS (SELECT DISTINCT point_id, x, y FROM cluster_points
           WHERE shape = 'blobs' AND x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS n,
       coalesce(sum(least((x + 4) * (x + 4) + y * y, x * x + (y - 4) * (y - 4),
                          (x - 4) * (x - 4) + y * y, x * x + (y + 4) * (y + 4))), 0.0) AS inertia
FROM d
