-- Nearest of the centroids (-4, 0), (0, 4), (4, 0), (0, -4) for every distinct complete blob point.
WITH d AS (SELECT DISTINCT point_id, x, y FROM cluster_points
           WHERE shape = 'blobs' AND x IS NOT NULL AND y IS NOT NULL),
dd AS (SELECT point_id, (x + 4) * (x + 4) + y * y AS d0, x * x + (y - 4) * (y - 4) AS d1,
              (x - 4) * (x - 4) + y * y AS d2, x * x + (y + 4) * (y + 4) AS d3 FROM d)
SELECT point_id,
       CASE WHEN d0 <= least(d1, d2, d3) THEN 0 WHEN d1 <= least(d2, d3) THEN 1
            WHEN d2 <= d3 THEN 2 ELSE 3 END AS cluster,
       least(d0, d1, d2, d3) AS d2
FROM dd
