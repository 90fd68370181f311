-- The ten most frequent exact values of series_meta name and unit; NULL is a value, ties to the smaller value.
WITH long AS (SELECT 'name' AS col, name AS value FROM series_meta
              UNION ALL SELECT 'unit', unit FROM series_meta),
c AS (SELECT col, value, count(*) AS n FROM long GROUP BY col, value),
r AS (SELECT col, value, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT col AS "column", value, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
