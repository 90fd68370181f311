-- First and second powers of x for distinct samples with x present.
SELECT DISTINCT sample_id, x AS x_1, power(x, 2) AS x_2 FROM xy_samples WHERE x IS NOT NULL
