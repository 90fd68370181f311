"""Each query against the SQL statement of its result, run in DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from conftest import assert_same_rows, data_dir, duckdb_rows
from tessera.plans import clusters, demand, flowers, meta, readings, samples, uploads

SQL = Path(demand.__file__).parent

READINGS = ["readings"]
CASES = [
    # (query, sql file, tables, key columns, float digits)
    (flowers.usable_flowers, "flowers_usable.sql", ["flowers"], 1, 9),
    (flowers.standardised_flowers, "flowers_standardised.sql", ["flowers"], 1, 9),
    (flowers.species_means, "species_means.sql", ["flowers"], 1, 9),
    (flowers.flower_profile, "flower_profile.sql", ["flowers"], 5, 6),
    (flowers.measurement_covariance, "measurement_covariance.sql", ["flowers"], 2, 9),
    (flowers.species_entropy, "species_entropy.sql", ["flowers"], 1, 9),
    (flowers.nb_parameters, "nb_parameters.sql", ["flowers"], 2, 9),
    (demand.demand_minmax, "demand_minmax.sql", ["monthly_demand"], 1, 9),
    (demand.demand_gram, "demand_gram.sql", ["monthly_demand"], 2, 3),
    (samples.sample_powers, "sample_powers.sql", ["xy_samples"], 1, 6),
    (samples.line_residuals, "line_residuals.sql", ["xy_samples"], 1, 6),
    (samples.line_metrics, "line_metrics.sql", ["xy_samples"], 1, 6),
    (samples.line_bands, "line_bands.sql", ["xy_samples"], 1, 6),
    (samples.residual_qq, "line_residual_ranks.sql", ["xy_samples"], 1, 6),
    (clusters.assigned_blobs, "blob_assignment.sql", ["cluster_points"], 1, 9),
    (clusters.blob_inertia, "blob_inertia.sql", ["cluster_points"], 1, 6),
    (meta.name_unit_top_values, "name_unit_top_values.sql", ["series_meta"], 4, 9),
    (readings.series_positions, "series_positions.sql", READINGS, 2, 9),
    (readings.series_moving_average, "series_moving_average.sql", READINGS, 2, 6),
    (readings.series_trend, "series_trend.sql", READINGS, 1, 6),
    (readings.series_detrended, "series_detrended.sql", READINGS, 2, 6),
    (readings.series_autocorrelation, "series_autocorrelation.sql", READINGS, 2, 9),
    (readings.series_anomalies, "series_anomalies.sql", READINGS, 2, 6),
    (readings.series_summary, "series_summary.sql", READINGS, 1, 6),
    (readings.series_histogram, "series_histogram.sql", READINGS, 2, 6),
    (readings.late_arrivals, "late_arrivals.sql", READINGS, 1, 6),
    (readings.readings_load, "current_points.sql", ["readings", "series_meta"], 2, 9),
    (uploads.upload_catalog_merge, "current_uploads.sql", ["uploads"], 1, 9),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql, tables, key_len, digits", CASES, ids=[c[1][:-4] for c in CASES])
def test_query_matches_sql(spark, scale, query, sql, tables, key_len, digits):
    base = data_dir(scale)
    got = query(spark, base).collect()
    want = duckdb_rows((SQL / sql).read_text(), base, tables)
    assert_same_rows(got, want, key_len, digits=digits, rel=1e-7)
