"""Physical plans of the jobs: no Python evaluation, no sort-based aggregation, pushed filters."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tessera.plans import clusters, demand, flowers, meta, readings, samples, uploads

JOBS = [
    flowers.usable_flowers, flowers.standardised_flowers, flowers.species_means, flowers.flower_profile,
    flowers.nb_probabilities, flowers.tree_predictions, flowers.knn_predictions, flowers.flower_split,
    demand.demand_summary, demand.demand_correlations, demand.demand_gram, demand.demand_minmax,
    samples.line_residuals, samples.residual_qq, samples.sample_powers,
    clusters.assigned_blobs, clusters.blob_label_silhouette, clusters.point_scatter, meta.name_unit_top_values,
    readings.series_positions, readings.series_moving_average, readings.series_autocorrelation,
    readings.series_summary, readings.series_quantiles, readings.series_histogram, readings.late_arrivals,
    readings.series_analysis, uploads.upload_cells, uploads.numeric_cells, uploads.upload_column_kinds,
    uploads.preview_rows, uploads.upload_numeric_profile, uploads.upload_correlations, uploads.upload_histogram,
]

FILTERED = [flowers.usable_flowers, clusters.assigned_blobs, readings.series_positions, samples.sample_powers]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_hashes(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", FILTERED, ids=[j.__name__ for j in FILTERED])
def test_filters_reach_the_scan(spark, capsys, job):
    plan = _plan(job(spark, data_dir("sf0.001")), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(line != "PushedFilters: []" for line in pushed)
