"""Stored models come back equal, and a stream scores with one, once per row, across restarts."""

from __future__ import annotations

import math

import pytest

from tessera.models import load_model, save_model
from tessera.operators.clustering import fit_kmeans
from tessera.operators.naive_bayes import fit_naive_bayes
from tessera.operators.pca import fit_pca
from tessera.operators.regression import fit_ols, fit_polynomial
from tessera.operators.tree import fit_tree
from tessera.streaming.scoring import start_scoring_stream, stream_rows

# Measurements made up for the test.
ROWS = [(i, i % 7 + 0.1 * (i % 3), (i * i) % 11 / 3, "ab"[i % 7 > 3]) for i in range(60)]
SCHEMA = "id bigint, x double, y double, label string"


@pytest.mark.parametrize("fit", [
    lambda df: fit_naive_bayes(df, ["x", "y"], "label"), lambda df: fit_tree(df, ["x", "y"], "label"),
    lambda df: fit_pca(df, ["x", "y"]), lambda df: fit_kmeans(df, ["x", "y"], "id", 3),
    lambda df: fit_ols(df, ["x"], "y"), lambda df: fit_polynomial(df, "x", "y", 2)])
def test_round_trip(spark, tmp_path, fit):
    model = fit(spark.createDataFrame(ROWS, SCHEMA))
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


def test_only_models_are_stored(spark, tmp_path):
    with pytest.raises(TypeError):
        save_model(spark, {"a": 1}, str(tmp_path / "model"))


def test_stream_scores_each_row_once(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = fit_naive_bayes(df, ["x", "y"], "label")
    save_model(spark, model, str(tmp_path / "model"))
    odd = [(100, 1.0, None, "a"), (101, math.nan, 1.0, "a"), (102, 2.0, 1.0, None), (103, math.inf, 1.0, "b")]
    waves = [ROWS[:30] + odd, ROWS[20:] + odd, ROWS[:5]]
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).repartition(3).write.mode("append").parquet(str(tmp_path / "in"))
        start_scoring_stream(spark, stream_rows(spark, str(tmp_path / "in"), SCHEMA, 2), str(tmp_path / "model"), "id",
                             str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    got = {r.id: (r.predicted, r.prob) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(got) == len(ROWS) + 1
    wanted = model.probabilities(spark.createDataFrame([*ROWS, odd[2]], SCHEMA), ["id"], "label").collect()
    best = {}
    for r in wanted:
        best[r.id] = max(best.get(r.id, (0.0, "")), (r.prob, r.label))
    assert {k: (label, pytest.approx(prob)) for k, (prob, label) in best.items()} == got
