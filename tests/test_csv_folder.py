"""A folder of CSV files with different headers, made up for the tests."""

from __future__ import annotations

import random

import pytest

from tessera.plans.csv_files import csv_folder_holdout


def write(folder, number, text):
    path = folder / f"upload={number}"
    path.mkdir(parents=True)
    (path / "part.csv").write_bytes(text.encode())


def test_classifiers_on_later_files(spark, tmp_path):
    draw = random.Random(3)

    def records(n):
        return [(label, draw.gauss(5 * (label == "far"), 0.5), draw.gauss(0, 1)) for _ in range(n) for label in ("far", "near")]

    write(tmp_path / "in", 1, "y,x,label\n" + "".join(f"{y},{x},{label}\n" for label, x, y in records(40)))
    write(tmp_path / "in", 2, "label,x,y\n" + "".join(f"{label},{x},{y}\n" for label, x, y in records(15)) + "near,n/a,1\n,1,1\n")
    write(tmp_path / "in", 3, "label,x\nfar,1\n")
    files = spark.createDataFrame([(1, True), (2, False), (3, False)], "upload int, is_train boolean")
    got = csv_folder_holdout(spark, str(tmp_path / "in"), files, ["x", "y"], "label", str(tmp_path / "out"))
    rows = {(r.classifier, r.actual, r.predicted): r.n for r in got.collect()}
    assert rows == {(c, a, p): 15 * (a == p) for c in ("naive_bayes", "tree", "knn") for a in ("far", "near")
                    for p in ("far", "near")}
    assert [r.upload for r in spark.read.parquet(f"{tmp_path}/out/left_out").collect()] == [3]
    assert spark.read.parquet(f"{tmp_path}/out/knn/report").count() == 2
    one = csv_folder_holdout(spark, str(tmp_path / "in"), files.where("not is_train"), ["x", "y"], "label",
                             str(tmp_path / "none"))
    assert one.collect() == []
