"""Storing fitted models and loading them again.

A model is a small object of names and numbers. It is stored as one row of a Parquet table, so it
can lie wherever Spark writes, and numbers come back exactly as they were.
"""

from __future__ import annotations

import json
from dataclasses import fields, is_dataclass
from typing import Any

from pyspark.sql import SparkSession

from tessera.operators.clustering import KMeansModel
from tessera.operators.naive_bayes import NaiveBayesModel
from tessera.operators.pca import PcaModel
from tessera.operators.prepare import Scaler
from tessera.operators.regression import LinearModel, PolynomialModel
from tessera.operators.tree import Node, TreeModel

KINDS = {kind.__name__: kind for kind in (KMeansModel, LinearModel, NaiveBayesModel, Node, PcaModel, PolynomialModel,
                                       Scaler, TreeModel)}


def _plain(value: Any) -> Any:
    """``value`` in types that JSON has; tuples, dictionaries and models are marked as such."""
    if is_dataclass(value):
        return {"model": type(value).__name__, "parts": {f.name: _plain(getattr(value, f.name)) for f in fields(value)}}
    if isinstance(value, dict):
        return {"entries": [[_plain(k), _plain(v)] for k, v in value.items()]}
    if isinstance(value, tuple):
        return {"tuple": [_plain(v) for v in value]}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _restored(value: Any) -> Any:
    if isinstance(value, list):
        return [_restored(v) for v in value]
    if not isinstance(value, dict):
        return value
    if "model" in value:
        return KINDS[value["model"]](**{name: _restored(part) for name, part in value["parts"].items()})
    if "tuple" in value:
        return tuple(_restored(v) for v in value["tuple"])
    return {_restored(k): _restored(v) for k, v in value["entries"]}


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Store a fitted model as a new table at ``path``."""
    if type(model).__name__ not in KINDS:
        raise TypeError(f"{type(model).__name__} is not a model of this library")
    spark.createDataFrame([(type(model).__name__, json.dumps(_plain(model)))],
                          "kind string, model string").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Any:
    """The model stored at ``path``."""
    return _restored(json.loads(spark.read.parquet(path).first()["model"]))
