"""Jobs on the ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import is_finite
from tessera.operators.pca import fit_array_pca
from tessera.session import run_dir
from tessera.sources.tables import read_table

DIMENSIONS = 64


def embedding_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every complete vector's place on the two main components of all: vec_id, label, pc1, pc2.

    Complete vectors have 64 finite numbers. Writes the loadings and the explained variance below
    ``out_dir``; fails with fewer than 3 complete vectors.
    """
    out_dir = out_dir or run_dir(spark, "embedding-map")
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding", "label"]).where(
        (F.size("embedding") == DIMENSIONS) & F.forall("embedding", is_finite))
    model = fit_array_pca(vectors, "embedding", DIMENSIONS)
    model.loadings(spark).write.parquet(f"{out_dir}/components")
    model.variance(spark).write.parquet(f"{out_dir}/explained_variance")
    return vectors.select("vec_id", "label", *model.coordinates("embedding"))
