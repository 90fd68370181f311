"""Exact k-nearest-neighbour join and voting without comparing every pair.

Training rows are first reduced per location: rows with identical features are at the
same distance from every query, so only the ``k`` smallest keys of each location can
ever be chosen (ties go to the smaller key). What is left is divided into cells of about
``CELL_ROWS`` near rows. Every query is first searched in its nearest cell. Its k-th distance
there limits which other cells can hold nearer rows, and only those are searched next.
Within a cell a tree of bounding boxes skips whatever is too far away, so the compared pairs
grow with the number of queries, whatever the number of features and however far outliers lie.

Queries of a cell that has many are cut into parts, each searched by a task of its own.
Neither training rows nor queries are gathered on the driver, except for a sample of at most
``SAMPLE_ROWS`` training rows that decides where cells lie. It has no influence on results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import is_finite
from tessera.operators.box_tree import SLACK, TIE_DECIMALS, BoxTree, squared_gap
from tessera.session import ensure_checkpoint_dir

# Training rows that a cell should hold; with more than MAX_CELLS times as many, cells get larger.
CELL_ROWS = 50_000
MAX_CELLS = 4096
SAMPLE_ROWS = 100_000
# Fewest queries that are worth a copy of their cell.
PART_QUERIES = 4096
LEAF_ROWS = 32


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in columns])


def _divide(train: DataFrame, columns: list[str], n_rows: int) -> DataFrame:
    """Add ``cell``, a number that near rows share."""
    n_cells = min(MAX_CELLS, -(-n_rows // CELL_ROWS))
    if n_cells == 1:
        return train.withColumn("cell", F.lit(0))
    share = min(1.0, SAMPLE_ROWS / 2 / n_rows)
    sample = train.select(*columns).sample(share, seed=42).limit(SAMPLE_ROWS).toPandas().to_numpy()
    tree = BoxTree(sample, -(-len(sample) // n_cells))

    @F.pandas_udf("int")
    def cell(points: pd.DataFrame) -> pd.Series:
        values = points.to_numpy()
        return pd.Series(np.concatenate([tree.leaf_of(values[i:i + LEAF_ROWS * 128])
                                         for i in range(0, len(values), LEAF_ROWS * 128)]))

    return train.withColumn("cell", cell(F.struct(*columns)))


def _cells_to_search(boxes: pd.DataFrame, d: int, nearest: bool) -> Column:
    """The cell nearest to ``point``, or the other ones that come within ``reach`` of it."""
    low, high = boxes.iloc[:, 1:d + 1].to_numpy(), boxes.iloc[:, d + 1:2 * d + 1].to_numpy()
    numbers = boxes["cell"].to_numpy()

    @F.pandas_udf("array<int>")
    def cells(points: pd.DataFrame, reach: pd.Series) -> pd.Series:
        found = []
        for point, limit in zip(points.to_numpy(), reach.to_numpy()):
            gap = squared_gap(point, low, high)
            home = gap.argmin()
            if nearest:
                found.append(numbers[[home]])
            else:
                near = gap <= limit * (1 + SLACK) + SLACK
                near[home] = False
                found.append(numbers[near])
        return pd.Series(found)

    return cells


def _search(train: DataFrame, queries: DataFrame, t_cols: list[str], q_cols: list[str], k: int,
            carry: list[str], sizes: dict[int, int]) -> DataFrame:
    """The k nearest rows of each query (features, reach, cell) among those of its cell."""
    counts = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}  # at most MAX_CELLS
    # A cell is copied for each part of its queries, so parts grow with the cell.
    parts = [(c, -(-n // max(PART_QUERIES, sizes[c] // 4))) for c, n in counts.items()]
    # A table for each side, as a co-group can't tell apart columns that both sides share.
    q_parts, t_parts = (train.sparkSession.createDataFrame(parts, "cell int, parts int") for _ in range(2))
    asked = queries.join(q_parts, "cell").withColumn("part", F.pmod(F.xxhash64(*q_cols), F.col("parts")).cast("int"))
    copies = train.join(t_parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    types = dict(train.dtypes)
    schema = ", ".join([*(f"{c} double" for c in q_cols), "_d2 double", f"train_id {types['train_id']}",
                        *(f"`{c}` {types[c]}" for c in carry)])

    def nearest(rows: pa.Table, points: pa.Table) -> pa.Table:
        kept = rows.select(["train_id", *carry])
        if not len(rows) or not len(points):
            return pa.table({**{c: pa.array([], pa.float64()) for c in [*q_cols, "_d2"]},
                             **{c: kept[c].slice(0, 0) for c in kept.column_names}})
        key = pa.table({"id": rows["train_id"]})
        while any(pa.types.is_struct(f.type) for f in key.schema):
            key = key.flatten()
        key = key.rename_columns([str(i) for i in range(key.num_columns)])
        by_id = pc.sort_indices(key, [(c, "ascending") for c in key.column_names], null_placement="at_start")
        places = _matrix(points, q_cols)
        tree = BoxTree(_matrix(rows, t_cols)[by_id.to_numpy()], max(LEAF_ROWS, k))
        dist, index = tree.nearest(places, k, points["reach"].to_numpy())
        query, rank = np.nonzero(np.isfinite(dist))
        chosen = kept.take(by_id.take(pa.array(index[query, rank])))
        return pa.table({**{c: places[query, i] for i, c in enumerate(q_cols)}, "_d2": dist[query, rank],
                         **{c: chosen[c] for c in chosen.column_names}})

    return (copies.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part"))
            .applyInArrow(nearest, schema))


def knn_join(train: DataFrame, queries: DataFrame, features: list[str], k: int,
             train_key: str, query_key: str, carry: list[str] = (), exclude_self: bool = False) -> DataFrame:
    """The k nearest training rows of every query by Euclidean distance.

    Ties go to the smaller training key; with fewer than k training rows all are
    returned. With ``exclude_self`` a query never matches the training row of the same
    key. ``carry`` columns of the training rows (labels) come along. Rows on either side with
    a feature that is missing or not finite are left out.

    Queries at the same location have the same neighbours, so the search runs once per
    distinct query location and the answers are joined back to the queries (a location
    shared by many queries is a skewed join key, which adaptive execution splits). With
    ``exclude_self`` each location fetches k + 1 neighbours and every query drops its own.
    Output: query_id, rank (1..k), train_id, distance, carry...
    """
    carry = list(carry)
    search_k = k + 1 if exclude_self else k
    t_cols, q_cols = ([f"{side}{i}" for i in range(len(features))] for side in ("_t", "_q"))

    def places(df: DataFrame, key: str, out: str, columns: list[str], extra: list[str]) -> DataFrame:
        # Adding zero turns -0.0 into 0.0, so that both are one location.
        df = df.select(F.col(key).alias(out), *extra,
                       *((F.col(f).cast("double") + F.lit(0.0)).alias(c) for f, c in zip(features, columns)))
        for c in columns:
            df = df.where(is_finite(F.col(c)))
        return df

    ensure_checkpoint_dir(train.sparkSession)
    same_place = Window.partitionBy(*t_cols).orderBy("train_id")
    rows = (places(train, train_key, "train_id", t_cols, carry)
            .withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= search_k).drop("_n").persist())
    asked = places(queries, query_key, "query_id", q_cols, [])
    points = asked.select(*q_cols).distinct().withColumn("reach", F.lit(float("inf")))

    divided = _divide(rows, t_cols, max(1, rows.count()))
    boxes = divided.groupBy("cell").agg(*(F.min(c) for c in t_cols), *(F.max(c) for c in t_cols),
                                        F.count("*").alias("n")).toPandas()  # at most MAX_CELLS rows
    sizes = dict(zip(boxes["cell"].tolist(), boxes["n"].tolist()))
    order = [F.round("_d2", TIE_DECIMALS), F.col("train_id")]
    best = Window.partitionBy(*q_cols).orderBy(*order)
    if len(boxes) < 2:
        found = _search(divided, points.withColumn("cell", F.lit(0)), t_cols, q_cols, search_k, carry, sizes or {0: 0})
    else:
        def routed(df: DataFrame, nearest: bool) -> DataFrame:
            cells = _cells_to_search(boxes, len(features), nearest)
            return df.withColumn("cell", F.explode(cells(F.struct(*q_cols), "reach"))).checkpoint()

        first = _search(divided, routed(points, True), t_cols, q_cols, search_k, carry, sizes).checkpoint()
        reach = first.groupBy(*q_cols).agg(F.when(F.count("*") >= search_k, F.max("_d2"))
                                           .otherwise(float("inf")).alias("reach"))
        found = first.unionByName(_search(divided, routed(reach, False), t_cols, q_cols, search_k, carry, sizes))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search_k).checkpoint()
    rows.unpersist()
    joined = asked.join(found, q_cols)
    if exclude_self:
        joined = joined.where(F.col("train_id") != F.col("query_id"))
        joined = (joined.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("rank")))
                  .where(F.col("rank") <= k))
    return joined.select("query_id", F.col("rank").cast("int"), "train_id",
                         F.sqrt("_d2").alias("distance"), *carry)


def vote(neighbours: DataFrame, label: str, query: str = "query_id", out: str = "predicted",
         by: list[str] = ()) -> DataFrame:
    """Majority label among each query's neighbours; a tie goes to the tied label whose
    best-ranked neighbour has the lowest rank. Output: by..., query, out."""
    tally = neighbours.groupBy(*by, query, label).agg(F.count(F.lit(1)).alias("_v"),
                                                      F.min("rank").alias("_best"))
    w = Window.partitionBy(*by, query).orderBy(F.col("_v").desc(), F.col("_best").asc())
    return (tally.withColumn("_p", F.row_number().over(w)).where(F.col("_p") == 1)
            .select(*by, query, F.col(label).alias(out)))


def sweep_accuracy(neighbours: DataFrame, actual: DataFrame, label: str, ks: list[int],
                   n_train: int, query: str = "query_id") -> DataFrame:
    """Voting accuracy for each k in ``ks`` not above ``n_train``, from one neighbour join.

    ``neighbours`` holds at least max(ks) ranks per query; ``actual`` maps each query
    key to its true label. Output: k, n_test, n_correct, accuracy.
    """
    valid = [kk for kk in ks if kk <= n_train]
    ks_col = F.array(*[F.lit(kk) for kk in valid])
    exploded = neighbours.select("*", F.explode(ks_col).alias("k")).where(F.col("rank") <= F.col("k"))
    votes = vote(exploded, label, query, "predicted", by=["k"])
    truth = actual.select(F.col(query), F.col(label).alias("_actual"))
    scored = votes.join(truth, query)
    n_test = actual.count()
    per_k = scored.groupBy("k").agg(F.count_if(F.col("_actual") == F.col("predicted")).alias("n_correct"))
    grid = neighbours.sparkSession.createDataFrame([(kk,) for kk in valid], "k int")
    return (grid.join(per_k, "k", "left")
            .select(F.col("k").cast("int"), F.lit(n_test).cast("long").alias("n_test"),
                    F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                    (F.coalesce("n_correct", F.lit(0)) / F.lit(max(n_test, 1))).alias("accuracy")))
