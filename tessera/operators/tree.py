"""Entropy decision tree grown one level at a time.

Each level is one pass over the persisted rows: rows find their node from the tree so
far (a nested column expression, so lineage stays flat), then class counts per
(node, feature, value) are aggregated, only the lowest distinct values per node and
feature are kept by a group limit, and every candidate threshold is scored with column
arithmetic. The driver keeps only the node table (at most 2^(depth+1) - 1 nodes).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.profile import to_long
from tessera.session import ensure_checkpoint_dir

GAIN_TOLERANCE = 1e-12


@dataclass
class Node:
    node_id: int
    depth: int
    n_rows: int
    counts: dict[str, int]
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def label(self) -> str:
        return min(self.counts, key=lambda c: (-self.counts[c], c))


@dataclass
class TreeModel:
    features: tuple[str, ...]
    nodes: dict[int, Node] = field(default_factory=dict)

    def leaf_expr(self, node_id: int = 1) -> Column:
        """Leaf node_id reached by a row: left when x <= threshold, else right."""
        node = self.nodes[node_id]
        if node.is_leaf:
            return F.lit(node_id).cast("long")
        return F.when(F.col(node.feature) <= F.lit(node.threshold), self.leaf_expr(2 * node_id)).otherwise(
            self.leaf_expr(2 * node_id + 1))

    def label_expr(self, leaf: Column) -> Column:
        expr = F.lit(None).cast("string")
        for node in self.nodes.values():
            if node.is_leaf:
                expr = F.when(leaf == node.node_id, F.lit(node.label)).otherwise(expr)
        return expr

    def predict(self, df: DataFrame, leaf_out: str = "leaf", out: str = "predicted") -> DataFrame:
        with_leaf = df.withColumn(leaf_out, self.leaf_expr())
        return with_leaf.withColumn(out, self.label_expr(F.col(leaf_out)))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(n.node_id, n.depth, n.n_rows, n.feature, n.threshold, n.gain, n.label if n.is_leaf else None)
                for n in sorted(self.nodes.values(), key=lambda n: n.node_id)]
        return spark.createDataFrame(rows, "node_id long, depth int, n_rows long, feature string, "
                                           "threshold double, gain double, label string")


def _entropy(counts: list[Column], total: Column) -> Column:
    """Entropy in bits from class-count columns: log2(n) - sum(c log2 c) / n, 0 for n = 0."""
    s = F.lit(0.0)
    for c in counts:
        s = s + F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))
    return F.when(total > 0, F.log2(total) - s / total).otherwise(F.lit(0.0))


def _lowest_candidates(long: DataFrame, node_col: str, classes: list[str], label: str,
                       candidates: int) -> DataFrame:
    """Midpoints between the lowest ``candidates`` + 1 distinct values of each node and feature.

    ``row_number() <= candidates + 1`` is planned as a group limit that also runs before
    the shuffle. Output: node, feature, threshold, l0.. (class counts at or below it).
    """
    counts = long.groupBy(node_col, "feature", "value").agg(
        *[F.count_if(F.col(label) == F.lit(c)).alias(f"k{j}") for j, c in enumerate(classes)])
    w = Window.partitionBy(node_col, "feature").orderBy("value")
    low = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= candidates + 1)
    cum = Window.partitionBy(node_col, "feature").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    low = low.select(node_col, "feature", "_r", "value",
                     F.lead("value").over(w).alias("_next"),
                     *[F.sum(f"k{j}").over(cum).alias(f"l{j}") for j in range(len(classes))])
    return low.where(F.col("_next").isNotNull() & (F.col("_r") <= candidates)).select(
        node_col, "feature", ((F.col("value") + F.col("_next")) / 2).alias("threshold"),
        *[f"l{j}" for j in range(len(classes))])


def _quantile_candidates(long: DataFrame, node_col: str, classes: list[str], label: str,
                         candidates: int, accuracy: int = 10_000) -> DataFrame:
    """Midpoints between ``candidates`` rank-spread values of each node and feature and the next larger ones.

    The values come from mergeable quantile sketches (a rank is off by at most one in ``accuracy``).
    They cut each feature's range into sections; the next larger value is the least of the
    sections above, and the class counts add up from below. Sections are aggregated map-side, so
    no node or feature is ever sorted in one task. The largest value has no candidate.
    Output: node, feature, value, threshold, l0.. (class counts at or below the threshold).
    """
    probs = [j / (candidates + 1) for j in range(1, candidates + 1)]
    spread = (long.groupBy(node_col, "feature")
              .agg(F.array_distinct(F.percentile_approx("value", probs, accuracy)).alias("_q")))
    # At most (open nodes x features) rows, bounded by the tree's depth, and joined on very few
    # distinct keys: broadcast, so no feature lands in a single task.
    section = F.size(F.filter("_q", lambda q: q < F.col("value"))).alias("_section")
    sections = (long.join(F.broadcast(spread), [node_col, "feature"]).groupBy(node_col, "feature", section)
                .agg(F.min("value").alias("_least"), F.first("_q").alias("_q"),
                     *[F.count_if(F.col(label) == F.lit(c)).alias(f"k{j}") for j, c in enumerate(classes)]))
    order = Window.partitionBy(node_col, "feature").orderBy("_section")
    below = order.rowsBetween(Window.unboundedPreceding, 0)
    # A section ends at its quantile, which is one of its values, so each quantile has a section.
    found = sections.select(node_col, "feature", F.get("_q", F.col("_section")).alias("value"),
                            F.lead("_least").over(order).alias("_next"),
                            *[F.sum(f"k{j}").over(below).alias(f"l{j}") for j in range(len(classes))])
    return found.where(F.col("_next").isNotNull()).select(
        node_col, "feature", "value", ((F.col("value") + F.col("_next")) / 2).alias("threshold"),
        *[f"l{j}" for j in range(len(classes))])


def best_splits(rows: DataFrame, node_col: str, features: list[str], label: str, classes: list[str],
                candidates: int = 20, mode: str = "lowest", candidates_path: str | None = None) -> DataFrame:
    """The best test x <= t per node among ``candidates`` thresholds per feature.

    ``mode="lowest"`` takes the midpoints between the lowest distinct values of each
    feature in the node (at most ``candidates``); ``mode="quantile"`` takes those after
    values spread by rank, so splits can fall anywhere in the range of a continuous feature.
    With ``candidates_path`` all candidates are appended to the table there first. gain = H(node) - (n_l H(l) + n_r H(r)) / n must exceed 1e-12;
    gains within 1e-12 of the best go to the earlier feature, then the lower t.
    Output: node, feature, threshold, gain, n_left, n_right; nodes without a
    qualifying test give no row.
    """
    fidx = {f: i for i, f in enumerate(features)}
    long = to_long(rows, features, ids=[node_col, label], name="feature", value="value")
    if mode == "lowest":
        found = _lowest_candidates(long, node_col, classes, label, candidates)
    elif mode == "quantile":
        found = _quantile_candidates(long.where(F.col("value").isNotNull()), node_col, classes, label, candidates)
    else:
        raise ValueError(f"unknown candidate mode {mode!r}")
    if candidates_path:
        found = found.checkpoint()  # what is written is what the splits follow from
        found.write.mode("append").parquet(candidates_path)
    totals = rows.groupBy(node_col).agg(
        *[F.count_if(F.col(label) == F.lit(c)).alias(f"t{j}") for j, c in enumerate(classes)])
    cand = found.join(totals, node_col)
    left = [F.col(f"l{j}") for j in range(len(classes))]
    tot = [F.col(f"t{j}") for j in range(len(classes))]
    right = [t - l for t, l in zip(tot, left)]
    n_l = sum(left[1:], left[0])
    n_t = sum(tot[1:], tot[0])
    n_r = n_t - n_l
    gain = _entropy(tot, n_t) - (n_l * _entropy(left, n_l) + n_r * _entropy(right, n_r)) / n_t
    fnum = F.element_at(F.create_map(*[x for f in features for x in (F.lit(f), F.lit(fidx[f]))]), F.col("feature"))
    scored = cand.select(node_col, "feature", fnum.alias("_f"), "threshold",
                         gain.alias("gain"), n_l.cast("long").alias("n_left"), n_r.cast("long").alias("n_right"))
    scored = scored.where(F.col("gain") > GAIN_TOLERANCE)
    best = scored.withColumn("_best", F.max("gain").over(Window.partitionBy(node_col)))
    near = best.where(F.col("gain") >= F.col("_best") - GAIN_TOLERANCE)
    pick = Window.partitionBy(node_col).orderBy("_f", "threshold")
    return (near.withColumn("_k", F.row_number().over(pick)).where(F.col("_k") == 1)
            .select(node_col, "feature", "threshold", "gain", "n_left", "n_right"))


def fit_tree(rows: DataFrame, features: list[str], label: str, max_depth: int = 4,
             min_rows: int = 5, candidates: int = 20, mode: str = "lowest",
             candidates_path: str | None = None) -> TreeModel:
    """Grow the tree level by level from node 1 (children 2i and 2i + 1).

    A node is a leaf when pure, at ``max_depth``, under ``min_rows`` rows, or without a
    qualifying split; thresholds are chosen, and written, as in ``best_splits``. ``rows`` should be persisted: each level reads it twice.
    """
    if candidates_path:
        ensure_checkpoint_dir(rows.sparkSession)
    model = TreeModel(tuple(features))
    classes = sorted(r[0] for r in rows.select(label).distinct().collect())
    open_ids = [1]
    depth = 0
    while open_ids:
        routed = rows.withColumn("_node", model.leaf_expr() if depth else F.lit(1).cast("long"))
        routed = routed.where(F.col("_node").isin(open_ids))
        stats = routed.groupBy("_node", label).agg(F.count(F.lit(1)).alias("c")).collect()
        by_node: dict[int, dict[str, int]] = {}
        for r in stats:
            by_node.setdefault(r["_node"], {})[r[label]] = r["c"]
        splittable = []
        for nid in open_ids:
            counts = by_node.get(nid, {})
            node = Node(nid, depth, sum(counts.values()), counts)
            model.nodes[nid] = node
            if len(counts) > 1 and depth < max_depth and node.n_rows >= min_rows:
                splittable.append(nid)
        next_ids = []
        if splittable:
            found = best_splits(routed.where(F.col("_node").isin(splittable)), "_node", features, label,
                                classes, candidates, mode, candidates_path).collect()
            for r in found:
                node = model.nodes[r["_node"]]
                node.feature, node.threshold, node.gain = r["feature"], float(r["threshold"]), float(r["gain"])
                next_ids += [2 * node.node_id, 2 * node.node_id + 1]
        # Leaves must exist in the table before the next level routes rows through them.
        for nid in next_ids:
            model.nodes[nid] = Node(nid, depth + 1, 0, {})
        open_ids = sorted(next_ids)
        depth += 1
    return model
