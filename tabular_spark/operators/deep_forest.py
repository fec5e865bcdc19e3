"""Random forests of unlimited depth, for tables with few features.

Deep trees have about as many nodes as rows, too many to gather on the driver or to count level by level across a cluster.
But rows that fall into the same bin of every feature are alike to a tree. They are counted once, in Spark; each tree then
grows from these counts in a task of its own and votes on the scored rows there, so no tree ever leaves its task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_spark.session import checkpoint_root

BINS = 32


def bin_edges(df: DataFrame, features: Sequence[str], bins: int = BINS) -> dict[str, list[float]]:
    """Upper edges of all bins but the last: every value of a feature that has at most ``bins``, else its quantiles."""
    value = {f: F.col(f).cast("double") for f in features}
    few = reduce(DataFrame.union, [df.select(F.lit(f).alias("feature"), value[f].alias("value")).dropna().distinct().limit(bins + 1)
                                   for f in features]).collect()
    quantiles = df.agg(*[F.percentile_approx(value[f], [i / bins for i in range(1, bins)]).alias(f) for f in features]).first()
    edges = {}
    for f in features:
        values = sorted(r.value for r in few if r.feature == f)
        edges[f] = values if len(values) <= bins else sorted(set(quantiles[f]))
    return edges


def bin_number(feature: str, edges: list[float]) -> Column:
    """Number of the bin of a value; missing ones are in the last."""
    value = F.coalesce(F.col(feature).cast("double"), F.lit(float("nan")))
    return F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge < value)).cast("tinyint")


def grow_tree(bins: np.ndarray, ones: np.ndarray, zeros: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Share of ones in the leaf of each row of ``bins``, in a Gini tree of a bootstrap sample of so many ones and zeros.

    Each node may choose between splits of a few features, as many as the root of their number. All nodes of a level are
    split at once.
    """
    n_features, width = bins.shape[1], int(bins.max(initial=0)) + 1
    ones, zeros = rng.poisson(ones).astype(float), rng.poisson(zeros).astype(float)
    share = np.zeros(len(bins))
    rows, node, nodes = np.arange(len(bins)), np.zeros(len(bins), np.int64), 1
    while nodes:
        one, zero = np.bincount(node, ones[rows], nodes), np.bincount(node, zeros[rows], nodes)
        total = one + zero
        share[rows] = np.divide(one, total, out=np.zeros(nodes), where=total > 0)[node]
        # Within a node, the split with the least p * (1 - p) left in its parts has the greatest gain.
        best = np.divide(one * zero, total, out=np.zeros(nodes), where=total > 0) * (1 - 1e-12)
        feature, last = np.full(nodes, -1), np.zeros(nodes, np.int64)
        tried = np.argsort(rng.random((nodes, n_features)), axis=1)[:, :math.ceil(math.sqrt(n_features))]
        for some in tried.T:
            at = node * width + bins[rows, some[node]]
            left_one, left_zero = (np.bincount(at, w[rows], nodes * width).reshape(nodes, width).cumsum(axis=1) for w in (ones, zeros))
            left = left_one + left_zero
            right = total[:, None] - left
            parted = (left > 0) & (right > 0)
            rest = np.full(left.shape, np.inf)
            rest[parted] = (left_one * left_zero)[parted] / left[parted] + (
                (one[:, None] - left_one) * (zero[:, None] - left_zero))[parted] / right[parted]
            place = rest.argmin(axis=1)
            found = rest[np.arange(nodes), place]
            better = found < best
            best[better], feature[better], last[better] = found[better], some[better], place[better]
        going = feature[node] >= 0
        rows, node = rows[going], node[going]
        child = 2 * node + (bins[rows, feature[node]] > last[node])
        number = np.cumsum(np.bincount(child, minlength=2 * nodes) > 0) - 1
        node, nodes = number[child], int(number[-1]) + 1 if len(child) else 0
    return share


def forest_scores(train: DataFrame, scored: DataFrame, features: Sequence[str], label: str, trees: int = 100, seed: int = 7) -> DataFrame:
    """Adds ``score`` to ``scored``: the share of ones that a forest learned from ``train`` expects, on average over its trees."""
    checkpoint_root(train.sparkSession)
    features = list(features)
    edges = bin_edges(train, features)
    bins = F.array(*[bin_number(f, edges[f]) for f in features]).alias("bins")
    binned = scored.select("*", bins)
    known = train.select(bins, F.col(label).cast("long").alias("one"), F.lit(False).alias("asked"))
    cells = known.union(binned.select("bins", F.lit(None), F.lit(True))).groupBy("bins").agg(
        F.coalesce(F.sum("one"), F.lit(0)).alias("ones"), F.count_if(F.col("one") == 0).alias("zeros"), F.max("asked").alias("asked")).checkpoint()

    def vote(group: pa.Table) -> pa.Table:
        group = group.sort_by("cell")
        codes = group["bins"].combine_chunks().flatten().to_numpy().reshape(len(group), len(features))
        rng = np.random.default_rng([seed, group["tree"][0].as_py()])
        share = grow_tree(codes, group["ones"].to_numpy(), group["zeros"].to_numpy(), rng)
        return pa.table({"bins": group["bins"].cast(pa.list_(pa.int8())), "share": share}).filter(group["asked"])

    # Sorted by a hash of the bins, so that a tree doesn't depend on how its rows arrive.
    each = cells.withColumn("cell", F.xxhash64("bins")).crossJoin(F.broadcast(train.sparkSession.range(trees).withColumnRenamed("id", "tree")))
    # A given number of partitions, since few bytes would be put together in few tasks.
    votes = each.repartition(trees, "tree").groupBy("tree").applyInArrow(vote, "bins array<tinyint>, share double")
    scores = votes.groupBy("bins").agg(F.avg("share").alias("score"))
    return binned.join(scores, "bins").drop("bins")
