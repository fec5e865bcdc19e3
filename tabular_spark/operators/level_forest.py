"""Random forests of limited depth that tell two classes apart, on tables of any size.

Rows that fall into the same bin of every feature are alike to a tree, so they are counted once and drawn together. All trees
grow by a level at a time: tasks count the ones and zeros that each bin has below each node, Spark adds them up, and only
these sums reach the driver, whose number doesn't depend on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_spark.operators.deep_forest import BINS, bin_number
from tabular_spark.session import checkpoint_root

TRACKED = 1000  # values of a feature that are counted to see whether it has few


def value_edges(df: DataFrame, features: Sequence[str], bins: int = BINS) -> list[list[float]]:
    """Upper edges of all bins but the last, from one pass: every value of a feature that has at most ``bins``, else quantiles."""
    sketches = []
    for i, f in enumerate(features):
        value = F.col(f).cast("double")
        sketches += [F.percentile_approx(value, [i / bins for i in range(1, bins)]).alias(f"quantiles{i}"),
                     F.approx_count_distinct(value).alias(f"size{i}"),
                     F.expr(f"approx_top_k(CAST(`{f}` AS DOUBLE), {bins + 1}, {TRACKED})").alias(f"values{i}")]
    found, edges = df.agg(*sketches).first(), []
    for i in range(len(features)):
        values = sorted(x.item for x in found[f"values{i}"])
        # The counted values are all there are unless there are more than can be tracked.
        few = found[f"size{i}"] < TRACKED / 4 and len(values) <= bins
        edges.append(values if few else sorted(set(found[f"quantiles{i}"])))
    return edges


def _codes(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("bins").flatten().to_numpy().reshape(len(batch), width)


class LevelForest:
    """Trees as arrays: the children of node ``i`` are ``2 i + 1``, up to the bin ``last`` of ``feature``, and ``2 i + 2``.

    A node that isn't split sends all its rows to the first child, which has its ``share`` of ones.
    """

    def __init__(self, features: Sequence[str], edges: list[list[float]], trees: int, depth: int):
        self.features, self.edges, self.depth = list(features), edges, depth
        nodes = 2 ** (depth + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.last = np.full((trees, nodes), 127)
        self.share = np.zeros((trees, nodes))

    def bins(self):
        return F.array(*[bin_number(f, e) for f, e in zip(self.features, self.edges)]).alias("bins")

    def nodes(self, tree: int, codes: np.ndarray, level: int) -> np.ndarray:
        """Where the rows with these bins are at a level of a tree."""
        start, flat, node = np.arange(len(codes)) * codes.shape[1], codes.ravel(), np.zeros(len(codes), np.int64)
        for _ in range(level):
            node = 2 * node + 1 + (flat[start + self.feature[tree][node]] > self.last[tree][node])
        return node

    def score(self, df: DataFrame) -> DataFrame:
        """Adds ``score``: the share of ones that the trees expect on average."""
        width = len(self.features)

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, total = _codes(batch, width), np.zeros(len(batch))
                for tree, share in enumerate(self.share):
                    total += share[self.nodes(tree, codes, self.depth)]
                kept = batch.drop_columns(["bins"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(total / len(self.share))], [*kept.schema.names, "score"])

        schema = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
        return df.select("*", self.bins()).mapInArrow(vote, f"{schema}, score double")


def _entropy(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Entropy of groups with so many ones and zeros, times their size."""
    total = ones + zeros
    return -sum(np.where(part > 0, part * np.log2(np.maximum(part, 1) / np.maximum(total, 1)), 0) for part in (ones, zeros))


def _drawn_bins(forest: LevelForest, cells: DataFrame, level: int, tried: np.ndarray, seed: int) -> np.ndarray:
    """Zeros and ones in each tree's bootstrap sample by node of a level, feature tried there and bin."""
    (trees, nodes, n_tried), width, first = tried.shape, len(forest.features), 2 ** level - 1
    shape = (trees, 2, n_tried, nodes, BINS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), np.zeros(shape)
        # Seeded alike at every level, so that a tree keeps its sample.
        draws = [np.random.default_rng([seed, part, tree]) for tree in range(trees)]
        for batch in batches:
            codes, sizes = _codes(batch, width), [batch.column(name).to_numpy() for name in ("zeros", "ones")]
            start, flat = np.arange(len(codes)) * width, codes.ravel()
            for tree, draw in enumerate(draws):
                node = forest.nodes(tree, codes, level) - first
                drawn = [draw.poisson(size) for size in sizes]
                for i in range(n_tried):
                    at = node * (BINS + 1) + flat[start + tried[tree, node, i]]
                    for label in (0, 1):
                        total[tree, label, i] += np.bincount(at, drawn[label], nodes * (BINS + 1)).reshape(nodes, BINS + 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total.ravel()[at]})

    sums = cells.mapInArrow(count, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(shape)
    found.ravel()[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return found


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 100, depth: int = 5, seed: int = 17) -> LevelForest:
    """Entropy trees on bootstrap samples of ``train``, in which ``label`` is 0 or 1 and ``features`` are filled.

    Each node may choose between splits of a few features, as many as the root of their number.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    forest = LevelForest(features, value_edges(train, features), trees, depth)
    cells = (train.select(forest.bins(), F.col(label).alias("one")).groupBy("bins")
             .agg(F.count_if(F.col("one") == 0).alias("zeros"), F.count_if(F.col("one") == 1).alias("ones"))
             .repartition(spark.sparkContext.defaultParallelism, "bins").sortWithinPartitions("bins").checkpoint())
    rng = np.random.default_rng(seed)
    split = np.ones((trees, 1), bool)  # whether the nodes of the level may be split
    for level in range(depth):
        first, nodes = 2 ** level - 1, 2 ** level
        tried = np.argsort(rng.random((trees, nodes, len(features))), axis=2)[:, :, :math.ceil(math.sqrt(len(features)))]
        zeros, ones = np.moveaxis(_drawn_bins(forest, cells, level, tried, seed).cumsum(axis=-1), 1, 0)
        zeros, ones = (np.moveaxis(x, 1, 2).reshape(trees, nodes, -1) for x in (zeros, ones))  # by feature tried and bin
        all_zeros, all_ones = zeros[..., -1:], ones[..., -1:]
        gain = _entropy(all_ones, all_zeros) - _entropy(ones, zeros) - _entropy(all_ones - ones, all_zeros - zeros)
        best = gain.argmax(axis=2)
        pick = lambda x: np.take_along_axis(x, best[..., None], axis=2)[..., 0]
        split &= pick(gain) > 1e-9 * (all_ones + all_zeros)[..., 0]
        at = slice(first, first + nodes)
        forest.feature[:, at] = np.take_along_axis(tried, best[..., None] // (BINS + 1), axis=2)[..., 0]
        forest.last[:, at] = np.where(split, best % (BINS + 1), 127)
        own = (all_ones / np.maximum(all_ones + all_zeros, 1))[..., 0]
        left, right = pick(ones) / np.maximum(pick(ones + zeros), 1), pick(all_ones - ones) / np.maximum(pick(all_ones - ones + all_zeros - zeros), 1)
        below = np.stack([np.where(split, left, own), np.where(split, right, own)], axis=2).reshape(trees, -1)
        forest.share[:, first + nodes:first + 3 * nodes] = below
        split = np.repeat(split, 2, axis=1)
    return forest
