"""Column profiles and distribution summaries as Spark aggregates.

Wide tables are profiled in one pass: one ``agg`` holds an expression per
column (or per column pair), and the one-row result is turned long with
``inline`` so nothing is gathered on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_spark.functions.columns import normal_density
from tabular_spark.operators.ordering import quantiles


SERIES_TERMS = 14  # of the density's series


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, exact quartiles (interpolated at (n - 1) p), max."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])))
    stats = values.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    quartiles = quantiles(values, "v", [0.25, 0.5, 0.75], ["column_name"])
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(["q25", "q50", "q75"])], "max")


def describe_groups(df: DataFrame, cols: Sequence[str], by: str, size: int = 1024) -> DataFrame:
    """``describe`` for each value of ``by``, with quartiles estimated in one pass and bounded memory.

    Each task keeps a quantile sketch of about ``size`` values per column and group, and these are merged. A quartile is one of
    the values, and its rank is off by less than 1% of the rows. NaN counts as missing. A column without values in a
    group has a row with count 0.
    """
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = df.select(F.col(by), F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in cols])))
    stats = values.groupBy("column_name", by).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"), F.kll_sketch_agg_double("v", F.lit(size)).alias("sketch"))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)
                 for name, q in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items()]
    return stats.select("column_name", by, "count", "mean", "std", "min", *quartiles, "max")


def histogram(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histograms of each column over its own [min, max], last bin closed.

    Values are bucketed with ``floor`` against per-column bounds from one
    aggregate; empty bins are generated from the bin count, not from a join
    with the data.
    """
    bounds = df.agg(*[F.struct(F.min(c).cast("double").alias("a"), F.max(c).cast("double").alias("b"))
                      .alias(f"_r{i}") for i, c in enumerate(cols)])
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("v")) for c in cols])))
    long = long.filter(F.col("v").isNotNull())
    ranges = bounds.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_r{i}.a").alias("a"),
                                                       F.col(f"_r{i}.b").alias("b"))
                                              for i, c in enumerate(cols)])))
    ranges = ranges.filter(F.col("a").isNotNull()).withColumn("w", (F.col("b") - F.col("a")) / bins)
    # One row per column: the ranges table is bounded by the column count.
    binned = long.join(F.broadcast(ranges), "column_name").withColumn(
        "bin", F.when(F.col("w") == 0, 1).otherwise(
            F.least(F.floor((F.col("v") - F.col("a")) / F.col("w")) + 1, F.lit(bins))).cast("int"))
    # Division rounds; the edges as they are printed decide.
    low, high = F.col("a") + (F.col("bin") - 1) * F.col("w"), F.col("a") + F.col("bin") * F.col("w")
    binned = binned.withColumn("bin", F.when((F.col("bin") > 1) & (F.col("v") < low), F.col("bin") - 1)
                               .when((F.col("bin") < bins) & (F.col("v") >= high) & (F.col("w") > 0), F.col("bin") + 1)
                               .otherwise(F.col("bin")))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = ranges.select("column_name", "a", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("a") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("a") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_summary(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, mean, whiskers at the last values within 1.5 IQR, and the count beyond."""
    values = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    found = quantiles(values, "v", [0.25, 0.5, 0.75]).first()
    q1, med, q3 = found["quantiles"] if found else (None, None, None)
    reach = 1.5 * (q3 - q1) if found else None
    near_low, near_high = (F.col("v") >= F.lit(q1 - reach if found else None)), (F.col("v") <= F.lit(q3 + reach if found else None))
    return values.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("v").alias("mean"),
        *[F.lit(q).cast("double").alias(name) for name, q in (("q1", q1), ("median", med), ("q3", q3))],
        F.min(F.when(near_low, F.col("v"))).alias("lower_whisker"), F.max(F.when(near_high, F.col("v"))).alias("upper_whisker"),
        F.count_if(~near_low | ~near_high).cast("bigint").alias("n_outliers"))


def density_curve(df: DataFrame, col: str, points: int = 200, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max.

    Bandwidth h defaults to s * n^(-1/5). Values are summed by cells half a bandwidth wide: the bell curve around a value
    at distance t*h from its cell's middle is the sum over k of t^k / k! times the k-th Hermite function of the middle. So a
    cell ships ``SERIES_TERMS`` sums whatever it holds, and only cells meet the grid. As t is a quarter at most, what the series
    leaves out is below 1e-13 of a curve's peak.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL")
    stats = values.agg(F.count("*").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("a"), F.max("v").alias("b"))
    n, s, a, b = (stats.select(c).scalar() for c in "nsab")
    h = F.lit(float(bandwidth)) if bandwidth else s * F.pow(n.cast("double"), F.lit(-0.2))
    placed = values.where((n >= 2) & (s > 0)).select("v", h.alias("h"), F.floor((F.col("v") - a) / (h / 2)).alias("cell"))
    placed = placed.withColumn("middle", a + (F.col("cell") + 0.5) * F.col("h") / 2)
    t = (F.col("v") - F.col("middle")) / F.col("h")
    cells = placed.groupBy("middle", "h").agg(F.array(*[
        F.sum(F.pow(t, F.lit(k)) / math.factorial(k)) for k in range(SERIES_TERMS)]).alias("sums"))
    spread = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    spread = spread.withColumn("x", a + F.col("point") * (b - a) / F.lit(points - 1)).withColumn("u", (F.col("x") - F.col("middle")) / F.col("h"))

    def add_term(state: Column, k: Column) -> Column:
        following = F.col("u") * state["this"] - k * state["last"]
        return F.struct(state["this"].alias("last"), following.alias("this"),
                        (state["total"] + F.get("sums", k) * state["this"]).alias("total"))

    start = F.struct(F.lit(0.0).alias("last"), F.lit(1.0).alias("this"), F.lit(0.0).alias("total"))
    series = F.aggregate(F.sequence(F.lit(0), F.lit(SERIES_TERMS - 1)), start, add_term, lambda state: state["total"])
    contrib = spread.select("point", "x", (series * normal_density("u", 0.0, 1.0) / F.col("h")).alias("d"))
    return (contrib.groupBy("point", "x").agg(F.sum("d").alias("d"))
            .select(F.col("point").cast("int"), "x", (F.col("d") / n).alias("density")))


def trimmed_zscore_outliers(df: DataFrame, col: str, threshold: float = 2.0, keep: Sequence[str] = ()) -> DataFrame:
    """Rows more than ``threshold`` population deviations from the trimmed mean.

    The mean and deviation are taken over the distinct values with the
    smallest and largest removed; every original row is then scored.
    """
    distinct = df.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v")).distinct()
    lo = distinct.agg(F.min("v")).scalar()
    hi = distinct.agg(F.max("v")).scalar()
    inner = distinct.filter((F.col("v") > lo) & (F.col("v") < hi))
    mu = inner.agg(F.avg("v")).scalar()
    sigma = inner.agg(F.stddev_pop("v")).scalar()
    z = (F.col(col) - mu) / sigma
    return (df.filter(F.col(col).isNotNull() & sigma.isNotNull() & (sigma > 0))
            .select(*keep, F.col(col), z.alias("z"))
            .filter(F.abs(F.col("z")) > threshold))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation on pairwise-complete rows, within [-1, 1].

    Null when either column is constant over those rows, which covers one row and none.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies[0] & varies[1] & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every unordered column pair.

    Each row gives one value pair for every column pair; these are summed inside the tasks, so what is shuffled
    is one row per column pair and task.
    """
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"),
                      F.col(b).cast("double").alias("y")) for i, a in enumerate(cols) for b in cols[i + 1:]]
    values = df.select(F.inline(F.array(*pairs)))
    return values.groupBy("col_a", "col_b").agg(F.regr_count("y", "x").cast("bigint").alias("n"), pearson("x", "y").alias("r"))


def feature_distances(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Euclidean distance between every unordered pair of columns, over all rows."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = [F.sqrt(F.coalesce(F.sum(F.pow(F.col(a) - F.col(b), 2)), F.lit(0.0))).alias(f"d{k}")
            for k, (a, b) in enumerate(pairs)]
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"d{k}").cast("double").alias("distance"))
            for k, (a, b) in enumerate(pairs)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def average_linkage(names: Sequence[str], distance: dict[tuple[str, str], float]) -> list[tuple]:
    """Average-linkage merges of ``names`` from their pairwise distances.

    Works on the p x p distance table only (p columns, not rows). Returns
    (step, left, right, distance, size) with each side's names sorted and the
    side whose first name sorts first on the left.
    """
    def d(a, b):
        return distance[(a, b)] if (a, b) in distance else distance[(b, a)]

    clusters = [[n] for n in names]
    merges = []
    step = 0
    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                total = sum(d(a, b) for a in clusters[i] for b in clusters[j])
                avg = total / (len(clusters[i]) * len(clusters[j]))
                if best is None or avg < best[0] - 1e-12 * max(1.0, abs(best[0])):
                    best = (avg, i, j)
        avg, i, j = best
        left, right = sorted(clusters[i]), sorted(clusters[j])
        if right[0] < left[0]:
            left, right = right, left
        step += 1
        merges.append((step, left, right, float(avg), len(left) + len(right)))
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [left + right]
    return merges


def normal_interval(df: DataFrame, target: str, by: str, z: float = 1.96) -> DataFrame:
    """Mean of ``target`` per group with mean +- z * s / sqrt(n); null bounds when n = 1."""
    stats = df.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(target).alias("rate"),
                               F.stddev_samp(target).alias("_s"))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    return stats.select(by, "n", F.col("rate").cast("double"),
                        (F.col("rate") - half).alias("lower"), (F.col("rate") + half).alias("upper"))


SQRT_2PI = math.sqrt(2 * math.pi)
