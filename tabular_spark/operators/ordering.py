"""Global positions, running sums and tie-averaged ranks without a single-partition window.

A window ordered over a whole table runs in one task. Instead rows are cut
into buckets that follow the sort order (fixed literal boundaries, so a
re-evaluated plan buckets rows the same way), each bucket is counted, the
bucket totals give offsets, and the position inside a bucket comes from a
window partitioned by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000


def bucket_count(df: DataFrame) -> int:
    """Enough buckets that each holds about a million rows, and at least 256."""
    return max(DEFAULT_BUCKETS, df.count() // ROWS_PER_BUCKET + 1)


def add_quantile_bucket(df: DataFrame, col: str, n_buckets: int, out: str = "_bucket") -> DataFrame:
    """Adds a bucket number monotone in a numeric column.

    Boundaries are approximate quantiles fetched once (``n_buckets - 1``
    numbers reach the driver) and fixed as literal splits of a ``Bucketizer``,
    which places each row by binary search. Nulls go to bucket -1, matching
    Spark's ascending nulls-first order.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(float(v) for v in df.approxQuantile(col, probs, 1.0 / (4 * n_buckets)) if v is not None))
    if not bounds:
        return df.withColumn(out, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    splits = [float("-inf")] + [b for b in bounds if b not in (float("-inf"), float("inf"))] + [float("inf")]
    staged = df.withColumn("_bucket_in", F.col(col).cast("double"))
    placed = Bucketizer(splits=splits, inputCol="_bucket_in", outputCol="_bucket_raw",
                        handleInvalid="keep").transform(staged)
    return (placed.withColumn(out, F.when(F.col(col).isNull(), F.lit(-1)).otherwise(F.col("_bucket_raw").cast("int")))
            .drop("_bucket_in", "_bucket_raw"))


def prefix_sum(df: DataFrame, order: Sequence[str | Column], weight: str | Column, out: str,
               bucket: Column | None = None, n_buckets: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over all rows strictly before each row.

    ``order`` must be a total order of the rows. ``bucket`` must be monotone in
    that order; by default it comes from quantiles of the first order column,
    with about a million rows per bucket. With ``by`` (columns without nulls)
    each group has sums of its own, and a bucket still bounds its rows.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w_col = F.col(weight) if isinstance(weight, str) else weight
    if bucket is None:
        first = order[0]
        if not isinstance(first, str):
            raise ValueError("pass bucket= when the first order key is an expression")
        with_bucket = add_quantile_bucket(df, first, n_buckets or bucket_count(df))
    else:
        with_bucket = df.withColumn("_bucket", bucket)
    with_bucket = with_bucket.withColumn("_weight", w_col)
    totals = with_bucket.groupBy(*by, "_bucket").agg(F.sum("_weight").alias("_bucket_total"))
    # One row per bucket and group, so this ordered window is bounded by the bucket count.
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(
            Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (with_bucket.join(offsets if by else F.broadcast(offsets), [*by, "_bucket"])
            .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_weight").over(inner), F.lit(0)))
            .drop("_bucket", "_weight", "_offset"))


def with_row_index(df: DataFrame, order: Sequence[str | Column], out: str = "row_index",
                   bucket: Column | None = None, n_buckets: int | None = None) -> DataFrame:
    """Consecutive 0-based position in ``order`` (which must be total)."""
    return prefix_sum(df, order, F.lit(1), out, bucket, n_buckets).withColumn(out, F.col(out).cast("bigint"))


def average_rank(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """Tie-averaged ascending rank (1-based) of ``col``; rows where it is null are dropped.

    Distinct values are counted first (map-side combined, so a hot value costs
    one row per task), then ranked by a running sum over the distinct values.
    """
    values = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sum(values, [col], "_n", "_before")
    ranked = ranked.select(col, (F.col("_before") + (F.col("_n") + 1) / 2.0).cast("double").alias(out))
    return df.join(ranked, col)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of the non-null values of ``col``, interpolated at (n - 1) p: columns ``by`` and the array ``quantiles``.

    Distinct values are counted and get positions from running sums, so no task holds the values of a group. A group
    without values has no row; null is a group like any other.
    """
    group = F.struct(F.lit(0).alias("_all"), *by).alias("_group")
    counts = (df.filter(F.col(col).isNotNull()).groupBy(group, F.col(col).cast("double").alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n")))
    sizes = counts.groupBy("_group").agg(F.sum("_n").alias("_size"))
    placed = prefix_sum(counts, ["_value"], "_n", "_before", by=["_group"]).join(sizes, "_group")

    def value_at(place: Column) -> Column:
        return F.max(F.when(F.col("_before") <= place, F.col("_value")))

    found = []
    for p in probs:
        place = (F.col("_size") - 1) * F.lit(float(p))
        share = F.max(place - F.floor(place))
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        found.append(F.when(low == high, low).otherwise(low * (1 - share) + high * share))
    return placed.groupBy("_group").agg(F.array(*found).alias("quantiles")).select(*[f"_group.{c}" for c in by], "quantiles")
