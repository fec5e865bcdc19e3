"""Row-level relational building blocks: dedup, latest rows, anti joins, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def drop_blank_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows whose key is null or has no character above code 32."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_visible_char(c)
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """Every row tied at the largest ``order`` value of its key (ties and repeats kept).

    ``rank() == 1`` lets Spark plan a partial group limit before the shuffle,
    so only rows tied at a map task's maximum cross the network.
    """
    order = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def orphan_keys(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of ``left`` with no null-safe match in ``right``; left repeats survive."""
    right_keys = right.select(*[F.col(rc).alias(f"_k{i}") for i, (_, rc) in enumerate(pairs)]).distinct()
    cond = F.lit(True)
    for i, (lc, _) in enumerate(pairs):
        cond = cond & left[lc].eqNullSafe(right_keys[f"_k{i}"])
    return left.join(right_keys, cond, "left_anti")
