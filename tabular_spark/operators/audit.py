"""Data-quality audits: duplicates, repeated and conflicting keys, null profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, where=None) -> DataFrame:
    """One row with ``n``: the row count, optionally under a predicate."""
    return df.agg((F.count_if(where) if where is not None else F.count(F.lit(1))).alias("n"))


def value_counts(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Frequency of each value; null is a value of its own unless ``keep_null`` is false."""
    src = df if keep_null else df.filter(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct rows and distinct key tuples in one pass of two aggregations.

    Distinct rows are counted with their multiplicity, then regrouped on
    ``keys`` (a projection of the row), so no row is counted twice and null
    values compare equal.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    by_key = by_row.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return by_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_keys"))


def repeated_keys(df: DataFrame, keys: Sequence[str], col: str, out: str = "n") -> DataFrame:
    """Keys with more than one non-null ``col`` value, with that count."""
    return (df.groupBy(*keys).agg(F.count(col).alias(out))
            .filter(F.col(out) > 1))


def conflicting_labels(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Keys whose label spread (max - min) is above 0, with all their labels.

    Rows are first counted per (key, label) with map-side combining, so a key
    holding many rows ships one small (label, count) pair per label; the
    ascending list with repeats is rebuilt from those pairs.
    """
    counts = (df.filter(F.col(label).isNotNull())
              .groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_c")))
    per_key = (counts.groupBy(*keys)
               .agg(F.sum("_c").cast("bigint").alias("n_reactions"),
                    F.sort_array(F.collect_list(F.struct(label, "_c"))).alias("_pairs"),
                    (F.max(label) - F.min(label)).alias("gap"))
               .filter(F.col("gap") > 0))
    values = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p[label], p["_c"].cast("int"))))
    return per_key.select(*keys, "n_reactions", values.alias(f"{label}s"), "gap")


def multi_valued_keys(df: DataFrame, key: str, attr: str) -> DataFrame:
    """Keys seen with more than one distinct non-null ``attr``, with those values."""
    pairs = df.filter(F.col(attr).isNotNull()).select(key, attr).distinct()
    return (pairs.groupBy(key)
            .agg(F.count(F.lit(1)).cast("int").alias("n_types"), F.sort_array(F.collect_list(attr)).alias("types"))
            .filter(F.col("n_types") > 1))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type name, set and null counts (NaN counts as set)."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(t.lower()).alias("data_type"),
                     F.col(f"_nn{i}").cast("bigint").alias("n_non_null"),
                     (F.col("_total") - F.col(f"_nn{i}")).cast("bigint").alias("n_null"))
            for i, (c, t) in enumerate(df.dtypes)]
    return counts.select(F.inline(F.array(*rows)))


def group_array_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str) -> DataFrame:
    """Element-wise sum of a fixed-length counter tuple per key, as an array."""
    sums = [F.sum(c).cast("bigint").alias(f"_s{i}") for i, c in enumerate(cols)]
    return df.groupBy(*keys).agg(*sums).select(
        *keys, F.array(*[F.col(f"_s{i}") for i in range(len(cols))]).alias(out))
