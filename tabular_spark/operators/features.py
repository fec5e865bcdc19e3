"""Imputation, encoding and centring, each computed from table statistics on Spark.

Statistics (means, medians, modes) are single aggregates; they are attached
to the rows as scalar subqueries or joined per group, never collected row by
row on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_spark.operators.ordering import quantiles


def fill_constant(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls in ``cols`` (all columns of the value's kind by default) become ``value``."""
    if cols is None:
        kinds = ("double", "float", "int", "bigint", "smallint", "tinyint") if isinstance(value, (int, float)) \
            else ("string",)
        cols = [c for c, t in df.dtypes if t in kinds]
    cols = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).cast(t).alias(c) if c in cols else F.col(c)
                       for c, t in df.dtypes])


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Nulls become the column mean over non-null values (null when a column has none)."""
    means = df.agg(*[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(cols)])
    index = {c: i for i, c in enumerate(cols)}
    out = []
    for c, t in df.dtypes:
        if c in index:
            out.append(F.coalesce(F.col(c), means.select(f"_mean_{index[c]}").scalar()).cast(t).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def column_mode(df: DataFrame, col: str | Column) -> Column:
    """Most frequent non-null value as a scalar column; ties give the smallest value."""
    return df.agg(F.mode(col, True)).scalar()


def column_median(df: DataFrame, col: str) -> Column:
    """Exact interpolated median of the non-null values, as a scalar column."""
    return quantiles(df, col, [0.5]).select(F.col("quantiles")[0]).scalar()


def fill_group_median(df: DataFrame, col: str, by: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Nulls in ``col`` become the interpolated median of their group (null if the group has none).

    Medians are those of ``stats_from``, by default of ``df`` itself.
    """
    medians = quantiles(df if stats_from is None else stats_from, col, [0.5], by)
    joined = df.join(medians.select(*by, F.col("quantiles")[0].alias("_group_median")), list(by), "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_group_median"))).drop("_group_median") \
        .select(*df.columns)


def one_hot(df: DataFrame, col: str, prefix: str, values: Sequence) -> DataFrame:
    """One 0/1 column ``{prefix}{value}`` per listed value; null or unlisted values give zeros."""
    return df.select(*df.columns, *[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{v}")
                                    for v in values])


def encode_categories(df: DataFrame, features: dict[str, str], numbers: Sequence[str], out: str = "features") -> tuple[DataFrame, list[str]]:
    """Adds the vector ``out`` of the columns ``numbers`` and a 0/1 entry for every value of the categorical columns.

    ``features`` maps each categorical column to the prefix of its entries' names. The vectors are sparse, so there may
    be any number of categories; a null one gives zeros. Also returns the names of the entries in order.
    """
    names = list(numbers)
    parts = []
    for col, prefix in features.items():
        index = StringIndexer(inputCol=col, outputCol=f"_{col}_index", stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
        if not index.labels:
            continue
        df = index.transform(df)
        # Nulls have the last index, for which the encoder keeps no entry.
        encoder = OneHotEncoder(inputCol=f"_{col}_index", outputCol=f"_{col}_vector", dropLast=True).fit(df)
        df = encoder.transform(df).drop(f"_{col}_index")
        names += [f"{prefix}{label}" for label in index.labels]
        parts.append(f"_{col}_vector")
    return VectorAssembler(inputCols=[*numbers, *parts], outputCol=out).transform(df).drop(*parts), names


def center_columns(df: DataFrame, cols: Sequence[str], suffix: str = "_c") -> DataFrame:
    """Adds ``{col}{suffix}`` = value minus the column mean (no scaling)."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols])
    return df.select(*df.columns, *[(F.col(c) - means.select(c).scalar()).alias(f"{c}{suffix}") for c in cols])
