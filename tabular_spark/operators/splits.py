"""Deterministic train/test splits and draws that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_spark.operators.ordering import with_row_index


def split_by_date(c: str | Column, cutoffs: Sequence[tuple[str, str]], last: str,
                  inclusive: bool = True) -> Column:
    """Slice label from string comparison with ordered upper bounds.

    ``cutoffs`` is ``[(bound, label), ...]``; with ``inclusive`` a value equal
    to a bound belongs to that slice, otherwise to the next one. The chain is
    disjoint and complete: every non-null value gets exactly one label.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in cutoffs:
        cond = c <= F.lit(bound) if inclusive else c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def seeded_order_key(id_col: str | Column, seed: int) -> Column:
    """A pseudo-random but reproducible sort key: the MD5 of seed and id, as hex."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string")))


def split_random(df: DataFrame, id_col: str, test_ratio: float, seed: int,
                 rounding: str = "floor", flag: str = "is_test") -> DataFrame:
    """Adds ``flag``: exactly ``floor``/``ceil`` of ``n * test_ratio`` rows are test.

    Rows are ordered by a seeded hash of ``id_col`` (ties by the id), so the
    choice depends only on the seed and the ids, never on partitioning.
    """
    import math

    key = seeded_order_key(id_col, seed)
    indexed = with_row_index(df.withColumn("_order", key), ["_order", id_col], "_pos",
                             bucket=F.conv(F.substring("_order", 1, 4), 16, 10).cast("int"))
    n = df.count()
    size = math.ceil(n * test_ratio - 1e-12) if rounding == "ceil" else math.floor(n * test_ratio + 1e-12)
    return indexed.withColumn(flag, F.col("_pos") < F.lit(size)).drop("_order", "_pos")


def split_stratified(df: DataFrame, id_col: str, stratum: str, one_in: int, seed: int, flag: str = "is_test") -> DataFrame:
    """Adds ``flag``: of each stratum of n rows exactly ``floor(n / one_in)`` are test.

    Rows of a stratum are ordered by a seeded hash of ``id_col``. Ranges of that hash are counted first and rows are
    numbered inside a range, so a stratum that holds most of the table is still spread over many tasks.
    """
    keyed = df.withColumn("_order", seeded_order_key(id_col, seed))
    keyed = keyed.withColumn("_range", F.conv(F.substring("_order", 1, 3), 16, 10).cast("int"))
    counts = keyed.groupBy(stratum, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(stratum).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.select(F.col(stratum).alias("_stratum"), F.col("_range").alias("_r"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(stratum)).alias("_size"))
    placed = keyed.join(ranges, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_range") == F.col("_r")))
    place = F.row_number().over(Window.partitionBy(stratum, "_range").orderBy("_order", id_col)) + F.col("_before")
    return placed.withColumn(flag, place <= F.floor(F.col("_size") / one_in)).select(*df.columns, flag)


DIGESTS = {"md5": F.md5, "sha1": F.sha1, "sha256": lambda c: F.sha2(c, 256)}


def last_digest_byte(c: str | Column, digest: str = "md5") -> Column:
    """Last byte of the digest of a 64-bit integer taken as 8 little-endian bytes."""
    c = F.col(c) if isinstance(c, str) else c
    big_endian_hex = F.lpad(F.hex(c.cast("bigint")), 16, "0")
    little_endian_hex = F.concat(*[F.substring(big_endian_hex, 15 - 2 * i, 2) for i in range(8)])
    return F.conv(F.right(DIGESTS[digest](F.unhex(little_endian_hex)), F.lit(2)), 16, 10).cast("int")


def split_by_hash(c: str | Column, test_ratio: float, digest: str = "md5") -> Column:
    """True (test) when the last byte of the id's digest is below ``256 * test_ratio``; stable as data grows."""
    return last_digest_byte(c, digest) < F.lit(256 * test_ratio)


def sample_with_replacement(df: DataFrame, order: Sequence[str], n: int, seed: int,
                            draw_col: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, reproducible by seed.

    Rows get consecutive positions in a fixed order (``order`` must be a total
    order of the rows, so repeats in the table count separately). Draw ``d``
    picks position ``hash(seed, d) mod N``; the ``n`` draws are joined to the
    positions, so the table itself never reaches the driver.
    """
    total = df.count()
    if total == 0:
        return df.limit(0).withColumn(draw_col, F.lit(0))
    positioned = with_row_index(df, order, "_pos")
    draws = (df.sparkSession.range(n).select(F.col("id").cast("int").alias(draw_col))
             .withColumn("_pos", F.pmod(F.xxhash64(F.lit(seed), F.col(draw_col)), F.lit(total))))
    return draws.join(positioned, "_pos").drop("_pos")
