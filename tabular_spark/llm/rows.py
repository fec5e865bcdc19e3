"""Helpers shared by the corpus operators: frozen tables, row identity and joins that a hot key can't overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_spark.session import checkpoint_root


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps neither repeat the work nor see other partition numbers, and a lost executor takes nothing along.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def field(name: str) -> Column:
    """The column called exactly ``name``, whatever characters the name has."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_identity(id_col: str, text_col: str) -> Column:
    """What makes a row itself: its id and its text, null taken as empty. As a struct it joins null-safely on one key."""
    return F.struct(field(id_col).alias("id"), F.xxhash64(F.coalesce(field(text_col), F.lit(""))).alias("text"))


def broadcast_up_to(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most_rows`` rows; else Spark joins it by shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def whole_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` packed as (identity, row), so that no name of its columns can clash with those of a job."""
    return docs.select(row_identity(id_col, text_col).alias("identity"),
                       F.struct(*[field(c).alias(c) for c in docs.columns]).alias("row"))


def without(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str, repeats: bool = True) -> DataFrame:
    """``docs`` with all its columns, less the rows whose ``identity`` is in ``dropped``.

    ``repeats=False`` also leaves one row only of those that agree in id and text. The join is on the identity, so
    it is dealt out evenly; Spark broadcasts ``dropped`` by itself where that is small.
    """
    left = whole_rows(docs, id_col, text_col).join(dropped.select("identity"), "identity", "left_anti")
    if not repeats:
        left = left.dropDuplicates(["identity"])
    return left.select("row.*")


def attach_by_key(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``facts`` (one row per key) that never brings the rows of one key together.

    ``rows`` must be frozen and hold the number of the partition that each row was read in as ``run``. The facts of a
    key first go to the runs that hold it, at most one row for each, and then to the rows inside the run: a key with
    a third of all rows is spread over as many tasks as it had partitions.
    """
    spots = rows.select("run", *keys).distinct()
    return rows.join(spots.join(facts, keys), ["run", *keys])
