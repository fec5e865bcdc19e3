"""Text files of any size as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.session import checkpoint_root


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder as column ``value``. Only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(path)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as (``doc_id``, ``text``), numbered from 0 in the order of file names and then of lines.

    Large files are read in blocks by many tasks. A line's number is that of the lines in earlier blocks and files, plus its
    place in its own block, so no task sees more than a block. What was read is written to the checkpoint folder first: were
    it read twice, files could be cut in another way the second time.
    """
    checkpoint_root(spark)
    lines = read_lines(spark, path).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text")).checkpoint()
    blocks = lines.groupBy("block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    # One row per block of a file, so this window over all of them is small.
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (lines.join(blocks.select("block", (before - F.col("first")).alias("shift")), "block")
            .select((F.col("at") + F.col("shift")).alias("doc_id"), "text"))
