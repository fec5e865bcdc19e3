"""Mixing sources to target weights by Poisson replication.

A source whose weight asks for ``rate`` times its documents has every document repeated a Poisson number of times with
that mean. The number is the inverse of the distribution at a hash of the document, so it doesn't depend on how the
table is partitioned, and no document waits for a count of others. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import broadcast_up_to, field, freeze, whole_rows
from tabular_spark.sources.tables import read_table

# A larger rate is drawn in parts of at most this mean, whose sum has the same distribution: e^-rate doesn't underflow
# and a table of the distribution has fewer than 200 entries.
LARGEST_DRAW = 64.0
BROADCAST_SOURCES = 50_000


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source_col: str = "source") -> DataFrame:
    """Target weights between the natural shares (exponent 1) and equal ones (0): documents to the power ``exponent``."""
    return (docs.groupBy(field(source_col).alias("source")).count()
            .select("source", F.pow("count", F.lit(exponent)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source") -> DataFrame:
    """Mean number of copies per document of each source, so that as many documents come out as went in.

    ``weights`` has columns ``source`` and ``weight``; they are scaled over the sources that have documents. A source
    without a positive weight gets rate 0; null is a source of its own.
    """
    sizes = docs.groupBy(field(source_col).alias("source")).agg(F.count("*").alias("size"))
    wanted = weights.groupBy("source").agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("weight"))
    both = sizes.join(wanted.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    both = freeze(both.select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    documents, weight = both.agg(F.sum("size")).scalar(), both.agg(F.sum("weight")).scalar()
    rate = F.try_divide(F.col("weight") * documents, weight * F.col("size"))
    return both.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _distribution(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, as far as doubles tell it from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), F.array(first).alias("below"))

    def extend(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + p)).alias("below"))

    return F.aggregate(F.sequence(F.lit(1), last), start, extend, lambda state: state["below"])


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Repeat or drop documents so that sources have the shares that ``weights`` asks for, in random order.

    Columns stay as they are; a document comes back as often as it was drawn, perhaps never. The same documents and
    ``seed`` always give the same draws. Rows that repeat id and text are drawn alike. See ``repetition_rates`` for
    null sources and missing weights; an empty table stays empty.
    """
    rates = repetition_rates(docs, weights, source_col).where("rate > 0")
    parts = F.ceil(F.col("rate") / LARGEST_DRAW).cast("int")
    draws = freeze(rates.select(F.struct("source").alias("source"), parts.alias("parts"),
                                _distribution(F.col("rate") / parts).alias("below")))
    rows = whole_rows(docs, id_col, text_col)
    rows = rows.withColumn("source", F.struct(F.col("row").getField(source_col).alias("source")))
    drawn = (rows.join(broadcast_up_to(draws, BROADCAST_SOURCES), "source")
             .select("identity", "row", "below", F.explode(F.sequence(F.lit(1), "parts")).alias("part")))
    u = _uniform(F.lit(seed), F.col("identity"), F.col("part"))
    copies = drawn.withColumn("u", u).withColumn("copies", F.size(F.filter("below", lambda b: b <= F.col("u"))))
    placed = (copies.where("copies > 0")
              .select("row", F.col("identity"), "part", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
              .select("row", F.xxhash64(F.lit(seed), F.lit("order"), "identity", "part", "copy").alias("place")))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def balanced_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents mixed so that each source weighs as the square root of its size, which tames the largest ones."""
    docs = read_table(spark, tables_root, "documents")
    return mix_sources(docs, tempered_weights(docs))
