"""From raw documents to a training mix, in five stages that each work on what the one before has kept.

Documents in no language go first, then exact and near copies, then those taken from benchmark items; what is left is
mixed so that no source dominates. Every stage is a function of (spark, docs, tables_root).

All stages keep the columns of the documents, whatever they are called, and give an empty table for an empty one. Null texts
count as empty, null ids and sources as values of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_spark.llm.decontaminate import drop_contaminated
from tabular_spark.llm.exact_dedup import drop_copies
from tabular_spark.llm.language import keep_known_languages, learn_profiles
from tabular_spark.llm.mixing import mix_sources, tempered_weights
from tabular_spark.llm.rows import freeze
from tabular_spark.llm.simhash import drop_near_copies
from tabular_spark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep documents in which a language can be told, by profiles of the labelled ones. Texts without a letter go."""
    return keep_known_languages(docs, learn_profiles(docs))


def no_exact_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each text, that with the largest id; of rows that repeat an id too, one stays."""
    return drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are within two bits, that with the smallest id."""
    return drop_near_copies(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text. Those without words stay."""
    return drop_contaminated(docs, read_table(spark, tables_root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Repeat or drop documents so that each source weighs as the square root of its size. Repeated rows are drawn alike."""
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("language", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("benchmark text", no_benchmark_text),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """All stages over the documents below ``tables_root``; what each stage keeps is written to the checkpoint folder."""
    docs = read_table(spark, tables_root, "documents")
    for _, stage in STAGES[:-1]:
        docs = freeze(stage(spark, docs, tables_root))
    return STAGES[-1][1](spark, docs, tables_root)
