"""Token counts from an exact histogram of encoded lengths.

Documents are encoded once and counted by length. Running sums over the lengths then answer what a corpus holds at any
context limit: totals, quantiles, and what is left if longer documents are cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabular_spark.llm.rows import field, freeze
from tabular_spark.sources.tables import read_table

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BLOCK_CHARS = 1 << 20
LENGTHS_PER_BUCKET = 4096

# Between a letter and a space with a letter behind it the text is always split, so tokens on either side don't change.
SAFE_CUT = re.compile(r"[^\W\d_](?= [^\W\d_])")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the contents of a rank file: one token in base64 and its id in each line."""
    merges = {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def safe_blocks(text: str, block_chars: int = BLOCK_CHARS) -> Iterator[str]:
    """A text in blocks of about ``block_chars`` that encode to the same tokens as the whole."""
    start = 0
    while cut := SAFE_CUT.search(text, start + block_chars):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encoded_length(text: Column, ranks: bytes) -> Column:
    """Number of tokens of each whole text; 0 for null. Names of special tokens are ordinary text."""
    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield texts.map(lambda t: sum(len(encoding.encode_ordinary(b)) for b in safe_blocks(t)) if t else 0)

    return count(text)


def length_histogram(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Documents and tokens per encoded length, with the sums over all longer and all shorter ones.

    Returns per length that occurs: ``length``, ``documents``, ``tokens``, ``documents_from`` and ``tokens_from`` (this
    length or longer), ``tokens_if_cut`` (all tokens left if each document is cut to this length) and ``quantile``
    (share of documents of this length or shorter). An empty table gives an empty result.
    """
    counts = freeze(docs.select(encoded_length(field(text_col), ranks).alias("length"))
                    .groupBy("length").agg(F.count("*").alias("documents")))
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents"))
    counts = counts.withColumn("bucket", F.floor(F.col("length") / LENGTHS_PER_BUCKET))
    # Buckets have a bounded number of lengths, and there are as many as the longest document has thousands of tokens.
    over = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sums = counts.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    sums = sums.select("bucket", F.coalesce(F.sum("d").over(over), F.lit(0)).alias("documents_over"),
                       F.coalesce(F.sum("t").over(over), F.lit(0)).alias("tokens_over"),
                       F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("all_tokens"))
    suffix = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (counts.join(F.broadcast(sums), "bucket")
              .withColumn("documents_from", F.sum("documents").over(suffix) + F.col("documents_over"))
              .withColumn("tokens_from", F.sum("tokens").over(suffix) + F.col("tokens_over")))
    shorter = F.col("all_documents") - F.col("documents_from") + F.col("documents")
    return summed.select(
        "length", "documents", "tokens", "documents_from", "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("tokens_if_cut"),
        (shorter / F.col("all_documents")).alias("quantile"))


def total_at_limit(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit`` tokens, whether or not a document has that length."""
    above = histogram.where(F.col("length") >= limit).agg(F.min_by("documents_from", "length")).first()[0] or 0
    below = histogram.where(F.col("length") < limit).agg(F.sum("tokens")).first()[0] or 0
    return below + limit * above


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length")).first()[0]


def read_ranks(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_length_histogram(spark: SparkSession, tables_root: str, ranks_path: str | None = None) -> DataFrame:
    """Encoded lengths of all documents, and what the corpus holds at each as a context limit."""
    return length_histogram(read_table(spark, tables_root, "documents"), read_ranks(ranks_path))
