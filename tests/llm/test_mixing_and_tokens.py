import math
import os

import pytest
from llm.corpus_helpers import empty_documents, odd_documents
from pyspark.sql import functions as F

from tabular_spark.llm import mixing, token_lengths


def _weights(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_shares_follow_the_weights(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"),
        F.when(F.col("id") < 40_000, "large").when(F.col("id") < 59_900, "middle").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, _weights(spark, large=1.0, middle=1.0, small=2.0, unheard_of=9.0, unwanted=0.0), seed=3)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sum(counts.values()) == pytest.approx(60_000, rel=0.02)
    assert counts["large"] == pytest.approx(15_000, rel=0.05)
    assert counts["small"] == pytest.approx(30_000, rel=0.05)  # 300 copies of each: drawn in parts


def test_draws_have_the_poisson_distribution_and_repeat(spark):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("a").alias("source"))
    weights = _weights(spark, a=1.0)
    mixed = mixing.mix_sources(docs, weights)
    copies = mixed.groupBy("doc_id").count().groupBy("count").count().toDF("k", "n").collect()
    for k, n in copies:
        if k <= 4:
            assert n / 50_000 == pytest.approx(math.exp(-1) / math.factorial(k), rel=0.08)
    again = mixing.mix_sources(docs.repartition(5), weights)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    first = [r.doc_id for r in mixed.limit(1000).collect()]
    assert sum(a < b for a, b in zip(first, first[1:])) < 600  # not in the order of the table


def test_each_draw_inverts_the_distribution(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"),
                                    F.when(F.col("id") < 2900, "large").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, _weights(spark, large=1.0, small=1.0), seed=5)
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    identity = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    for r in docs.select("doc_id", F.xxhash64(F.lit(5), identity, F.lit(1)).alias("hash")).collect():
        u, rate = (r.hash % 2**64 >> 11) / 2**53, 1500 / (2900 if r.doc_id < 2900 else 100)
        n, p = 0, math.exp(-rate)
        below = p
        while below <= u:
            n += 1
            p *= rate / n
            below += p
        assert copies.get(r.doc_id, 0) == n


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs))
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(docs, _weights(spark).limit(0)).count() == 0
    none = empty_documents(spark)
    assert mixing.mix_sources(none, mixing.tempered_weights(none)).count() == 0
    rates = {r["source"]: r["rate"] for r in mixing.repetition_rates(docs, mixing.tempered_weights(docs)).collect()}
    assert set(rates) == {"a", "b", "c", None} and all(r > 0 for r in rates.values())


def test_histogram_answers_every_limit(spark, sf001):
    ranks = token_lengths.read_ranks()
    encoding = token_lengths.load_encoding(ranks)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lengths = [len(encoding.encode_ordinary(r.text or "")) for r in docs.collect()]
    histogram = token_lengths.token_length_histogram(spark, sf001).cache()
    for r in histogram.collect():
        assert r.documents == lengths.count(r.length)
        assert r.documents_from == sum(n >= r.length for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert r.tokens_if_cut == sum(min(n, r.length) for n in lengths)
        assert r["quantile"] == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))
    for limit in (0, 1, 100, 1003, 10**9):
        assert token_lengths.total_at_limit(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(histogram, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_blocks_encode_like_the_whole_text():
    encoding = token_lengths.load_encoding(token_lengths.read_ranks())
    text = "It's  été, 12 times\n\n a  b c'll done " * 50 + "x" * 300
    blocks = list(token_lengths.safe_blocks(text, 40))
    assert len(blocks) > 10 and "".join(blocks) == text
    assert sum((encoding.encode_ordinary(b) for b in blocks), []) == encoding.encode_ordinary(text)


def test_histogram_of_odd_rows(spark):
    ranks = token_lengths.read_ranks(os.environ["TOKENIZER_DIR"] + "/" + token_lengths.VOCABULARY)
    rows = token_lengths.length_histogram(odd_documents(spark), ranks).collect()
    assert sum(r.documents for r in rows) == odd_documents(spark).count()
    assert token_lengths.length_histogram(empty_documents(spark), ranks).count() == 0
