import re

import numpy as np
import pytest
from llm.corpus_helpers import empty_documents, odd_documents
from pyspark.sql import functions as F

from tabular_spark.llm import fill_middle

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


@pytest.mark.parametrize("text", ["", "a", "Hello, world 42", "é x" * 700, "word " * 5000, "x" * 3000 + " y" * 900 + "z" * 200, "🙂 ab\n" * 90])
def test_index_gives_every_boundary(text):
    offsets = fill_middle.unit_boundaries(text)
    ends = np.cumsum([0] + [len(u) for u in UNITS.findall(text)])
    assert offsets.tolist() == ends.tolist()
    for most in (0, 3, 127):
        index = fill_middle.RankIndex.fit(offsets, most)
        assert [index.offset(k) for k in range(len(offsets))] == ends.tolist()
        assert np.abs(index.residuals.astype(int)).max() <= most


def test_examples_of_odd_rows_can_be_undone(spark):
    docs = odd_documents(spark).union(odd_documents(spark).limit(1).withColumn("text", F.lit("has a <S> in it")))
    found = fill_middle.fill_in_middle(docs, plain_percent=0, suffix_first_percent=50)
    rows = found.withColumn("back", fill_middle.restore_text(F.col("example"), F.col("form"))).collect()
    assert len(rows) == docs.count()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.back == r.text and r.n == len(UNITS.findall(r.text))
        assert (r.form == "plain") == (r.text == "" or "<S>" in r.text)
        if r.form == "plain":
            assert r.example == r.text and r.prefix_chars is None and r.middle_chars is None
            continue
        prefix, rest = r.text[:r.prefix_chars], r.text[r.prefix_chars:]
        middle, suffix = rest[:r.middle_chars], rest[r.middle_chars:]
        assert UNITS.findall(prefix) + UNITS.findall(middle) + UNITS.findall(suffix) == UNITS.findall(r.text)
        parts = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.example == parts[r.form]
    assert fill_middle.fill_in_middle(empty_documents(spark)).count() == 0


def test_digests_match_the_rebuilt_texts(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    found = fill_middle.middle_examples(spark, sf001).join(texts, "doc_id")
    assert found.where("restored_sha256 = digest").count() == texts.count()
    shares = {r.form: r["count"] / texts.count() for r in found.groupBy("form").count().collect()}
    assert abs(shares["plain"] - 0.1) < 0.04 and abs(shares["spm"] - 0.18) < 0.05
