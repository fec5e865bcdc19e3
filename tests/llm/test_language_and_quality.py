import math
from itertools import combinations

import numpy as np
import pytest
from llm.corpus_helpers import empty_documents, odd_documents
from pyspark.sql import functions as F

from tabular_spark.llm import language, quality


def _plain_grams(text):
    """N-grams of one to three characters by slicing."""
    cleaned = " " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
    counts = {}
    for n in (1, 2, 3):
        for i in range(len(cleaned) - n + 1):
            gram = cleaned[i:i + n]
            if gram != " " and not (n == 3 and gram[1] == " "):
                counts[gram] = counts.get(gram, 0) + 1
    return counts


@pytest.mark.parametrize("block_chars", [1 << 20, 7, 1])
def test_grams_are_counted_over_the_whole_text(block_chars):
    text = "  Über 12 cafés, naïve 'Ça va'?! 日本語 x"
    grams, counts = language.gram_counts(text, block_chars)
    found = {}
    for g, n in zip(grams.tolist(), counts.tolist()):
        codes = [g >> 42 & 0x1FFFFF, g >> 21 & 0x1FFFFF, g & 0x1FFFFF]
        found[g] = (codes, n)
    want = {}
    for gram, n in _plain_grams(text).items():
        value = 0
        for c in gram:
            value = value << 21 | (0 if c == " " else ord(c))
        want[value] = want.get(value, 0) + n  # a gap and a letter may read as the letter alone
    assert {g: n for g, (_, n) in found.items()} == want


def test_distances_match_a_count_of_places(spark):
    docs = odd_documents(spark)
    size = 25
    profiles = language.learn_profiles(docs, size=size)
    texts = {}
    for r in docs.collect():
        if r.lang and r.text:
            texts.setdefault(r.lang, []).append(r.text)

    def order(parts):
        counts = {}
        for part in parts:
            for gram, n in zip(*(x.tolist() for x in language.gram_counts(part))):
                counts[gram] = counts.get(gram, 0) + n
        return sorted(counts, key=lambda g: (-counts[g], g))[:size]

    known = {lang: order(parts) for lang, parts in texts.items()}
    for text in ("Runs over the lazy dog", "déjà à l'été", "a", "文章"):
        grams = order([text])
        off = {lang: sum(abs(places.index(g) - i) if g in places else size for i, g in enumerate(grams)) for lang, places in known.items()}
        best = min(sorted(off), key=off.get)
        assert profiles.compare(text) == (best, pytest.approx(1 - off[best] / (size * len(grams))))


def test_grams_beyond_the_profile_are_dropped_before_the_shuffle(spark):
    counts = spark.createDataFrame([("en", 1, 2)], "lang string, gram long, n long")
    plan = language._first_places(counts, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_texts_without_letters_have_no_language(spark):
    profiles = language.learn_profiles(odd_documents(spark))
    assert profiles.languages == ("en", "fr", "ja")
    for text in (None, "", " \n", "123 ---"):
        assert profiles.compare(text) == (language.UNKNOWN, 0.0)
    assert profiles.compare("Runs over the lazy dog")[0] == "en"


def test_held_out_documents_get_their_language(spark):
    import os
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    found = language.document_languages(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    right = found.where("held_out").join(truth.where("size >= 30"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.99
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_language_filter_keeps_all_columns(spark):
    docs = odd_documents(spark)
    kept = language.keep_known_languages(docs, language.learn_profiles(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 6, 6, 8, 9, 10]
    none = empty_documents(spark)
    assert language.keep_known_languages(none, language.learn_profiles(none)).count() == 0


def test_held_out_labels_are_predicted(spark):
    import os
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    found = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    rows = found.select("score", "quality", "predicted").toPandas()
    good, bad = (rows["score"][rows["quality"] == q].to_numpy() for q in (1, 0))
    assert np.mean(good[:, None] > bad[None, :]) > 0.98  # area under the curve
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    docs = docs.select(F.lit(7).alias("label"), *docs.columns[::-1], F.lit(1).alias("number_0"))
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (6, 1), (7, 0), (None, 1), (8, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, metadata=("n_chars",))
    scored = model.score(docs, keep=(F.col("doc_id"),)).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    plain = docs.select("doc_id", "text", "n_chars")
    assert quality.fit_quality(plain, labels, metadata=("n_chars",)).score(plain, keep=(F.col("doc_id"),)).collect() == scored
    machine = model.machine
    factors, linear = machine.factors.toArray(), machine.linear.toArray()
    for r in quality.text_features(docs, metadata=("n_chars",), keep=(F.col("doc_id"),)).collect():
        x = dict(zip(r.features.indices.tolist(), r.features.values.tolist())) if hasattr(r.features, "indices") else dict(enumerate(r.features))
        pairs = sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(x, 2))
        total = machine.intercept + sum(linear[i] * x[i] for i in x) + pairs
        assert any(s.doc_id == r.doc_id and s.score == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-9) for s in scored)
    alike = quality.fit_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in alike.score(docs).collect()} == {1.0}
    assert {r.score for r in quality.fit_quality(docs, labels.limit(0)).score(docs).collect()} == {0.5}
    assert model.score(empty_documents(spark)).count() == 0
