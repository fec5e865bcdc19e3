import random
from itertools import combinations

import numpy as np
import pytest
from llm.corpus_helpers import components_of, empty_documents, odd_documents
from pyspark.sql import functions as F

from tabular_spark.llm import minhash


def plain_shingles(text, n=5):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def expected_groups(texts, percent):
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    pairs = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = components_of(pairs, sets)
    return {i: (len(s), groups[i]) for i, s in sets.items()}


def edited_copies(seed, n_texts=40, copies=9):
    """Texts of made-up words, each with copies in which up to four words are replaced."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n_texts):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 30, 90, 200]))]
        for _ in range(rng.randrange(1, copies)):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return dict(enumerate(texts, 1))


@pytest.mark.parametrize("limits", [None, (5, 4, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, limits):
    if limits:  # so low that groups are cut into blocks
        for name, value in zip(("MOST_SIGNATURES", "MOST_SETS", "MOST_SHINGLES"), limits):
            monkeypatch.setattr(minhash, name, value)
    texts = edited_copies(1)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = minhash.find_similar(docs, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected_groups(texts, 85)


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("node", F.lit(1)).withColumn("n", F.lit(1))
    found = minhash.find_similar(docs).collect()
    assert len(found) == docs.count()
    groups = {r.id: (r.n_shingles, r.component_id) for r in found}
    assert groups[2] == groups[1] == (8, 1)
    assert groups[3] == (0, 3) and groups[4] == (0, 4) and groups[5] == (0, 5)  # no words
    assert groups[8] == (1, 8) and groups[10] == (1, 10) and groups[None] == (1, None)
    assert minhash.find_similar(empty_documents(spark)).count() == 0


def test_sets_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(f"Word{i % 700}" for i in range(3000))
    whole = minhash.shingle_set(text)
    blocks = minhash.word_blocks
    monkeypatch.setattr(minhash, "word_blocks", lambda t, overlap: blocks(t, overlap, 50))
    assert len(whole) == len(plain_shingles(text)) and np.array_equal(whole, minhash.shingle_set(text))
    assert np.array_equal(minhash.shingle_set("Two words"), minhash.shingle_set("two\n words "))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, np.uint64) * np.uint64(2)
    for shared in (0, 1000, 1800):
        a, b = np.unique(pool[:2000]), np.unique(pool[2000 - shared:4000 - shared])
        equal = np.mean(np.frombuffer(minhash.signature(a), np.uint8) == np.frombuffer(minhash.signature(b), np.uint8))
        assert abs(equal - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.15
