import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from llm.corpus_helpers import components_of, empty_documents, near_pairs, odd_documents
from sql_helpers import assert_matches_sql

from tabular_spark.llm import exact_dedup, graph, simhash


def test_exact_copies_match_sql(spark, sf001):
    assert_matches_sql(exact_dedup.exact_copies(spark, sf001), sf001, exact_dedup.COPIES_SQL)


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_merge_rounds_do_not_change_the_result(spark, fan_in):
    rows = [(i, f"text {i % 7}" if i % 3 else "hot") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(13)
    want = defaultdict(list)
    for i, text in rows:
        want[text].append(i)
    for r in exact_dedup.find_copies(docs, fan_in=fan_in).collect():
        same = want[dict(rows)[r.id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.id == max(same))
        assert r.text_sha256 == hashlib.sha256(dict(rows)[r.id].encode()).hexdigest()


def test_exact_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {(r.id, r.text_sha256): r for r in exact_dedup.find_copies(docs).collect()}
    assert len(exact_dedup.find_copies(docs).collect()) == docs.count()
    assert found[3, hashlib.sha256(b"").hexdigest()].keep_id == 4  # null counts as empty
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10]
    assert exact_dedup.drop_copies(empty_documents(spark)).count() == 0


def test_fingerprint_follows_its_definition():
    text = "The  cat\tsat on\x0bthe MAT and the cat sat on É"
    words = ["the", "cat", "sat", "on", "the", "mat", "and", "the", "cat", "sat", "on", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(text, block_bytes=5) == want  # read in blocks
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", seed=42)
    assert simhash.fingerprint("Two words", block_bytes=2) == xxhash.xxh64_intdigest("two words", seed=42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = list({rng.getrandbits(10) for _ in range(300)})
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in values[:50]:
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


@pytest.mark.parametrize("crowd", [2048, 3])
def test_near_links_connect_all_near_fingerprints(spark, crowd):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = set(seeds)
    for v in seeds[:40]:
        for _ in range(6):  # a walk of small steps
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    prints = {int(np.uint64(v).astype(np.int64)): v for v in values}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2, crowd)
    found = {r.node: r.root for r in graph.components(links).collect()}
    want = components_of(near_pairs(prints, 2), prints)
    assert {p: found.get(p, p) for p in prints} == want


def test_components_of_chains_and_self_links(spark):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (200, 201), (201, 200)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 200: 200, 201: 200}


def test_near_copies_match_a_scan_of_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    want = components_of(near_pairs(prints, 2), prints)
    for r in simhash.near_copies(spark, sf001).collect():
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = simhash.find_near_copies(docs).collect()
    assert len(found) == docs.count()
    assert {r.id: r.component_id for r in found if r.id in (3, 4, 5)} == {3: 3, 4: 3, 5: 3}  # no words
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8, 9, 10]
    assert simhash.drop_near_copies(empty_documents(spark)).count() == 0
