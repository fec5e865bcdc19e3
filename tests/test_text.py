import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabular_spark.operators import leading
from tabular_spark.operators.leading import leading_vectors


def _dense(spark, root):
    corpus = spark.read.parquet(f"{root}/corpus.parquet").toPandas().sort_values("line_no")
    vocab = {}
    rows = []
    for line in corpus.text:
        toks = line.split()
        for t in toks:
            vocab.setdefault(t, len(vocab))
        rows.append(toks)
    a = np.zeros((len(rows), len(vocab)))
    for i, toks in enumerate(rows):
        for t in toks:
            a[i, vocab[t]] += 1
    return corpus.line_no.to_numpy(), a, {v: k for k, v in vocab.items()}


@pytest.mark.parametrize("rank", [0, 1, 3, 12])
def test_leading_vectors_of_small_matrices(spark, rank):
    rng = np.random.default_rng(rank)
    a = rng.integers(0, 3, (30, rank)) @ rng.integers(0, 3, (rank, 17))
    cells = spark.createDataFrame([(int(i), int(j), int(a[i, j])) for i, j in np.argwhere(a)], "row int, column int, n int")
    sigma, vectors = leading_vectors(cells, "row", "column", "n", 5)
    want = np.linalg.svd(a, compute_uv=False)[:min(rank, 5)]
    assert np.allclose(sigma, want, rtol=1e-3)
    found = np.zeros((17, len(sigma)))
    for r in vectors.collect():
        found[r.column] = r["values"]
    assert np.allclose(np.linalg.norm(a @ found, axis=0), sigma)


def test_vectors_are_sent_to_blocks_of_rows_not_to_rows(spark, monkeypatch):
    monkeypatch.setattr(leading, "CELLS_A_BLOCK", 900)
    a = np.tile(np.random.default_rng(5).integers(0, 4, (25, 12)), (16, 1))
    cells = spark.createDataFrame([(int(i), f"c{j}", float(a[i, j])) for i, j in np.argwhere(a)], "row int, column string, value double")
    blocks = leading._blocks(cells)
    n, sent = blocks.agg(F.count("*"), F.sum(F.size("columns"))).first()
    assert 1 < n <= 4 and sent <= 12 * n
    sigma, vectors = leading_vectors(cells, "row", "column", "value", 5)
    found = np.zeros((12, 5))
    for r in vectors.collect():
        found[int(r.column[1:])] = r["values"]
    assert np.allclose(sigma, np.linalg.svd(a, compute_uv=False)[:5], rtol=1e-3)
    assert np.allclose(np.linalg.norm(a @ found, axis=0), sigma)
