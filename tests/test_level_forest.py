import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_spark.operators import level_forest


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: mostly ones where a is above 0.6 and few below, whatever b and c are."""
    chance = F.when(F.col("a") > 0.6, 0.9).otherwise(0.1)
    return spark.range(0, 20000, 1, 4).select(F.rand(1).alias("a"), F.rand(2).alias("b"), (F.col("id") % 3).alias("c")).withColumn(
        "one", (F.rand(3) < chance).cast("int")).checkpoint()


def test_forest_finds_what_matters(rows):
    forest = level_forest.fit_forest(rows, ["a", "b", "c"], "one", trees=30)
    found = forest.score(rows).toPandas()
    assert len(found) == 20000 and found["score"].between(0, 1).all()
    assert ((found["score"] > 0.5) == (found["a"] > 0.6)).mean() > 0.96
    assert found["score"].mean() == pytest.approx(found["one"].mean(), abs=0.01)


def test_equal_rows_are_learned_from_once(rows, monkeypatch):
    seen, count = [], level_forest._drawn_bins
    monkeypatch.setattr(level_forest, "_drawn_bins", lambda forest, cells, *rest: seen.append(cells.count()) or count(forest, cells, *rest))
    level_forest.fit_forest(rows, ["a", "c"], "one", trees=2, depth=3)
    assert len(seen) == 3 and max(seen) <= 32 * 3


def test_few_values_are_edges_and_many_are_cut_evenly(rows):
    c, a = level_forest.value_edges(rows, ["c", "a"])
    assert c == [0, 1, 2]
    assert np.allclose(a, np.arange(1, 32) / 32, atol=0.02)


def test_one_class_needs_no_split(rows):
    forest = level_forest.fit_forest(rows.where("one = 1"), ["a", "b"], "one", trees=2)
    assert {r.score for r in forest.score(rows).select("score").distinct().collect()} == {1.0}
