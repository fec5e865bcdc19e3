import numpy as np

from tabular_spark.operators.deep_forest import bin_edges, forest_scores, grow_tree


def test_a_tree_grows_until_every_leaf_is_pure():
    # Made-up rows whose label changes with every value, so that a tree needs a leaf for each.
    bins = np.arange(100, dtype=np.int8)[:, None]
    ones = np.arange(100) % 2 * 50
    share = grow_tree(bins, ones, 50 - ones, np.random.default_rng(1))
    assert (share == np.arange(100) % 2).all()


def test_forest_tells_apart_what_it_was_shown(spark):
    # Made-up rows: the label is set where exactly one of a and b is; c tells nothing and is sometimes missing.
    rows = [(i, i % 2, i // 2 % 2, None if i % 5 == 0 else float(i % 7), int(i % 2 != i // 2 % 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, a int, b int, c double, y int")
    assert bin_edges(df, ["a", "c"]) == {"a": [0, 1], "c": [0, 1, 2, 3, 4, 5, 6]}
    scored = forest_scores(df, df, ["a", "b", "c"], "y", trees=20).collect()
    assert len(scored) == 400 and all((r.score > 0.5) == r.y for r in scored)
