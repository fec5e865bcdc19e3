"""Inputs without values, values at an edge, and strings that only nearly have the right form."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_spark.functions.columns import hex_id_to_number
from tabular_spark.operators import features, models, ordering, profile
from tabular_spark.plans import credit, log_audit
from tabular_spark.sources import ingest


def test_undefined_correlations_are_null_and_rank_last(spark):
    rows = [(1, 1.0, 5.0, None, 2.0), (0, 2.0, 5.0, 3.0, 1.0), (1, 3.0, 5.0, None, 9.0), (0, 5.0, 5.0, None, 3.0)]
    df = spark.createDataFrame(rows, "target int, a double, constant double, single double, b double")
    r = {(x.col_a, x.col_b): (x.n, x.r) for x in profile.correlation_matrix(df, ["target", "a", "constant", "single"]).collect()}
    assert r["target", "a"][0] == 4 and r["target", "a"][1] == pytest.approx(-0.507093, abs=1e-6)
    assert r["target", "constant"] == (4, None) and r["a", "single"] == (1, None)
    ranks = {x.feature: x for x in credit.feature_ranking(df, ["constant", "a", "single", "b"], "target").collect()}
    assert (ranks["constant"].pearson, ranks["constant"].spearman, ranks["single"].pearson) == (None, None, None)
    assert {ranks["constant"].pearson_rank, ranks["single"].pearson_rank} == {3, 4}
    assert {ranks["constant"].spearman_rank, ranks["single"].spearman_rank} == {3, 4}


def test_positions_without_any_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "v double, id int")
    assert sorted(r.row_index for r in ordering.with_row_index(df, ["v", "id"]).collect()) == [0, 1]
    assert ordering.with_row_index(df.limit(0), ["v", "id"]).count() == 0


def test_a_line_break_at_the_end_is_not_overlooked(spark):
    df = spark.createDataFrame([("abc\n", "20251101", "120000\n"), ("abc", "20251101\n", "120000"), ("abc", "20251101", "120000")],
                               "dev_id string, day string, time string")
    hi, lo = hex_id_to_number("dev_id")
    assert [r[0] for r in df.select(lo).collect()] == [None, 0xABC, 0xABC]
    checks = df.select(ingest.valid_date(F.col("day")).alias("d"), ingest.valid_time(F.col("time")).alias("t")).collect()
    assert [tuple(r) for r in checks] == [(True, False), (False, True), (True, True)]


def test_histogram_rows_are_inside_their_edges(spark):
    values = [i / 10 for i in range(-300, 301)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in profile.histogram(df, ["v"], 50).collect():
        assert r.n == sum(r.lower <= v and (v < r.upper or r.bin == 50) for v in values)


def test_collinear_features_are_refused(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i * i)) for i in range(9)], "a double, b double, y double")
    with pytest.raises(ValueError, match="collinear"):
        models.fit_linear(df, ["a", "b"], "y")


def test_blanks_around_ids_are_written(spark, scratch_dir):
    clean = spark.createDataFrame([("1_24", " a", "p ", 1)], "part string, dev_id string, post_id string, praise int")
    log_audit.write_reaction_parts(clean, f"{scratch_dir}/parts")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/parts").collect()] == [" a\tp \t1"]


def test_quantiles_match_numpy_in_every_group(spark):
    values = {"a": [3.0, 1.0, 1.0, 2.0, 9.5], "b": [7.0], None: [2.0, 4.0], "none": []}
    rows = [(g, v) for g, found in values.items() for v in [*found, None]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.quantiles for r in ordering.quantiles(df, "v", [0.0, 0.3, 0.5, 1.0], ["g"]).collect()}
    assert got.keys() == {"a", "b", None}
    for g, found in got.items():
        assert found == pytest.approx(list(np.quantile(values[g], [0.0, 0.3, 0.5, 1.0])))
    assert ordering.quantiles(df.where("v > 100"), "v", [0.5]).count() == 0
    assert tuple(profile.box_summary(df.where("v > 100"), "v").first()) == (0, *[None] * 6, 0)


def test_any_number_of_categories_is_encoded(spark):
    df = spark.range(12_000).select(F.when(F.col("id") > 0, F.format_string("%05d", "id")).alias("c"), F.lit(2.0).alias("x"),
                                    F.lit(None).cast("string").alias("empty"))
    encoded, names = features.encode_categories(df, {"c": "c_", "empty": "e_"}, ["x"])
    assert names == ["x", *[f"c_{i:05d}" for i in range(1, 12_000)]]
    rows = {r.c: r.features for r in encoded.where("c IS NULL OR c = '00007'").collect()}
    assert rows[None].toArray().nonzero()[0].tolist() == [0]
    assert rows["00007"].toArray().nonzero()[0].tolist() == [0, 7]
