import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.operators import models
from tabular_spark.operators.splits import last_digest_byte
from tabular_spark.plans import advertising as A
from tabular_spark.plans import flowers as FL
from tabular_spark.plans import housing as H

EXACT = [
    (A.ad_centered_features, A.AD_CENTERED_FEATURES_SQL),
    (A.ad_feature_target_pairs, A.AD_FEATURE_TARGET_PAIRS_SQL),
    (A.ad_loss_surface, A.AD_LOSS_SURFACE_SQL),
    (FL.flower_label_codes, FL.FLOWER_LABEL_CODES_SQL),
    (FL.flower_ranges, FL.FLOWER_RANGES_SQL),
    (FL.flower_feature_grid, FL.FLOWER_FEATURE_GRID_SQL),
    (H.describe_districts, H.DESCRIBE_DISTRICTS_SQL),
    (H.district_histograms, H.DISTRICT_HISTOGRAMS_SQL),
    (H.ocean_proximity_counts, H.OCEAN_PROXIMITY_COUNTS_SQL),
    (H.income_strata, H.INCOME_STRATA_SQL),
    (H.district_hash_split, H.DISTRICT_HASH_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_study_queries_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def _ols(pdf, cols):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
    beta, *_ = np.linalg.lstsq(x, pdf["sales"].to_numpy(float), rcond=None)
    return beta, x


def test_linear_fit_matches_numpy(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/ad_markets.parquet").toPandas()
    beta, x = _ols(pdf, A.SPENDS)
    got = {r.term: r.coefficient for r in A.fit_ad_linear(spark, sf001).collect()}
    for term, b in zip(["intercept"] + A.SPENDS, beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-9)
    m = A.ad_regression_metrics(spark, sf001).collect()[0]
    resid = pdf["sales"].to_numpy() - x @ beta
    assert math.isclose(m.sse, float(resid @ resid), rel_tol=1e-6)
    assert math.isclose(m.mae, float(np.abs(resid).mean()), rel_tol=1e-6)
    preds = A.ad_predictions(spark, sf001).collect()
    assert len(preds) == len(pdf)


def test_batch_descent_matches_row_loop(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/ad_markets.parquet").toPandas()
    x = np.column_stack([pdf.tv - pdf.tv.mean(), pdf.radio - pdf.radio.mean()])
    y = (pdf.sales - pdf.sales.mean()).to_numpy()
    theta = np.zeros(2)
    for _ in range(500):
        theta = theta - A.BATCH_STEP * x.T @ (x @ theta - y) / len(y)
    last = A.ad_batch_descent(spark, sf001).orderBy(F.desc("step")).first()
    assert last.step == 500
    assert math.isclose(last.theta_tv, theta[0], rel_tol=1e-9)
    assert math.isclose(last.theta_radio, theta[1], rel_tol=1e-9)
    r = x @ theta - y
    assert math.isclose(last.sse, float(r @ r), rel_tol=1e-9)


def test_descent_divergence_fails():
    m = {"n": 2, "xtx": np.array([[1e6]]), "xty": np.array([1.0]), "yty": 1.0}
    with pytest.raises(ArithmeticError):
        models.batch_descent(m, 10.0, 500)


def test_sgd_one_shard_is_sequential(spark, sf001):
    row = A.ad_sgd(spark, sf001, shards=1).collect()[0]
    assert row.shards == 1
    pdf = spark.read.parquet(f"{sf001}/ad_markets.parquet").toPandas().sort_values("market_id")
    pdf = pdf.assign(tv=pdf.tv - pdf.tv.mean(), radio=pdf.radio - pdf.radio.mean(), sales=pdf.sales - pdf.sales.mean())
    theta = models.sgd_shard(pdf, ["tv", "radio"], "sales", A.SGD_STEP, 500, 0.0)
    assert math.isclose(row.theta_tv, theta[0], rel_tol=1e-9)
    assert math.isclose(row.theta_radio, theta[1], rel_tol=1e-9)


def test_sgd_shards_are_spread_over_tasks(spark):
    """Shards give the sequential result although no task gets all rows of one."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"id": rng.permutation(600), "a": rng.normal(size=600), "b": rng.normal(size=600), "y": rng.normal(size=600)})
    pdf["shard"] = pdf["id"] % 2
    names = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        fitted = models.sharded_sgd(spark.createDataFrame(pdf), ["a", "b"], "y", "shard", "id", 0.01, 20, 0.1).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.shard for r in fitted) == [0, 1]
    for r in fitted:
        rows = pdf[pdf["shard"] == r.shard].sort_values("id")
        assert np.allclose(r.theta, models.sgd_shard(rows, ["a", "b"], "y", 0.01, 20, 0.1), rtol=1e-9)


def test_sgd_time_does_not_grow_with_rows_times_epochs(spark, scratch_dir):
    """A million markets: a loop over rows in each of the 500 epochs would take many minutes."""
    spark.range(1_000_000).selectExpr("id market_id", "rand(1) * 9 tv", "rand(2) * 9 radio", "0D newspaper", "tv + 2 * radio sales"
                                      ).write.parquet(f"{scratch_dir}/ad_markets.parquet")
    started = time.monotonic()
    row = A.ad_sgd(spark, scratch_dir).collect()[0]
    assert time.monotonic() - started < 120
    assert math.isclose(row.theta_tv, 1, rel_tol=1e-6) and math.isclose(row.theta_radio, 2, rel_tol=1e-6)


def test_compare_feature_sets_laws(spark, sf001):
    rows = {r.feature_set: r for r in A.compare_ad_feature_sets(spark, sf001).collect()}
    n = spark.read.parquet(f"{sf001}/ad_markets.parquet").count()
    for r in rows.values():
        assert r.n_test == math.ceil(0.25 * n) and r.n_train == n - r.n_test
    assert rows["tv"].train_rmse >= rows["tv+radio"].train_rmse - 1e-9
    assert rows["tv+radio"].train_rmse >= rows["tv+radio+newspaper"].train_rmse - 1e-9


def test_hash_split_known_bytes(spark):
    ids = [0, 1, 2, 3, 4, 5, 255, 256, 2**40, -1]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(last_digest_byte("id")).collect()]
    assert got == [116, 203, 100, 244, 18, 16, 213, 118, 175, 8]
    many = spark.range(15000).select(last_digest_byte("id").alias("b"))
    assert many.filter(F.col("b") < 51.2).count() == 3074


def test_random_split_exact_and_stable(spark, sf001):
    a = H.district_random_split(spark, sf001)
    n = a.count()
    assert a.filter("is_test").count() == math.floor(0.2 * n)
    shuffled = spark.read.parquet(f"{sf001}/districts.parquet").repartition(7)
    from tabular_spark.operators.splits import split_random
    b = split_random(shuffled.select("district_id"), "district_id", 0.2, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select("district_id", "is_test").collect()))


def test_flower_label_codes_fail_on_unknown(spark):
    from tabular_spark.functions.columns import map_values
    df = spark.createDataFrame([("alpina",), ("rosa",)], "species string")
    with pytest.raises(Exception):
        df.select(map_values("species", FL.SPECIES_CODES)).collect()


def test_flower_ovr_beats_majority(spark, sf001):
    rows = FL.flower_logistic_ovr(spark, sf001).collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    labels = [r.label for r in rows]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    assert acc > majority


def test_flower_cv_and_grid(spark, sf001):
    cv = FL.flower_logistic_cv(spark, sf001).collect()
    assert len(cv) == 10 and sum(r.chosen for r in cv) == 1
    assert all(0 <= r.mean_accuracy <= 1 for r in cv)
    grid = FL.flower_decision_grid(spark, sf001)
    assert grid.count() == 250_000
    assert {r.prediction for r in grid.select("prediction").distinct().collect()} <= {0, 1, 2}


def test_stratified_folds_balance(spark, sf001):
    labelled = FL.flower_labels(spark, sf001)
    folds = FL.stratified_folds(labelled, "label", "flower_id", 3, 42)
    counts = folds.groupBy("label", "fold").count().collect()
    per = {}
    for r in counts:
        per.setdefault(r.label, []).append(r["count"])
    for sizes in per.values():
        assert max(sizes) - min(sizes) <= 1


def test_joint_cross_validation_equals_separate_fits(spark, sf001):
    data = FL.stratified_folds(FL.flower_labels(spark, sf001), "label", "flower_id", 3, 42).cache()
    penalties = [0.01, 1.0, 1000.0]
    together = models.cross_validated_logistic(data, FL.MEASUREMENTS, "label", "fold", 3, 3, penalties)
    for i, c in enumerate(penalties):
        test = data.where("fold = 1")
        fitted = FL.fit_ovr(data.where("fold <> 1"), FL.MEASUREMENTS, c)
        scored = fitted.transform(FL._assembled(test, FL.MEASUREMENTS))
        assert together[i, 1] == pytest.approx(scored.where("prediction = label").count() / test.count(), abs=0.011)
    assert models.cross_validated_logistic(data.limit(0), FL.MEASUREMENTS, "label", "fold", 3, 3, penalties).tolist() == [[0.0] * 3] * 3
