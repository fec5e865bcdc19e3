"""Advertising study: sales explained by TV, radio and newspaper spend per market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.operators import models
from tabular_spark.operators.splits import split_random
from tabular_spark.sources.tables import read_table

SPENDS = ["tv", "radio", "newspaper"]
# Feature sets compared on one split, from TV alone to all three spends.
FEATURE_SETS = [("tv", ["tv"]), ("tv+radio", ["tv", "radio"]), ("tv+radio+newspaper", SPENDS)]
# Descent settings: step sizes suited to centred raw spends, 500 steps or epochs.
BATCH_STEP = 0.00025
SGD_STEP = 0.000045
ITERATIONS = 500
# Loss-surface grid: theta_tv = 0.010 + 0.001 i (70 values), theta_radio = 0.050 + 0.001 j (300 values).
SURFACE_TV = (0.010, 0.001, 70)
SURFACE_RADIO = (0.050, 0.001, 300)


def _markets(spark, root):
    return read_table(spark, root, "ad_markets")


def fit_ad_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of sales on the three spends."""
    _, model = models.fit_linear(_markets(spark, root), SPENDS, "sales")
    return models.coefficient_table(spark, SPENDS, model)


def ad_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each market's least-squares prediction beside its sales."""
    markets = _markets(spark, root)
    scored = models.predict_linear(markets, models.fit_linear(markets, SPENDS, "sales"))
    return scored.select("market_id", "sales", "prediction", (F.col("sales") - F.col("prediction")).alias("difference"))


def ad_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """SSE, MSE, RMSE and MAE of the least-squares model on all markets."""
    markets = _markets(spark, root)
    scored = models.predict_linear(markets, models.fit_linear(markets, SPENDS, "sales"))
    return models.regression_metrics(scored, "sales", "prediction")


def compare_ad_feature_sets(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train and held-out RMSE of three nested feature sets on one shared 75/25 split."""
    split = split_random(_markets(spark, root), "market_id", 0.25, seed, rounding="ceil").cache()
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    results = []
    for name, features in FEATURE_SETS:
        fitted = models.fit_linear(train, features, "sales")
        tr = models.regression_metrics(models.predict_linear(train, fitted), "sales", "prediction")
        te = models.regression_metrics(models.predict_linear(test, fitted), "sales", "prediction")
        results.append(tr.select(F.lit(name).alias("feature_set"), F.col("n").alias("n_train"),
                                 te.select("n").scalar().alias("n_test"), F.col("rmse").alias("train_rmse"),
                                 te.select("rmse").scalar().alias("test_rmse")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("feature_set", "n_train", "n_test", "train_rmse", "test_rmse")


def ad_centered_features(spark: SparkSession, root: str) -> DataFrame:
    """Spends minus their means (no scaling), sales unchanged."""
    markets = _markets(spark, root)
    means = markets.agg(*[F.avg(c).alias(c) for c in SPENDS])
    return markets.select("market_id", *[(F.col(c) - means.select(c).scalar()).alias(f"{c}_c") for c in SPENDS],
                          "sales")


def ad_feature_target_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Long table of (market, spend name, spend, sales): three rows per market."""
    return _markets(spark, root).select(
        "market_id", "sales", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                                 for c in SPENDS]))
    ).select("market_id", "feature", "value", "sales")


def ad_loss_surface(spark: SparkSession, root: str) -> DataFrame:
    """SSE of centred sales over a grid of (theta_tv, theta_radio) pairs.

    The data is reduced once to centred moments; every grid cell is then a
    quadratic form evaluated by Spark over a generated range of cells.
    """
    m = models.centred_moments(_markets(spark, root), ["tv", "radio"], "sales")
    (tt, tr), (_, rr) = m["xtx"]
    ty, ry = m["xty"]
    yy = m["yty"]
    tv0, tv_step, n_tv = SURFACE_TV
    ra0, ra_step, n_ra = SURFACE_RADIO
    cells = spark.range(n_tv * n_ra).select(
        (F.col("id") / n_ra).cast("int").alias("i"), (F.col("id") % n_ra).cast("int").alias("j"))
    a = F.lit(tv0) + F.lit(tv_step) * F.col("i")
    b = F.lit(ra0) + F.lit(ra_step) * F.col("j")
    sse = a * a * tt + 2 * a * b * tr + b * b * rr - 2 * a * ty - 2 * b * ry + F.lit(yy)
    return cells.select("i", "j", a.alias("theta_tv"), b.alias("theta_radio"), sse.alias("sse"))


def ad_batch_descent(spark: SparkSession, root: str) -> DataFrame:
    """Batch gradient descent on centred TV and radio, one row per step."""
    m = models.centred_moments(_markets(spark, root), ["tv", "radio"], "sales")
    means = m["means"]
    rows = []
    for step, theta, sse in models.batch_descent(m, BATCH_STEP, ITERATIONS):
        intercept = means["sales"] - theta[0] * means["tv"] - theta[1] * means["radio"]
        rows.append((step, float(theta[0]), float(theta[1]), float(intercept), sse))
    return spark.createDataFrame(rows, "step int, theta_tv double, theta_radio double, intercept double, sse double")


def ad_sgd(spark: SparkSession, root: str, shards: int = 8, seed: int = 42) -> DataFrame:
    """SGD on centred TV and radio for 500 epochs, parameter-averaged over shards.

    Markets are dealt into a fixed number of hash shards, whatever their number,
    so the method is the same at every size. Each shard gets the result of the
    sequential per-row update in market order, and the shard coefficients are
    averaged (one shard gives exactly the sequential result). The averaged model
    is scored on all rows by Spark.
    """
    markets = _markets(spark, root)
    means = markets.agg(*[F.avg(c).alias(c) for c in ["tv", "radio", "sales"]])
    centred = markets.select("market_id", *[(F.col(c) - means.select(c).scalar()).alias(c)
                                            for c in ["tv", "radio", "sales"]])
    sharded = centred.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "market_id"), F.lit(shards)))

    per_shard = models.sharded_sgd(sharded, ["tv", "radio"], "sales", "shard", "market_id", SGD_STEP, ITERATIONS, 0.0).select(
        F.col("theta")[0].alias("theta_tv"), F.col("theta")[1].alias("theta_radio"))
    averaged = per_shard.agg(F.avg("theta_tv").alias("theta_tv"), F.avg("theta_radio").alias("theta_radio"),
                             F.count(F.lit(1)).alias("shards")).cache()
    t_tv = averaged.select("theta_tv").scalar()
    t_ra = averaged.select("theta_radio").scalar()
    err = t_tv * F.col("tv") + t_ra * F.col("radio") - F.col("sales")
    scored = centred.agg(F.sum(err * err).alias("sse"))
    intercept = means.select("sales").scalar() - t_tv * means.select("tv").scalar() - t_ra * means.select("radio").scalar()
    return scored.select(t_tv.alias("theta_tv"), t_ra.alias("theta_radio"), intercept.alias("intercept"), "sse",
                         F.lit(ITERATIONS).alias("epochs"),
                         averaged.select(F.col("shards").cast("int")).scalar().alias("shards"))


# DuckDB SQL stating the exact results of the advertising queries.
AD_CENTERED_FEATURES_SQL = """
SELECT market_id, tv - AVG(tv) OVER () AS tv_c, radio - AVG(radio) OVER () AS radio_c,
       newspaper - AVG(newspaper) OVER () AS newspaper_c, sales FROM ad_markets
"""

AD_FEATURE_TARGET_PAIRS_SQL = """
SELECT market_id, 'tv' AS feature, tv AS value, sales FROM ad_markets
UNION ALL SELECT market_id, 'radio', radio, sales FROM ad_markets
UNION ALL SELECT market_id, 'newspaper', newspaper, sales FROM ad_markets
"""

AD_LOSS_SURFACE_SQL = """
WITH c AS (SELECT tv - AVG(tv) OVER () AS t, radio - AVG(radio) OVER () AS r, sales - AVG(sales) OVER () AS y
           FROM ad_markets),
g AS (SELECT (i.range)::INTEGER AS i, (j.range)::INTEGER AS j, (0.010 + 0.001 * i.range)::DOUBLE AS a,
             (0.050 + 0.001 * j.range)::DOUBLE AS b
      FROM range(70) i, range(300) j)
SELECT i, j, a AS theta_tv, b AS theta_radio, SUM((a * t + b * r - y) * (a * t + b * r - y)) AS sse
FROM g, c GROUP BY i, j, a, b
"""
