"""Housing study over districts: profiles, histograms, income strata and reproducible splits."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.functions.columns import ceil_category
from tabular_spark.operators import profile
from tabular_spark.operators.audit import value_counts
from tabular_spark.operators.features import column_median, encode_categories
from tabular_spark.operators.splits import DIGESTS, split_by_hash, split_random, split_stratified
from tabular_spark.session import checkpoint_root
from tabular_spark.sources.tables import read_table

NUMERIC = ["district_id", "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms",
           "population", "households", "median_income", "median_house_value"]
PRICE = NUMERIC[-1]
# Income strata: ceil(median_income / 1.5) capped at 5.
INCOME_STEP = 1.5
INCOME_CAP = 5
TEST_RATIO = 0.2
HISTOGRAM_BINS = 50


def _districts(spark, root):
    return read_table(spark, root, "districts")


def describe_districts(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric column."""
    return profile.describe(_districts(spark, root), NUMERIC)


def district_histograms(spark: SparkSession, root: str) -> DataFrame:
    """50-bin equal-width histogram of every numeric measure."""
    return profile.histogram(_districts(spark, root), NUMERIC[1:], HISTOGRAM_BINS)


def ocean_proximity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Districts per ocean proximity category, null as its own row."""
    return value_counts(_districts(spark, root), "ocean_proximity").select(
        "ocean_proximity", F.col("n").cast("bigint"))


def income_strata(spark: SparkSession, root: str) -> DataFrame:
    """Income stratum of every district for stratified sampling."""
    return _districts(spark, root).select("district_id",
                                          ceil_category("median_income", INCOME_STEP, INCOME_CAP).alias("income_cat"))


def district_hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Test flag from the MD5 of the 8-byte id: stable for a district as data grows."""
    return _districts(spark, root).select("district_id", split_by_hash("district_id", TEST_RATIO).alias("is_test"))


def district_random_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded test set of exactly floor(0.2 n) districts."""
    return split_random(_districts(spark, root).select("district_id"), "district_id", TEST_RATIO, seed,
                        rounding="floor").select("district_id", "is_test")


def district_stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Districts with a test set that holds a fifth of every income stratum."""
    return split_stratified(income_strata(spark, root), "district_id", "income_cat", 5, seed)


def district_split_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How far the income mix of each kind of test set is from that of all districts."""
    districts = _districts(spark, root)
    hashed = {digest: split_by_hash("district_id", TEST_RATIO, digest) for digest in DIGESTS}
    flags = districts.select("district_id", ceil_category("median_income", INCOME_STEP, INCOME_CAP).alias("income_cat"),
                             *[flag.alias(name) for name, flag in hashed.items()])
    for name, split in {"random": district_random_split, "stratified": district_stratified_split}.items():
        flags = flags.join(split(spark, root).select("district_id", F.col("is_test").alias(name)), "district_id")
    marked = flags.select("income_cat", F.inline(F.array(*[
        F.struct(F.lit(name).alias("split"), F.col(name).alias("is_test")) for name in ["random", "stratified", *hashed]])))
    counts = marked.groupBy("split", "income_cat").agg(F.count("*").alias("n"), F.count_if("is_test").alias("n_test"))
    # A row per stratum is all that each of these windows sees.
    whole = Window.partitionBy("split")
    shares = counts.select("*", (F.col("n") / F.sum("n").over(whole)).alias("share"),
                           F.try_divide("n_test", F.sum("n_test").over(whole)).alias("test_share"))
    return shares.withColumn("error", F.col("test_share") / F.col("share") - 1)


def price_model_errors(districts: DataFrame, is_test: str, seed: int = 42) -> DataFrame:
    """Errors of three models of the median house value on the test districts, learned from the others only.

    The models are the mean value, least squares and a forest, over all measures and the ocean proximity. A missing
    number of bedrooms becomes the median of the training districts.
    """
    checkpoint_root(districts.sparkSession)
    bedrooms = column_median(districts.filter(~F.col(is_test)), "total_bedrooms")
    filled = districts.withColumn("total_bedrooms", F.coalesce("total_bedrooms", bedrooms))
    ready = encode_categories(filled, {"ocean_proximity": "ocean_"}, NUMERIC[1:-1])[0].select("features", PRICE, is_test).checkpoint()
    train = ready.filter(~F.col(is_test))
    models = {
        "linear": LinearRegression(labelCol=PRICE, predictionCol="linear"),
        "forest": RandomForestRegressor(labelCol=PRICE, predictionCol="forest", numTrees=60, maxDepth=12, seed=seed),
    }
    scored = ready.withColumn("mean", train.agg(F.avg(PRICE)).scalar())
    for model in models.values():
        scored = model.fit(train).transform(scored)
    errors = scored.select(is_test, F.inline(F.array(*[F.struct(F.lit(m).alias("model"), (F.col(m) - F.col(PRICE)).alias("error"))
                                                       for m in ("mean", *models)])))
    tested = F.when(F.col(is_test), F.col("error"))
    return errors.groupBy("model").agg(
        F.count_if(~F.col(is_test)).alias("n_train"), F.count_if(is_test).alias("n_test"),
        F.sqrt(F.avg(tested * tested)).alias("rmse"), F.avg(F.abs(tested)).alias("mae"))


def district_price_model(spark: SparkSession, root: str) -> DataFrame:
    """How well house values follow from the other measures, on a test set with a fifth of every income stratum."""
    split = district_stratified_split(spark, root).select("district_id", "is_test")
    return price_model_errors(_districts(spark, root).join(split, "district_id"), "is_test")


def _describe_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, AVG({c}) AS mean, stddev_samp({c}) AS std, "
             f"MIN({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
             f"quantile_cont({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM districts" for c in NUMERIC]
    return "\nUNION ALL ".join(parts)


DESCRIBE_DISTRICTS_SQL = _describe_sql()


def _histogram_sql() -> str:
    parts = []
    for c in NUMERIC[1:]:
        parts.append(f"""SELECT '{c}' AS column_name, bin, a + (bin - 1) * w AS lower, a + bin * w AS upper,
  (SELECT COUNT(*) FROM districts d WHERE d.{c} IS NOT NULL AND
     (CASE WHEN w = 0 THEN bin = 1 ELSE d.{c} >= a + (bin - 1) * w AND (bin = 50 OR d.{c} < a + bin * w) END))::BIGINT AS n
FROM (SELECT MIN({c})::DOUBLE AS a, (MAX({c}) - MIN({c})) / 50.0 AS w FROM districts) r,
     (SELECT range::INTEGER AS bin FROM range(1, 51)) b WHERE a IS NOT NULL""")
    return "\nUNION ALL ".join(parts)


DISTRICT_HISTOGRAMS_SQL = _histogram_sql()

OCEAN_PROXIMITY_COUNTS_SQL = "SELECT ocean_proximity, COUNT(*)::BIGINT AS n FROM districts GROUP BY ocean_proximity"

INCOME_STRATA_SQL = """
SELECT district_id, (CASE WHEN median_income IS NULL THEN 5 ELSE LEAST(CEIL(median_income / 1.5), 5) END)::INTEGER
       AS income_cat FROM districts
"""

DISTRICT_HASH_SPLIT_SQL = """
WITH h AS (SELECT district_id, printf('%016x', district_id) AS x FROM districts)
SELECT district_id,
       ('0x' || right(md5(from_hex(x[15:16] || x[13:14] || x[11:12] || x[9:10] || x[7:8] || x[5:6] || x[3:4]
                                   || x[1:2])), 2))::INTEGER < 51.2 AS is_test
FROM h
"""
