"""Credit scoring study over the application extract: profiles, screening and a risk model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.operators import profile
from tabular_spark.operators.audit import null_profile
from tabular_spark.operators.features import encode_categories, fill_constant, fill_mean, one_hot
from tabular_spark.operators.ordering import average_rank, prefix_sum
from tabular_spark.operators.splits import sample_with_replacement, split_random
from tabular_spark.sources.tables import read_table

# Numeric measure columns of the extract, in table order.
MEASURES = ["age", "credit_score", "annual_income", "months_employed", "months_at_address", "n_credit_cards",
            "n_loans", "loan_amount", "loan_term_months", "revolving_utilization", "debt_to_income",
            "n_late_30_59", "n_late_60_89", "n_late_90_plus", "n_inquiries_6m", "savings_balance", "home_owner"]
# Area classes of the extract: rural, suburban, urban.
AREA_CLASSES = ["R", "S", "U"]


def _applicants(spark, root):
    return read_table(spark, root, "applicants")


def credit_score_box(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the credit score."""
    return profile.box_summary(_applicants(spark, root), "credit_score")


def credit_score_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of the credit score on a 200-point grid."""
    return profile.density_curve(_applicants(spark, root), "credit_score", points=200)


def credit_score_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Applications more than two deviations from the trimmed mean of distinct scores."""
    return profile.trimmed_zscore_outliers(_applicants(spark, root), "credit_score", 2.0, keep=["applicant_id"]) \
        .select("applicant_id", F.col("credit_score").cast("double"), F.col("z").cast("double"))


def credit_score_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Tie-averaged ascending rank of every scored application."""
    return average_rank(_applicants(spark, root), "credit_score").select("applicant_id", "credit_score", "rank")


def applicant_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every pair of the target and the measures."""
    return profile.correlation_matrix(_applicants(spark, root), ["target"] + MEASURES)


def spearman_with_target(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Pearson and Spearman correlation of each feature with the target.

    Each feature is taken over the rows where it is set. The data is turned
    long, counted per (feature, value, target), and ranks come from running
    sums over distinct values per feature, so no task holds a column's rows. Spearman is then the
    Pearson correlation of the weighted rank pairs.
    """
    long = df.select(target, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                         F.col(f).cast("double").alias("x")) for f in features])))
    long = long.filter(F.col("x").isNotNull()).withColumn("y", F.col(target).cast("double"))
    cells = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    pearson = long.groupBy("feature").agg(profile.pearson("x", "y").alias("pearson"))

    x_ranks = _rank_within(cells, "feature", "x")
    y_ranks = _rank_within(cells, "feature", "y")
    ranked = (cells.join(x_ranks, ["feature", "x"]).join(y_ranks, ["feature", "y"]))
    totals = cells.groupBy("feature").agg(F.sum("c").alias("n"))  # one row per feature
    middle = (F.col("n") + 1) / 2.0
    ranked = (ranked.join(F.broadcast(totals), "feature")
              .withColumn("rx", F.col("rx") - middle).withColumn("ry", F.col("ry") - middle))
    w = F.col("c").cast("double")
    moments = ranked.groupBy("feature").agg(
        ((F.min("rx") < F.max("rx")) & (F.min("ry") < F.max("ry"))).alias("varies"),
        F.sum(w * F.col("rx") * F.col("rx")).alias("sxx"), F.sum(w * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(w * F.col("rx") * F.col("ry")).alias("sxy"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx")) * F.sqrt(F.col("syy")))
    spearman = F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(pearson, "feature", "left").join(moments.select("feature", spearman.alias("spearman")),
                                                        "feature", "left"))


def _rank_within(cells: DataFrame, group: str, col: str) -> DataFrame:
    """Tie-averaged rank ``r{col}`` of each distinct ``col`` value within its group, weighted by ``c``."""
    values = cells.groupBy(group, col).agg(F.sum("c").alias("_n"))
    placed = prefix_sum(values, [col], "_n", "_before", by=[group])
    return placed.select(group, col, (F.col("_before") + (F.col("_n") + 1) / 2.0).alias(f"r{col}"))


def feature_ranking(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Features with Pearson and Spearman r and their ranks by absolute value (nulls last, ties by name)."""
    scores = spearman_with_target(df, features, target)
    # One row per feature: these windows are bounded by the feature count.
    by_p = Window.orderBy(F.abs("pearson").desc_nulls_last(), "feature")
    by_s = Window.orderBy(F.abs("spearman").desc_nulls_last(), "feature")
    return scores.select("feature", F.col("pearson").cast("double"), F.col("spearman").cast("double"),
                         F.row_number().over(by_p).cast("int").alias("pearson_rank"),
                         F.row_number().over(by_s).cast("int").alias("spearman_rank"))


def applicant_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Measures ranked by |Pearson| and |Spearman| correlation with default, on distinct rows."""
    return feature_ranking(_applicants(spark, root).distinct(), MEASURES, "target")


def _filled_distinct(spark, root) -> DataFrame:
    return fill_constant(_applicants(spark, root).distinct(), 0.0, MEASURES)


def applicant_feature_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between measure columns over distinct rows, nulls as 0."""
    return profile.feature_distances(_filled_distinct(spark, root), MEASURES)


def applicant_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Average-linkage merges of the measure columns.

    Spark computes the p x p distances in one pass over the rows; the merges
    then run on those p(p-1)/2 numbers only.
    """
    dist = {(r.col_a, r.col_b): r.distance for r in applicant_feature_distances(spark, root).collect()}
    merges = profile.average_linkage(MEASURES, dist)
    return spark.createDataFrame(merges, "step int, left array<string>, right array<string>, distance double, size int")


def area_target_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per area class with a 95% normal interval, on distinct rows."""
    return profile.normal_interval(_applicants(spark, root).distinct(), "target", "area_classification")


def applicant_branch_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per branch of bank with a 95% normal interval, on distinct rows; null is a branch of its own."""
    return profile.normal_interval(_applicants(spark, root).distinct(), "target", "branch_of_bank")


def applicant_dummies(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per area class for every application."""
    return one_hot(_applicants(spark, root).select("applicant_id", "area_classification"),
                   "area_classification", "area_class_", AREA_CLASSES).drop("area_classification")


def applicant_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing measures replaced by their column mean; other columns unchanged."""
    return fill_mean(_applicants(spark, root), MEASURES)


def applicant_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, set and missing counts of every column of the extract."""
    return null_profile(_applicants(spark, root))


def applicant_outcome_profile(spark: SparkSession, root: str) -> DataFrame:
    """How each measure is spread among defaulted and other applications, with sketched quartiles."""
    return profile.describe_groups(_applicants(spark, root).distinct(), MEASURES, "target").withColumnsRenamed({"column_name": "feature", "count": "n"})


def applicant_bootstrap_sample(spark: SparkSession, root: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Fifty seeded draws with replacement; copies in the table count as separate rows."""
    df = _applicants(spark, root)
    return sample_with_replacement(df, ["applicant_id"], n, seed).select(
        F.col("draw").cast("int"), "applicant_id")


def forest_importance(df: DataFrame, names: list[str], label: str, seed: int = 11) -> DataFrame:
    """Impurity importance of each entry of the vector ``features`` from a small entropy forest, descending."""
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=5, impurity="entropy",
                                    featureSubsetStrategy="0.5", minInstancesPerNode=2, maxDepth=30, seed=seed)
    model = forest.fit(df.withColumn(label, F.col(label).cast("double")))
    weights = model.featureImportances.toArray().tolist()
    ranked = sorted(zip(names, weights), key=lambda t: (-t[1], t[0]))
    return df.sparkSession.createDataFrame(
        [(i + 1, f, float(w)) for i, (f, w) in enumerate(ranked)], "position int, forest_feature string, importance double")


def importance_vs_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Forest importance ranking beside the Spearman ranking, position by position."""
    filled = _filled_distinct(spark, root)
    importance = forest_importance(*encode_categories(filled, {}, MEASURES), "target")
    spear = feature_ranking(filled, MEASURES, "target").select(
        F.col("spearman_rank").alias("position"), F.col("feature").alias("spearman_feature"), "spearman")
    return importance.join(spear, "position").select("position", "forest_feature", "importance",
                                                     "spearman_feature", "spearman")


def risk_model_inputs(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Distinct rows, measures filled with 0, with the vector ``features`` of measures and one-hot categories; its names."""
    clean = fill_constant(df.distinct(), 0.0, MEASURES)
    return encode_categories(clean, {"area_classification": "area_class_", "branch_of_bank": "branch_"}, MEASURES)


def fit_risk(df: DataFrame, c: float = 1.0, test_ratio: float = 0.4, seed: int = 42):
    """Splits distinct rows 60/40 (exact, seeded) and fits L2 logistic regression on the training rows.

    Returns all rows with ``is_test``, a function that adds ``probability`` and ``prediction`` to such rows, and the
    feature names. The L2 strength follows the ``C`` convention: the summed log-loss times C
    plus half the squared weights, i.e. ``regParam = 1 / (C * n_train)`` on
    MLlib's mean loss, without standardisation and with a free intercept.
    """
    clean, features = risk_model_inputs(df)
    split = split_random(clean, "applicant_id", test_ratio, seed, rounding="ceil")
    train = split.filter(~F.col("is_test")).withColumn("label", F.col("target").cast("double"))
    n_train = train.count()
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=1.0 / (c * max(n_train, 1)),
                               elasticNetParam=0.0, standardization=False, fitIntercept=True, probabilityCol="_both",
                               predictionCol="_class", maxIter=200).fit(train)

    def score(rows: DataFrame) -> DataFrame:
        scored = model.transform(rows).withColumn("probability", vector_to_array("_both")[1])
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    return split, score, features


def score_risk(df: DataFrame, **options):
    """Held-out scores of the risk model; see ``fit_risk``. Returns (scores, accuracy, training rows, feature names)."""
    split, score, features = fit_risk(df, **options)
    scores = score(split.filter("is_test")).select("applicant_id", "probability", "prediction", "target")
    accuracy = scores.agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))
    return scores.drop("target"), accuracy, split.filter("NOT is_test"), features


def write_risk_study(spark: SparkSession, root: str, path: str) -> None:
    """Writes the held-out scores, their accuracy and both feature rankings of the training rows as Parquet folders."""
    scores, accuracy, train, features = score_risk(_applicants(spark, root))
    tables = {"scores": scores, "accuracy": accuracy, "correlation_ranking": feature_ranking(train, MEASURES, "target"),
              "importance_ranking": forest_importance(train, features, "target")}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")


def risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Held-out default probabilities of the L2 logistic risk model."""
    return score_risk(_applicants(spark, root))[0]


# DuckDB SQL stating the exact results of the credit queries.
CREDIT_SCORE_BOX_SQL = """
WITH v AS (SELECT credit_score AS v FROM applicants WHERE credit_score IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT (SELECT MIN(v) FROM v, q WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw,
             (SELECT MAX(v) FROM v, q WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw)
SELECT COUNT(*)::BIGINT AS n, AVG(v) AS mean, ANY_VALUE(q1), ANY_VALUE(med), ANY_VALUE(q3), ANY_VALUE(lw), ANY_VALUE(uw),
       COUNT(*) FILTER (WHERE v < lw OR v > uw)::BIGINT AS n_outliers
FROM v, q, w
"""

CREDIT_SCORE_DENSITY_SQL = """
WITH v AS (SELECT credit_score AS v FROM applicants WHERE credit_score IS NOT NULL),
s AS (SELECT COUNT(*) AS n, stddev_samp(v) AS s, MIN(v) AS a, MAX(v) AS b FROM v),
g AS (SELECT range::INTEGER AS point, a + range * (b - a) / 199 AS x, s * pow(n, -0.2) AS h, n
      FROM s, range(200) WHERE n >= 2 AND s > 0)
SELECT point, x, SUM(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / (h * sqrt(2 * pi()))) / ANY_VALUE(n) AS density
FROM g, v GROUP BY point, x
"""

CREDIT_SCORE_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT credit_score AS v FROM applicants WHERE credit_score IS NOT NULL),
i AS (SELECT v FROM d WHERE v > (SELECT MIN(v) FROM d) AND v < (SELECT MAX(v) FROM d)),
m AS (SELECT AVG(v) AS mu, stddev_pop(v) AS sigma FROM i)
SELECT applicant_id, credit_score, (credit_score - mu) / sigma AS z FROM applicants, m
WHERE credit_score IS NOT NULL AND sigma > 0 AND abs((credit_score - mu) / sigma) > 2
"""

CREDIT_SCORE_RANKS_SQL = """
SELECT applicant_id, credit_score,
       (rank() OVER (ORDER BY credit_score) + COUNT(*) OVER (PARTITION BY credit_score) - 1 + rank() OVER (ORDER BY credit_score)) / 2.0 AS rank
FROM applicants WHERE credit_score IS NOT NULL
"""

_ALL_NUMERIC = ["target"] + MEASURES


def _corr_sql() -> str:
    parts = []
    for i, a in enumerate(_ALL_NUMERIC):
        for b in _ALL_NUMERIC[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a})::BIGINT AS n, "
                f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
                f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r "
                f"FROM applicants")
    return "\nUNION ALL ".join(parts)


APPLICANT_CORRELATIONS_SQL = _corr_sql()


def _distance_sql() -> str:
    parts = []
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                         f"sqrt(SUM(pow(COALESCE({a}, 0) - COALESCE({b}, 0), 2))) AS distance FROM d")
    return "WITH d AS (SELECT DISTINCT * FROM applicants)\n" + "\nUNION ALL ".join(parts)


APPLICANT_FEATURE_DISTANCES_SQL = _distance_sql()

AREA_TARGET_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM applicants)
SELECT area_classification, COUNT(*)::BIGINT AS n, AVG(target) AS rate,
       AVG(target) - 1.96 * stddev_samp(target) / sqrt(COUNT(*)) AS lower,
       AVG(target) + 1.96 * stddev_samp(target) / sqrt(COUNT(*)) AS upper
FROM d GROUP BY area_classification
"""

APPLICANT_BRANCH_RATES_SQL = """
WITH s AS (SELECT branch_of_bank, COUNT(*)::BIGINT AS n, AVG(target) AS rate, stddev_samp(target) / sqrt(COUNT(*)) AS e
           FROM (SELECT DISTINCT * FROM applicants) GROUP BY branch_of_bank)
SELECT branch_of_bank, n, rate, rate - 1.96 * e AS lower, rate + 1.96 * e AS upper FROM s
"""

APPLICANT_DUMMIES_SQL = """
SELECT applicant_id, COALESCE((area_classification = 'R')::INTEGER, 0) AS area_class_R,
       COALESCE((area_classification = 'S')::INTEGER, 0) AS area_class_S,
       COALESCE((area_classification = 'U')::INTEGER, 0) AS area_class_U
FROM applicants
"""

APPLICANT_MEAN_FILL_SQL = "SELECT applicant_id, target, " + ", ".join(
    f"COALESCE({c}, AVG({c}) OVER ()) AS {c}" if c in MEASURES else c
    for c in ["age", "credit_score", "area_classification", "branch_of_bank"] + MEASURES[2:]) + " FROM applicants"

APPLICANT_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, COUNT({c})::BIGINT AS n_non_null, "
    f"(COUNT(*) - COUNT({c}))::BIGINT AS n_null FROM applicants"
    for i, (c, t) in enumerate([("applicant_id", "bigint"), ("target", "int"), ("age", "double"),
                                ("credit_score", "double"), ("area_classification", "string"),
                                ("branch_of_bank", "string")] + [(m, "double") for m in MEASURES[2:]]))
