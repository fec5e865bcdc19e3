"""Scorecard work on credit applications: which measures tell defaults apart, and how good the risk model is."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.operators.models import logistic
from tabular_spark.operators.ordering import prefix_sum
from tabular_spark.plans.credit import MEASURES, fit_risk
from tabular_spark.session import checkpoint_root
from tabular_spark.sources.tables import read_table

BINS = 10


def information_value(df: DataFrame, features: list[str], target: str, bins: int = BINS) -> DataFrame:
    """Weight of evidence of equal-depth bins of each feature, and the feature's information value.

    Nulls and NaN are bin 0. Edges are the sorted values at every (n div ``bins``)th place. Values are counted first, so
    no task holds the rows of a feature, and a value that many rows share is one row.
    """
    pairs = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in features]
    values = (df.select(F.col(target).alias("_target"), F.inline(F.array(*pairs))).groupBy("feature", "value")
              .agg(F.count("*").alias("n"), F.count_if(F.col("_target") == 1).alias("defaults")))
    known = values.where("value IS NOT NULL")
    sizes = known.groupBy("feature").agg(F.sum("n").alias("size"))
    placed = prefix_sum(known, ["value"], "n", "before", by=["feature"]).join(sizes, "feature")
    starts = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.floor(F.col("size") / bins) * i)
    is_edge = F.exists(starts, lambda at: (at >= F.col("before")) & (at < F.col("before") + F.col("n")))
    edges = placed.where(is_edge).groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("edges"))
    own_bin = F.when(F.col("value").isNull(), 0).otherwise(F.size(F.filter("edges", lambda e: e <= F.col("value"))))
    binned = (values.join(edges, "feature", "left").withColumn("bin", own_bin)
              .groupBy("feature", "bin", F.when(F.col("bin") > 0, F.get("edges", F.col("bin") - 1)).alias("lower"))
              .agg(F.sum("n").alias("n"), F.sum("defaults").alias("defaults")))
    totals = binned.groupBy("feature").agg(F.sum("defaults").alias("bad"), F.sum(F.col("n") - F.col("defaults")).alias("good"))
    good = F.try_divide(F.col("n") - F.col("defaults"), F.col("good"))
    bad = F.try_divide(F.col("defaults"), F.col("bad"))
    shares = binned.join(totals, "feature").withColumn("g", good).withColumn("d", bad)
    shares = shares.withColumn("woe", F.when((F.col("g") > 0) & (F.col("d") > 0), F.log(F.col("g") / F.col("d"))))
    worth = shares.groupBy("feature").agg(F.coalesce(F.sum((F.col("g") - F.col("d")) * F.col("woe")), F.lit(0.0)).alias("iv"))
    return shares.join(worth, "feature").select("feature", "bin", "lower", "n", "defaults", "woe", "iv")


def applicant_information_value(spark: SparkSession, root: str) -> DataFrame:
    """Weight of evidence and information value of every credit measure, on distinct applications."""
    return information_value(read_table(spark, root, "applicants").distinct(), MEASURES, "target")


def scorecard_points(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Points for each bin of each feature that add up to the log-odds that ``target`` isn't 1, from a base.

    A logistic model is fitted on the weights of evidence of a row's bins. Only edges and weights of the bins, at most
    ``BINS`` + 1 for each feature, reach the driver.
    """
    checkpoint_root(df.sparkSession)
    bins = information_value(df, features, target).checkpoint()
    known = {name: ([], {0: 0.0}) for name in features}
    for r in bins.orderBy("feature", "bin").collect():
        edges, woe = known[r.feature]
        woe[r.bin] = r.woe or 0.0
        if r.bin:
            edges.append((r.lower, r.bin))
    inputs = []
    for name, (edges, woe) in known.items():
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        weight = F.lit(woe[0])
        for lower, number in edges:
            weight = F.when(value >= lower, woe[number]).otherwise(weight)
        inputs.append(weight.cast("double").alias(name))
    rows = df.select((~F.col(target).eqNullSafe(F.lit(1))).cast("double").alias("label"), F.array(*inputs).alias("woe"))
    rows = rows.select("label", array_to_vector("woe").alias("features")).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return df.sparkSession.createDataFrame([], "feature string, bin int, lower double, woe double, points double")
    model = logistic(1.0, rows.count()).setTol(1e-12).fit(rows)
    weights = F.create_map(*[F.lit(x) for pair in zip(features, map(float, model.coefficients)) for x in pair])
    points = F.coalesce(weights[F.col("feature")] * F.col("woe"), F.lit(0.0))
    return bins.select("feature", F.col("bin").cast("int").alias("bin"), "lower", "woe", points.alias("points")).union(
        df.sparkSession.createDataFrame([("base", 0, None, None, float(model.intercept))],
                                        "feature string, bin int, lower double, woe double, points double"))


def risk_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The credit measures as a scorecard, fitted on distinct applications."""
    return scorecard_points(read_table(spark, root, "applicants").distinct(), MEASURES, "target")


def area_under_curve(scored: DataFrame, score: str, label: str, by: str) -> DataFrame:
    """Per group, the share of pairs of a 1 and a 0 in which the 1 has the higher score; ties count half.

    Rows are counted by score first, and the zeros below each score come from running sums. Null without pairs.
    """
    counts = scored.groupBy(by, score).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) != 1).alias("zeros"))
    placed = prefix_sum(counts, [score], "zeros", "below", by=[by])
    won = F.sum(F.col("ones").cast("double") * (F.col("below") + F.col("zeros") / 2))
    return placed.groupBy(by).agg(F.try_divide(won, F.sum("ones").cast("double") * F.sum("zeros")).alias("auc"))


def risk_model_report(spark: SparkSession, root: str) -> DataFrame:
    """How well the risk model tells defaults apart, on the applications it was fitted on and on held-out ones."""
    checkpoint_root(spark)
    rows, model, _ = fit_risk(read_table(spark, root, "applicants"))
    scored = model(rows).select(F.when(F.col("is_test"), "test").otherwise("train").alias("part"), "target", "probability",
                                "prediction").checkpoint()
    commoner = scored.where("part = 'train'").agg((F.avg("target") > 0.5).cast("int")).scalar()
    share = lambda condition: F.avg(condition.cast("double"))
    report = scored.groupBy("part").agg(
        F.count("*").alias("n"), F.count_if(F.col("target") == 1).alias("defaults"),
        share(F.col("prediction") == F.col("target")).alias("accuracy"), share(F.col("target") == commoner).alias("baseline"))
    return report.join(area_under_curve(scored, "probability", "target", "part"), "part")


def _information_value_sql() -> str:
    long = "\nUNION ALL ".join(f"SELECT '{c}' AS feature, CASE WHEN NOT isnan({c}) THEN {c} END AS v, target FROM a" for c in MEASURES)
    return f"""WITH a AS (SELECT DISTINCT * FROM applicants), l AS ({long}),
s AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS place, count(*) OVER (PARTITION BY feature) // {BINS} AS step
      FROM l WHERE v IS NOT NULL),
e AS (SELECT DISTINCT feature, v AS edge FROM s, range({BINS}) r(i) WHERE place = step * i),
b AS (SELECT feature, target, (SELECT count(*) FROM e WHERE e.feature = l.feature AND edge <= v) AS bin,
             (SELECT max(edge) FROM e WHERE e.feature = l.feature AND edge <= v) AS lower FROM l),
c AS (SELECT feature, bin, lower, count(*) AS n, count(*) FILTER (target = 1) AS defaults FROM b GROUP BY ALL),
w AS (SELECT *, (n - defaults) / sum(n - defaults) OVER f AS g, defaults / sum(defaults) OVER f AS d FROM c WINDOW f AS (PARTITION BY feature)),
x AS (SELECT *, CASE WHEN g > 0 AND d > 0 THEN ln(g / d) END AS woe FROM w)
SELECT feature, bin::INT, lower, n, defaults, woe, coalesce(sum((g - d) * woe) OVER (PARTITION BY feature), 0) AS iv FROM x"""


APPLICANT_INFORMATION_VALUE_SQL = _information_value_sql()
