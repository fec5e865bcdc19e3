"""Flower species study: label codes, measurement ranges, logistic models and decision maps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import map_values
from tabular_spark.operators import models
from tabular_spark.operators.ordering import with_row_index
from tabular_spark.operators.splits import seeded_order_key
from tabular_spark.sources.tables import read_table
from tabular_spark.sources.text_lines import number_lines

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# Fixed species codes.
SPECIES_CODES = {"alpina": 0, "borealis": 1, "palustris": 2}
# Penalty candidates C = 10^(-4 + 8k/9), k = 0..9.
CV_CANDIDATES = [10 ** (-4 + 8 * k / 9) for k in range(10)]
GRID_SIZE = 500


def flower_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flowers").select(
        "flower_id", *MEASUREMENTS, map_values("species", SPECIES_CODES).cast("int").alias("label"))


def flower_label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Specimens with species mapped to 0/1/2; any other species fails the job."""
    return flower_labels(spark, root)


def flower_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum of each measurement, from one aggregate."""
    flowers = read_table(spark, root, "flowers")
    agg = flowers.agg(*[F.struct(F.lit(c).alias("feature"), F.min(c).cast("double").alias("min_value"),
                                 F.max(c).cast("double").alias("max_value")).alias(c) for c in MEASUREMENTS])
    return agg.select(F.inline(F.array(*[F.col(c) for c in MEASUREMENTS])))


def feature_grid(df: DataFrame, cols: Sequence[str], n: int = GRID_SIZE) -> DataFrame:
    """Every combination of ``n`` evenly spaced values of each column, from its minimum to its maximum.

    Column k has its steps as ``step_k``, from 0, and its values as ``x_k``, from 1 on. Cells are numbered, and the digits of a
    number in base ``n`` are its steps, so nothing is joined; the last column changes fastest.
    """
    bounds = df.agg(*[f(c).alias(f"{f.__name__}_{k}") for k, c in enumerate(cols, 1) for f in (F.min, F.max)])
    steps = [F.expr(f"id div {n ** (len(cols) - k)} % {n}").cast("int").alias(f"step_{k}") for k in range(1, len(cols) + 1)]
    cells = df.sparkSession.range(n ** len(cols)).select(*steps)
    low, high = ([bounds.select(f"{end}_{k}").scalar() for k in range(1, len(cols) + 1)] for end in ("min", "max"))
    return cells.select("*", *[(a + F.col(f"step_{k}") * (b - a) / (n - 1)).alias(f"x_{k}")
                               for k, (a, b) in enumerate(zip(low, high), 1)])


def sepal_grid(df: DataFrame) -> DataFrame:
    grid = feature_grid(df, ["sepal_length", "sepal_width"])
    return grid.select(F.col("step_1").alias("i"), F.col("step_2").alias("j"), F.col("x_1").alias("x1"), F.col("x_2").alias("x2"))


def flower_feature_grid(spark: SparkSession, root: str) -> DataFrame:
    """500 x 500 grid over the sepal length and width ranges."""
    return sepal_grid(read_table(spark, root, "flowers"))


def _assembled(df: DataFrame, cols) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(
        df.withColumn("label", F.col("label").cast("double")))


def fit_ovr(df: DataFrame, cols, c: float = 1.0):
    data = _assembled(df, cols)
    return models.one_vs_rest(c, data.count()).fit(data)


def flower_logistic_ovr(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest L2 logistic regression (C = 1) on the four measurements, scored on every specimen."""
    labelled = flower_labels(spark, root)
    model = fit_ovr(labelled, MEASUREMENTS)
    return model.transform(_assembled(labelled, MEASUREMENTS)).select(
        "flower_id", F.col("label").cast("int"), F.col("prediction").cast("int"))


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int, seed: int) -> DataFrame:
    """Adds ``fold``: rows of each class dealt round-robin into k folds in a seeded order.

    Global positions in (class, seeded hash) order come from running sums,
    minus the first position of the class, so even a class holding most of
    the rows is never ordered inside one task.
    """
    key = seeded_order_key(id_col, seed)
    bucket = F.col(label).cast("bigint") * 65536 + F.conv(F.substring(key, 1, 4), 16, 10).cast("bigint")
    indexed = with_row_index(df.withColumn("_key", key), [label, "_key", id_col], "_pos", bucket=bucket)
    starts = indexed.groupBy(label).agg(F.min("_pos").alias("_start"))
    return (indexed.join(F.broadcast(starts), label)
            .withColumn("fold", ((F.col("_pos") - F.col("_start")) % k).cast("int"))
            .drop("_key", "_pos", "_start"))


def candidate_accuracy(labelled: DataFrame, cols: Sequence[str], id_col: str, folds: int = 3, seed: int = 42) -> np.ndarray:
    """Mean accuracy of each penalty candidate on stratified folds."""
    dealt = stratified_folds(labelled, "label", id_col, folds, seed)
    data = dealt.select("fold", "label", *cols).cache()
    accuracy = models.cross_validated_logistic(data, cols, "label", "fold", len(SPECIES_CODES), folds, CV_CANDIDATES)
    data.unpersist()
    return accuracy.mean(axis=1)


def best_penalty(labelled: DataFrame, cols: Sequence[str], id_col: str) -> float:
    """The candidate with the best accuracy on stratified folds, the smallest of equally good ones."""
    return CV_CANDIDATES[int(candidate_accuracy(labelled, cols, id_col).argmax())]


def flower_logistic_cv(spark: SparkSession, root: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Mean 3-fold stratified accuracy of each penalty candidate; the best one is chosen."""
    mean_acc = candidate_accuracy(flower_labels(spark, root), MEASUREMENTS, "flower_id", folds, seed)
    best = max(range(len(CV_CANDIDATES)), key=lambda k: (mean_acc[k], -k))
    rows = [(k, float(CV_CANDIDATES[k]), float(mean_acc[k]), k == best) for k in range(len(CV_CANDIDATES))]
    return spark.createDataFrame(rows, "k int, c double, mean_accuracy double, chosen boolean")


def flower_decision_grid(spark: SparkSession, root: str) -> DataFrame:
    """Species predicted over the sepal grid by a one-vs-rest model on the two sepal measurements."""
    labelled = flower_labels(spark, root)
    model = fit_ovr(labelled, ["sepal_length", "sepal_width"])
    cells = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(sepal_grid(labelled))
    return model.transform(cells).select("i", "j", F.col("prediction").cast("int").alias("prediction"))


def space_map(labelled: DataFrame, id_col: str = "flower_id", n: int = 100) -> DataFrame:
    """Predicted species over a grid of all four measurements, counted for each pair of sepal values.

    The model's scores are plain arithmetic on the cells, which are counted where they are made.
    """
    c = best_penalty(labelled, MEASUREMENTS, id_col)
    scores = [F.lit(float(m.intercept)) + sum(F.lit(float(w)) * F.col(f"x_{k}") for k, w in enumerate(m.coefficients, 1))
              for m in fit_ovr(labelled, MEASUREMENTS, c).models]
    cells = feature_grid(labelled, MEASUREMENTS, n).select("step_1", "step_2", "x_1", "x_2", *[s.alias(f"s{k}") for k, s in enumerate(scores)])
    best = F.greatest(*[f"s{k}" for k in range(len(scores))])
    label = F.lit(len(scores) - 1)
    for k in reversed(range(len(scores) - 1)):
        label = F.when(F.col(f"s{k}") == best, k).otherwise(label)
    return (cells.groupBy(F.col("step_1").alias("i"), F.col("step_2").alias("j"))
            .agg(F.first("x_1").alias("x1"), F.first("x_2").alias("x2"), *[F.count_if(label == k).alias(f"n{k}") for k in range(len(scores))])
            .withColumn("c", F.lit(c)))


def flower_space_map(spark: SparkSession, root: str) -> DataFrame:
    """The species predicted over the whole range of all four measurements, seen over the sepal plane."""
    return space_map(flower_labels(spark, root))


def read_specimens(spark: SparkSession, path: str) -> DataFrame:
    """Specimens from text lines without a header: the measurements and the species, separated by commas.

    Empty lines are skipped; a line that can't be read, or an unknown species, fails the job.
    """
    parts = F.split("text", ",", -1)
    numbers = [F.get(parts, i).try_cast("double") for i in range(len(MEASUREMENTS))]
    good = F.size(parts) == len(MEASUREMENTS) + 1
    for number in numbers:
        good = good & number.isNotNull() & ~F.isnan(number)
    checked = lambda c: F.when(F.coalesce(good, F.lit(False)), c).otherwise(
        F.raise_error(F.concat(F.lit("not a specimen: "), F.col("text"))))
    species = map_values(F.get(parts, len(MEASUREMENTS)), SPECIES_CODES).cast("int")
    return number_lines(spark, path).where("text <> ''").select(
        "doc_id", *[checked(number).alias(name) for name, number in zip(MEASUREMENTS, numbers)], checked(species).alias("label"))


def specimen_file_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Share of the specimens in a file whose species the sepal measurements alone, and all four, tell right."""
    specimens = read_specimens(spark, path).checkpoint()
    rows = []
    for name, cols in {"sepal": MEASUREMENTS[:2], "all": MEASUREMENTS}.items():
        if specimens.isEmpty():
            break
        c = best_penalty(specimens, cols, "doc_id")
        scored = fit_ovr(specimens, cols, c).transform(_assembled(specimens, cols))
        rows.append((name, c, *scored.agg(F.count("*"), F.count_if(F.col("label") == F.col("prediction"))).first()))
    found = spark.createDataFrame(rows, "features string, c double, n bigint, correct bigint")
    return found.withColumn("accuracy", F.col("correct") / F.col("n"))


FLOWER_LABEL_CODES_SQL = """
SELECT flower_id, sepal_length, sepal_width, petal_length, petal_width,
       (CASE species WHEN 'alpina' THEN 0 WHEN 'borealis' THEN 1 WHEN 'palustris' THEN 2 END)::INTEGER AS label
FROM flowers
"""

FLOWER_RANGES_SQL = """
SELECT 'sepal_length' AS feature, MIN(sepal_length) AS min_value, MAX(sepal_length) AS max_value FROM flowers
UNION ALL SELECT 'sepal_width', MIN(sepal_width), MAX(sepal_width) FROM flowers
UNION ALL SELECT 'petal_length', MIN(petal_length), MAX(petal_length) FROM flowers
UNION ALL SELECT 'petal_width', MIN(petal_width), MAX(petal_width) FROM flowers
"""

FLOWER_FEATURE_GRID_SQL = """
WITH b AS (SELECT MIN(sepal_length) AS a1, MAX(sepal_length) AS b1, MIN(sepal_width) AS a2, MAX(sepal_width) AS b2
           FROM flowers)
SELECT i.range::INTEGER AS i, j.range::INTEGER AS j, a1 + i.range * (b1 - a1) / 499 AS x1,
       a2 + j.range * (b2 - a2) / 499 AS x2
FROM b, range(500) i, range(500) j
"""
