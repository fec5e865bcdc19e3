"""Engagement forest: trains on the first date slice, scores the two later slices.

The labelled table is first written as one JSON folder per slice (cutting
the lineage of the log cleaning) and read back, so training and scoring do
not recompute the dedup and joins. The fitted model is saved, loaded again
and the loaded copy scores the later slices. The reports train a forest of their own unless
they are given a finished ``run``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import hash_encode
from tabular_spark.plans.engagement import engagement_table, write_engagement_slices
from tabular_spark.session import scratch_path

TRAIN_SLICE = "1_24"
SCORED_SLICES = ["25_27", "28_30"]
FEATURES = ["view_n", "click_n", "dev_hash", "post_hash", "date_hash"]
NUM_CLASSES = 3
ROWS_A_TASK = 200_000  # a row takes about 500 bytes while the forest learns, most of them for its part in each tree
TABLE_SCHEMA = ("dev_id STRING, post_id STRING, stat_date STRING, view_n BIGINT, click_n BIGINT, praise INT, "
                "label INT, slice STRING")


def with_features(table: DataFrame) -> DataFrame:
    """Counts plus 32-bit hashes of the ids and date as continuous features; label as a 3-class nominal."""
    label_meta = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES, "name": "label_d"}}
    df = table.select("*", hash_encode("dev_id").alias("dev_hash"), hash_encode("post_id").alias("post_hash"),
                      hash_encode("stat_date").alias("date_hash"),
                      F.col("label").cast("double").alias("label_d", metadata=label_meta))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def forest(seed: int = 17) -> RandomForestClassifier:
    """100 entropy trees of depth 5 with 32 bins and the default per-node feature subset."""
    return RandomForestClassifier(labelCol="label_d", featuresCol="features", numTrees=100, impurity="entropy",
                                  maxDepth=5, maxBins=32, featureSubsetStrategy="auto", seed=seed)


def in_even_parts(rows: DataFrame, most: int = ROWS_A_TASK) -> DataFrame:
    """The same rows in parts of about ``most`` at the most, so that what a task learns from doesn't grow with the table."""
    parts = -(-rows.count() // most)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


@dataclass
class EngagementRun:
    table: DataFrame
    model_path: str
    scored: DataFrame     # slice, label, prediction for the scored slices, also written as lines below scored/


def train_engagement_forest(spark: SparkSession, root: str, work_dir: str | None = None) -> EngagementRun:
    work_dir = work_dir or scratch_path(spark, "engagement")
    table_path = f"{work_dir}/table"
    write_engagement_slices(engagement_table(spark, root), table_path)
    table = spark.read.schema(TABLE_SCHEMA).json(table_path)
    train = in_even_parts(with_features(table.filter(F.col("slice") == TRAIN_SLICE)).select("features", "label_d"))
    model_path = f"{work_dir}/model"
    forest().fit(train).write().overwrite().save(model_path)
    loaded = RandomForestClassificationModel.load(model_path)
    scored = loaded.transform(with_features(table.filter(F.col("slice").isin(*SCORED_SLICES)))).select(
        "slice", "label", F.col("prediction").cast("int").alias("prediction")).checkpoint()
    write_scored_lines(scored, f"{work_dir}/scored")
    return EngagementRun(table, model_path, scored)


def write_scored_lines(scored: DataFrame, path: str) -> None:
    """``(label,prediction)`` text lines, one folder per scored slice."""
    (scored.select("slice", F.format_string("(%d,%d)", "label", "prediction").alias("value"))
     .write.mode("overwrite").partitionBy("slice").text(path))


def engagement_forest(spark: SparkSession, root: str, run: EngagementRun | None = None) -> DataFrame:
    """Rows and error rate of the forest on each scored slice."""
    run = run or train_engagement_forest(spark, root)
    return run.scored.groupBy("slice").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error_rate"))


def engagement_confusion(spark: SparkSession, root: str, run: EngagementRun | None = None) -> DataFrame:
    """Counts of (label, prediction) pairs per scored slice."""
    run = run or train_engagement_forest(spark, root)
    return run.scored.groupBy("slice", "label", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def engagement_forest_nodes(spark: SparkSession, root: str, run: EngagementRun | None = None) -> DataFrame:
    """Every node of the saved forest as a row, read from the model's own Parquet data."""
    run = run or train_engagement_forest(spark, root)
    nodes = spark.read.parquet(f"{run.model_path}/data")
    d = F.col("nodeData")
    return nodes.select(
        F.col("treeID").cast("int").alias("tree_id"), d.id.cast("int").alias("node_id"),
        (d.leftChild < 0).alias("is_leaf"), d.prediction.cast("int").alias("prediction"),
        d.impurity.alias("impurity"), d.gain.alias("gain"), d.rawCount.cast("bigint").alias("n_rows"),
        F.when(d.leftChild >= 0, d.split.featureIndex).cast("int").alias("feature_index"),
        F.when(d.leftChild >= 0, F.get(d.split.leftCategoriesOrThreshold, 0)).alias("threshold"),
        F.when(d.leftChild >= 0, d.leftChild).cast("int").alias("left_child"),
        F.when(d.leftChild >= 0, d.rightChild).cast("int").alias("right_child"),
    ).withColumn("feature", F.when(F.col("feature_index").isNotNull(),
                                                    F.element_at(F.array(*[F.lit(f) for f in FEATURES]),
                                                                 F.col("feature_index") + 1)))
