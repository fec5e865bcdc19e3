"""What is known of devices and posts from their logs: features from earlier days, and segments of devices."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.plans.engagement import ENGAGEMENT_TABLE_SQL, engagement_table
from tabular_spark.session import checkpoint_root

COUNTS = ["views", "clicks", "reactions"]
ACTIVITY = ["views", "clicks", "posts", "days", "reactions"]


def view_rows(engagement: DataFrame) -> DataFrame:
    """One row per device, post and day of an engagement table, in which tied reactions repeat such a row."""
    return engagement.groupBy("dev_id", "post_id", "stat_date").agg(
        F.max("view_n").alias("views"), F.max("click_n").alias("clicks"), F.count("praise").alias("reactions"))


def before_each_day(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Sums of ``COUNTS`` over the earlier days of each value of ``key``: one row per value and day."""
    days = rows.groupBy(key, "stat_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    earlier = Window.partitionBy(key).orderBy("stat_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, "stat_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in COUNTS])


HISTORY = [f"{prefix}_{c}" for prefix in ("device", "post") for c in COUNTS]


def with_history(engagement: DataFrame) -> DataFrame:
    """Adds to engagement rows what their device and their post had gathered before that day.

    Rows are summed by day before they are put in order, so a window holds the days of a device or post, not its rows.
    """
    rows = view_rows(engagement)
    return (engagement.join(before_each_day(rows, "dev_id", "device"), ["dev_id", "stat_date"])
            .join(before_each_day(rows, "post_id", "post"), ["post_id", "stat_date"]))


def engagement_history(spark: SparkSession, root: str) -> DataFrame:
    """Engagement rows with the history of their device and post, to predict reactions from."""
    return with_history(engagement_table(spark, root)).select("dev_id", "post_id", "stat_date", *HISTORY, "label", "slice")


MOST_STARTS = 20


def segment(df: DataFrame, columns: list[str], k: int = 3, seed: int = 42) -> DataFrame:
    """Adds ``segment`` (1 to k) and ``distance`` to its centre, by k-means over ln(1 + x) of ``columns``.

    With fewer than ``k`` distinct points each has a segment of its own. Starts that leave a segment empty are repeated
    with the next seed, up to ``MOST_STARTS`` times.
    """
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"_{c}") for c in columns]
    checkpoint_root(df.sparkSession)
    points = VectorAssembler(inputCols=[f"_{c}" for c in columns], outputCol="_point").transform(df.select("*", *logs)).checkpoint()
    k = points.select("_point").distinct().limit(k).count()
    if k < 2:
        return points.select(*df.columns, F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    for start in range(MOST_STARTS):
        model = KMeans(featuresCol="_point", predictionCol="_segment", k=k, maxIter=500, tol=1e-6, seed=seed + start).fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and 0 not in sizes:
            break
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in centre]) for centre in model.clusterCenters()])
    off = F.zip_with(vector_to_array("_point"), F.get(centres, F.col("_segment")), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(off, F.lit(0.0), lambda total, x: total + x))
    return model.transform(points).select(*df.columns, (F.col("_segment") + 1).alias("segment"), distance.alias("distance"))


def device_segments(spark: SparkSession, root: str) -> DataFrame:
    """Devices in three segments by how much they view, click and react."""
    devices = view_rows(engagement_table(spark, root)).groupBy("dev_id").agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.count_distinct("post_id").alias("posts"),
        F.count_distinct("stat_date").alias("days"), F.sum("reactions").alias("reactions"))
    return segment(devices, ACTIVITY)


def _history_sql() -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in COUNTS)
    known = [f"coalesce({p}.{c}, 0)::BIGINT" for p in ("d", "p") for c in COUNTS]
    earlier = [f"""{p} AS (SELECT a.{key}, a.stat_date, {sums} FROM (SELECT DISTINCT {key}, stat_date FROM v) a
      JOIN (SELECT {key}, stat_date AS day, {sums} FROM v GROUP BY ALL) b ON a.{key} = b.{key} AND b.day < a.stat_date GROUP BY ALL)"""
               for p, key in (("d", "dev_id"), ("p", "post_id"))]
    return f"""WITH e AS ({ENGAGEMENT_TABLE_SQL}),
v AS (SELECT dev_id, post_id, stat_date, view_n AS views, click_n AS clicks, count(praise) AS reactions FROM e GROUP BY ALL),
{", ".join(earlier)}
SELECT e.dev_id, e.post_id, e.stat_date, {", ".join(known)}, label, slice FROM e
LEFT JOIN d ON e.dev_id = d.dev_id AND e.stat_date = d.stat_date LEFT JOIN p ON e.post_id = p.post_id AND e.stat_date = p.stat_date"""


ENGAGEMENT_HISTORY_SQL = _history_sql()
