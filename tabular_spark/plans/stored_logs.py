"""The raw logs stored by device, post and day, so that jobs which group or join by these need no shuffle of the logs.

Both logs are cut into the same buckets by all three keys: a crawler or a popular post spreads over many buckets. A bucket
is read by one task, so choose as many as make a bucket fit a task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import split_datetime
from tabular_spark.operators import audit
from tabular_spark.operators.relational import latest_per_key, orphan_keys
from tabular_spark.plans.engagement import daily_view_groups, label_views
from tabular_spark.session import scratch_path
from tabular_spark.sources.tables import read_table

LOG_KEYS = ["dev_id", "post_id", "stat_date"]


@dataclass
class StoredLogs:
    """Both logs as bucketed tables; ``reactions`` has the day and time of ``datetime`` as ``stat_date`` and ``stat_time`` too."""

    pageviews: DataFrame
    reactions: DataFrame


def store_by_key(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` below ``path`` as the bucketed table ``table``, one sorted file per bucket, and return the table."""
    (df.repartition(buckets, *LOG_KEYS).write.bucketBy(buckets, *LOG_KEYS).sortBy(*LOG_KEYS)
     .format("parquet").mode("overwrite").option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def store_logs(spark: SparkSession, root: str, name: str, path: str, buckets: int | None = None) -> StoredLogs:
    """Store the logs below ``root`` as the tables ``{name}_pageviews`` and ``{name}_reactions``, by default in as many
    buckets as Spark has shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day, time = split_datetime("datetime")
    reactions = read_table(spark, root, "reactions").select("*", day.alias("stat_date"), time.alias("stat_time"))
    return StoredLogs(store_by_key(read_table(spark, root, "pageviews"), f"{name}_pageviews", f"{path}/pageviews", buckets),
                      store_by_key(reactions, f"{name}_reactions", f"{path}/reactions", buckets))


def stored_engagement(logs: StoredLogs) -> DataFrame:
    """The labelled engagement table."""
    timed = logs.reactions.where(F.col("dev_id").isNotNull() & F.col("datetime").isNotNull())
    return label_views(daily_view_groups(logs.pageviews), latest_per_key(timed, LOG_KEYS, "stat_time"))


def stored_duplicates(logs: StoredLogs) -> DataFrame:
    """View rows, distinct view rows and distinct keys."""
    return audit.duplicate_report(logs.pageviews, LOG_KEYS)


def stored_orphans(logs: StoredLogs) -> DataFrame:
    """Reactions whose device, post and day have no view, repeats kept.

    A null key matches a null key. Buckets can't serve such a comparison, so rows with a null key are shuffled, and only these.
    """
    whole = reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in LOG_KEYS])
    views = logs.pageviews.select(*LOG_KEYS)
    unseen = logs.reactions.where(whole).join(views.where(whole), LOG_KEYS, "left_anti")
    unseen_nulls = orphan_keys(logs.reactions.where(~whole), views.where(~whole), [(key, key) for key in LOG_KEYS])
    columns = ["dev_id", "post_id", "praise", "datetime"]
    return unseen.select(*columns).union(unseen_nulls.select(*columns))


def engagement_from_stored_logs(spark: SparkSession, root: str) -> DataFrame:
    """Store both logs by key in a new folder and build the engagement table from what was stored."""
    path = scratch_path(spark, "logs")
    return stored_engagement(store_logs(spark, root, path.rsplit("/", 1)[1].replace("-", "_"), path))
