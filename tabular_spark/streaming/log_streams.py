"""Engagement and post-activity tables that are kept current while view and reaction logs arrive.

Both logs are one stream. Every micro-batch is stored by day, however late its rows are, and then the tables are built
anew for the days it touched; the files of all other days stay as they are. Storing and building replace what an earlier
try of the same batch left, so a stop at any point and a restart neither lose nor repeat a row. Repeated log lines are removed
when a day is built, wherever in the stream the repeat arrived; no state is kept in between, and no watermark can drop a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabular_spark.functions.columns import has_visible_char
from tabular_spark.plans.engagement import build_engagement_table
from tabular_spark.session import scratch_path
from tabular_spark.sources.tables import SCHEMAS, table_path


def stream_path(root: str, name: str) -> str:
    """Source path of a table for a file stream: a glob, so a single file or a folder of files both work."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def post_activity(views: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per (post, day) of distinct visible-device views: views, clicks, distinct devices, reactions."""
    shown = views.distinct().filter(has_visible_char("dev_id"))
    per_day = shown.groupBy("post_id", "stat_date").agg(
        F.sum("stat_view").cast("bigint").alias("views"), F.sum("stat_click").cast("bigint").alias("clicks"),
        F.count_distinct("dev_id").cast("bigint").alias("devices"))
    reacted = (reactions.filter(F.col("dev_id").isNotNull())
               .groupBy(F.col("post_id").alias("r_post_id"), F.substring("datetime", 1, 8).alias("r_day"))
               .agg(F.count(F.lit(1)).alias("reactions")))
    joined = per_day.join(reacted, (per_day["post_id"] == reacted["r_post_id"])
                          & (per_day["stat_date"] == reacted["r_day"]), "left")
    return joined.select("post_id", "stat_date", "views", "clicks", "devices",
                         F.coalesce("reactions", F.lit(0)).cast("bigint").alias("reactions"))


TABLES = {"engagement": build_engagement_table, "post_activity": post_activity}


class LogStreams:
    """The stream of both logs of one source folder, with what has arrived, its progress and the tables below ``state_dir``."""

    def __init__(self, spark: SparkSession, source_root: str, state_dir: str, files_per_trigger: int | None = None,
                 tables: tuple[str, ...] = tuple(TABLES)):
        self.spark = spark
        self.source_root = source_root
        self.state_dir = state_dir.rstrip("/")
        self.files_per_trigger = files_per_trigger
        self.tables = tables

    def _read(self, name: str, day: Column) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader.parquet(stream_path(self.source_root, name)).withColumns({"log": F.lit(name), "log_day": _folder_name(day)})

    def run(self) -> None:
        """Processes everything that has arrived, then returns; a later call resumes from the checkpoint."""
        logs = self._read("pageviews", F.col("stat_date")).unionByName(
            self._read("reactions", F.substring("datetime", 1, 8)), allowMissingColumns=True)
        (logs.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.state_dir}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def take(self, batch: DataFrame, number: int) -> None:
        """Stores a micro-batch and brings the tables up to date for its days."""
        _replace(batch.withColumn("batch", F.lit(number).cast("long")), f"{self.state_dir}/logs", "log", "log_day", "batch")
        touched = self._logs().where(F.col("batch") == number).select("log_day").distinct()
        self.refresh([r.log_day for r in touched.collect()])

    def refresh(self, days: list[str]) -> None:
        """Builds the tables anew for some days."""
        on_days = F.col("log_day").isin(days)
        for name in self.tables:
            table = TABLES[name](self._log("pageviews", on_days), self._log("reactions", on_days))
            _replace(table.withColumn("log_day", _folder_name(F.col("stat_date"))), f"{self.state_dir}/{name}", "log_day")

    def _logs(self) -> DataFrame:
        columns = dict(c.split(" ") for name in ("pageviews", "reactions") for c in SCHEMAS[name].split(", "))
        schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
        return self.spark.read.schema(f"{schema}, log STRING, log_day STRING, batch BIGINT").parquet(f"{self.state_dir}/logs")

    def _log(self, name: str, condition: Column) -> DataFrame:
        return self._logs().where((F.col("log") == name) & condition).select(*[c.split(" ")[0] for c in SCHEMAS[name].split(", ")])

    def views(self) -> DataFrame:
        return self._log("pageviews", F.lit(True))

    def reactions(self) -> DataFrame:
        return self._log("reactions", F.lit(True))

    def table(self, name: str) -> DataFrame:
        """A maintained table as it stands."""
        given = TABLES[name](self.views(), self.reactions()).schema
        path = f"{self.state_dir}/{name}"
        return self.spark.read.schema(StructType([*given, StructField("log_day", StringType())])).parquet(path).drop("log_day")


def _folder_name(day: Column) -> Column:
    """A day as a partition value, which can't be empty."""
    return F.when(F.length(day) > 0, day).otherwise("none")


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Writes the partitions that ``df`` has rows for and leaves all others alone."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _run(spark: SparkSession, root: str, state_dir: str | None, table: str) -> DataFrame:
    streams = LogStreams(spark, root, state_dir or scratch_path(spark, "log-streams"), tables=(table,))
    streams.run()
    return streams.table(table)


def engagement_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The engagement table after all rows that have arrived; with the same ``state_dir`` a later call resumes."""
    return _run(spark, root, state_dir, "engagement")


def post_activity_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Activity per post and day after all rows that have arrived; with the same ``state_dir`` a later call resumes."""
    return _run(spark, root, state_dir, "post_activity")


POST_ACTIVITY_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM pageviews),
s AS (SELECT post_id, stat_date, SUM(stat_view)::BIGINT AS views, SUM(stat_click)::BIGINT AS clicks,
             COUNT(DISTINCT dev_id)::BIGINT AS devices
      FROM v WHERE dev_id IS NOT NULL AND regexp_matches(dev_id, '[^\x00-\x20]') GROUP BY post_id, stat_date),
r AS (SELECT post_id, substr(datetime, 1, 8) AS day, COUNT(*) AS n FROM reactions WHERE dev_id IS NOT NULL
      GROUP BY post_id, substr(datetime, 1, 8))
SELECT s.post_id, s.stat_date, views, clicks, devices, COALESCE(r.n, 0)::BIGINT AS reactions
FROM s LEFT JOIN r ON s.post_id = r.post_id AND s.stat_date = r.day
"""
