"""Engagement job: raw view and reaction logs -> one labelled row per device, post and day.

The labelled table feeds a three-class forest that predicts the reaction a
device gives a post on a day (0 none, 1 or 2 the reaction code) from its view
and click counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char, label_or_default, split_datetime
from tabular_spark.operators.relational import latest_per_key
from tabular_spark.operators.splits import split_by_date
from tabular_spark.sources.tables import read_table

# Date slices of the month: train on days 1-24, score 25-27 and 28-30.
SLICE_CUTOFFS = [("20251124", "1_24"), ("20251127", "25_27")]
LAST_SLICE = "28_30"

VIEWS_A_PART = 250_000  # a view row takes up to 1 kB of a task's memory while it is summed, sorted and joined

ENGAGEMENT_COLUMNS = ["dev_id", "post_id", "stat_date", "view_n", "click_n", "praise", "label", "slice"]


def in_parts(rows: DataFrame, parts: int | None) -> DataFrame:
    """Rows of a device, post and day together, in ``parts`` parts or, without a number, as Spark finds best."""
    return rows.repartition(parts, "dev_id", "post_id", "stat_date") if parts else rows


def daily_view_groups(pageviews: DataFrame, parts: int | None = None) -> DataFrame:
    """View and click sums per (dev_id, post_id, stat_date).

    Repeated raw lines are removed over all seven columns *before* projecting
    (projecting first would merge distinct lines), then blank device ids go.
    Repeats are dropped inside each task before any shuffle; so are rows of the
    same group summed, unless ``parts`` deals them out first.
    """
    return (in_parts(pageviews.distinct().filter(has_visible_char("dev_id")), parts)
            .groupBy("dev_id", "post_id", "stat_date")
            .agg(F.sum("stat_view").cast("bigint").alias("view_n"),
                 F.sum("stat_click").cast("bigint").alias("click_n")))


def reaction_times(reactions: DataFrame) -> DataFrame:
    """Reactions with a device and a timestamp, split into day and time strings."""
    day, time = split_datetime("datetime")
    return (reactions.filter(F.col("dev_id").isNotNull() & F.col("datetime").isNotNull())
            .select("dev_id", "post_id", "praise", day.alias("stat_date"), time.alias("stat_time")))


def latest_reactions(reactions: DataFrame, parts: int | None = None) -> DataFrame:
    """Every reaction tied at the latest time of its (dev_id, post_id, day); repeats kept."""
    return latest_per_key(in_parts(reaction_times(reactions), parts), ["dev_id", "post_id", "stat_date"], "stat_time")


def label_views(groups: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily view groups with the label that their latest reactions give them, and their date slice."""
    kept = latest.select(
        F.col("dev_id").alias("r_dev_id"), F.col("post_id").alias("r_post_id"),
        F.col("stat_date").alias("r_day"), "praise")
    cond = ((groups["dev_id"] == kept["r_dev_id"]) & (groups["post_id"] == kept["r_post_id"])
            & (groups["stat_date"] == kept["r_day"]))
    joined = groups.join(kept, cond, "left")
    return joined.select(
        "dev_id", "post_id", "stat_date", "view_n", "click_n",
        F.col("praise").cast("int").alias("praise"),
        label_or_default("praise", 0).cast("int").alias("label"),
        split_by_date("stat_date", SLICE_CUTOFFS, LAST_SLICE).alias("slice"))


def build_engagement_table(pageviews: DataFrame, reactions: DataFrame, parts: int | None = None) -> DataFrame:
    """Labelled engagement rows with their date slice.

    Groups are left-joined to the kept reactions; both sides are already
    hash-partitioned on the three join keys by their own aggregation and
    window, so the join adds no shuffle of its own. ``parts`` sets how many
    tasks share this work.
    """
    return label_views(daily_view_groups(pageviews, parts), latest_reactions(reactions, parts))


def engagement_table(spark: SparkSession, root: str) -> DataFrame:
    """The labelled engagement table over ``{root}/pageviews`` and ``{root}/reactions``.

    Large logs are dealt out by their number of rows: by their compressed size, Spark would give a task too many.
    """
    pageviews, reactions = read_table(spark, root, "pageviews"), read_table(spark, root, "reactions")
    parts = math.ceil(max(pageviews.count(), reactions.count()) / VIEWS_A_PART)
    return build_engagement_table(pageviews, reactions, parts if parts > spark.sparkContext.defaultParallelism else None)


def write_engagement_slices(table: DataFrame, path: str) -> None:
    """Writes one JSON folder per slice (``slice=1_24`` ...), replacing earlier output."""
    table.write.mode("overwrite").partitionBy("slice").json(path)


ENGAGEMENT_TABLE_SQL = r"""
WITH pv AS (SELECT DISTINCT * FROM pageviews),
groups AS (
  SELECT dev_id, post_id, stat_date,
         CAST(SUM(stat_view) AS BIGINT) AS view_n, CAST(SUM(stat_click) AS BIGINT) AS click_n
  FROM pv
  WHERE dev_id IS NOT NULL AND regexp_matches(dev_id, '[^\x00-\x20]')
  GROUP BY dev_id, post_id, stat_date),
r AS (
  SELECT dev_id, post_id, praise, substr(datetime, 1, 8) AS day, substr(datetime, 9, 6) AS t
  FROM reactions WHERE dev_id IS NOT NULL AND datetime IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY dev_id, post_id, day ORDER BY t DESC) AS rk FROM r)
  WHERE rk = 1)
SELECT g.dev_id, g.post_id, g.stat_date, g.view_n, g.click_n, CAST(k.praise AS INTEGER) AS praise,
       CAST(coalesce(k.praise, 0) AS INTEGER) AS label,
       CASE WHEN g.stat_date <= '20251124' THEN '1_24'
            WHEN g.stat_date <= '20251127' THEN '25_27' ELSE '28_30' END AS slice
FROM groups g LEFT JOIN kept k
  ON g.dev_id = k.dev_id AND g.post_id = k.post_id AND g.stat_date = k.day
"""
