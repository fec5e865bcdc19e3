"""Validated ingestion of the raw logs into typed, day-partitioned tables with a quarantine.

Each raw row is checked in a fixed order; the first failed check names the
reason a row is quarantined. Valid rows are typed (dates and zone-less
timestamps) and written partitioned by day. Writes replace the target as a
whole, so a rerun after a stop leaves neither partial nor doubled output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char
from tabular_spark.sources.tables import read_table


def valid_date(c: Column) -> Column:
    """Eight digits that form a real calendar date (yyyyMMdd)."""
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.coalesce(c.rlike(r"^[0-9]{8}\z") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == c),
                      F.lit(False))


def valid_time(c: Column) -> Column:
    """Six digits HHmmss with hour < 24, minute < 60, second < 60."""
    ok = (c.rlike(r"^[0-9]{6}\z") & (F.substring(c, 1, 2).try_cast("int") < 24)
          & (F.substring(c, 3, 2).try_cast("int") < 60) & (F.substring(c, 5, 2).try_cast("int") < 60))
    return F.coalesce(ok, F.lit(False))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or null when all pass."""
    expr = None
    for name, ok in checks:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def _timestamp(day: Column, time: Column) -> Column:
    return F.to_timestamp_ntz(F.concat(day, time), F.lit("yyyyMMddHHmmss"))


PAGEVIEW_CHECKS = ["blank_dev_id", "bad_stat_date", "bad_stat_time", "missing_counter"]
REACTION_CHECKS = ["blank_dev_id", "bad_datetime", "bad_praise"]


def checked_pageviews(pageviews: DataFrame) -> DataFrame:
    """Raw view rows with ``reason``: the first failed check, null for valid rows."""
    checks = [
        ("blank_dev_id", has_visible_char("dev_id")),
        ("bad_stat_date", valid_date(F.col("stat_date"))),
        ("bad_stat_time", valid_time(F.col("stat_time"))),
        ("missing_counter", F.col("post_type").isNotNull() & F.col("stat_view").isNotNull()
         & F.col("stat_click").isNotNull()),
    ]
    return pageviews.withColumn("reason", first_failure(checks))


def clean_pageviews(checked: DataFrame) -> DataFrame:
    """Distinct valid rows (all seven raw columns), typed."""
    valid = checked.filter(F.col("reason").isNull()).drop("reason").distinct()
    return valid.select("dev_id", "post_id", "post_type", "stat_view", "stat_click",
                        F.to_date("stat_date", "yyyyMMdd").alias("stat_date"),
                        _timestamp(F.col("stat_date"), F.col("stat_time")).alias("event_time"))


def checked_reactions(reactions: DataFrame) -> DataFrame:
    """Raw reaction rows with ``reason``: the first failed check, null for valid rows."""
    dt = F.col("datetime")
    checks = [
        ("blank_dev_id", F.col("dev_id").isNotNull() & has_visible_char("dev_id")),
        ("bad_datetime", F.coalesce(dt.rlike(r"^[0-9]{14}\z"), F.lit(False)) & valid_date(F.substring(dt, 1, 8))
         & valid_time(F.substring(dt, 9, 6))),
        ("bad_praise", F.coalesce(F.col("praise").isin(1, 2), F.lit(False))),
    ]
    return reactions.withColumn("reason", first_failure(checks))


def clean_reactions(checked: DataFrame) -> DataFrame:
    """Every valid reaction row (repeats kept), typed."""
    valid = checked.filter(F.col("reason").isNull())
    return valid.select("dev_id", "post_id", "praise",
                        F.to_date(F.substring("datetime", 1, 8), "yyyyMMdd").alias("stat_date"),
                        _timestamp(F.substring("datetime", 1, 8), F.substring("datetime", 9, 6)).alias("event_time"))


def ingest_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """The typed, deduplicated view table (valid rows only)."""
    return clean_pageviews(checked_pageviews(read_table(spark, root, "pageviews")))


def ingest_reactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed reaction table (valid rows only, repeats kept)."""
    return clean_reactions(checked_reactions(read_table(spark, root, "reactions")))


def write_ingested(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Writes ``{out_dir}/table`` partitioned by day and ``{out_dir}/quarantine`` by reason.

    Both are replaced as a whole: rerunning the same input yields the same
    files' content, never appended copies.
    """
    clean.write.mode("overwrite").partitionBy("stat_date").parquet(f"{out_dir}/table")
    quarantine.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/quarantine")


def run_pageview_ingest(spark: SparkSession, root: str, out_dir: str) -> None:
    checked = checked_pageviews(read_table(spark, root, "pageviews"))
    write_ingested(clean_pageviews(checked), checked.filter(F.col("reason").isNotNull()), out_dir)


def run_reaction_ingest(spark: SparkSession, root: str, out_dir: str) -> None:
    checked = checked_reactions(read_table(spark, root, "reactions"))
    write_ingested(clean_reactions(checked), checked.filter(F.col("reason").isNotNull()), out_dir)


# DuckDB SQL stating the results of the typed tables.
INGEST_PAGEVIEWS_SQL = r"""
SELECT DISTINCT dev_id, post_id, post_type, stat_view, stat_click, strptime(stat_date, '%Y%m%d')::DATE AS stat_date,
       strptime(stat_date || stat_time, '%Y%m%d%H%M%S')::TIMESTAMP AS event_time
FROM pageviews
WHERE dev_id IS NOT NULL AND regexp_matches(dev_id, '[^\x00-\x20]')
  AND regexp_full_match(stat_date, '[0-9]{8}') AND try_strptime(stat_date, '%Y%m%d') IS NOT NULL
  AND strftime(try_strptime(stat_date, '%Y%m%d'), '%Y%m%d') = stat_date
  AND regexp_full_match(stat_time, '[0-9]{6}') AND substr(stat_time, 1, 2)::INT < 24
  AND substr(stat_time, 3, 2)::INT < 60 AND substr(stat_time, 5, 2)::INT < 60
  AND post_type IS NOT NULL AND stat_view IS NOT NULL AND stat_click IS NOT NULL
"""

INGEST_REACTIONS_SQL = r"""
SELECT dev_id, post_id, praise, strptime(substr(datetime, 1, 8), '%Y%m%d')::DATE AS stat_date,
       strptime(datetime, '%Y%m%d%H%M%S')::TIMESTAMP AS event_time
FROM reactions
WHERE dev_id IS NOT NULL AND regexp_matches(dev_id, '[^\x00-\x20]')
  AND regexp_full_match(datetime, '[0-9]{14}') AND try_strptime(substr(datetime, 1, 8), '%Y%m%d') IS NOT NULL
  AND strftime(try_strptime(substr(datetime, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(datetime, 1, 8)
  AND substr(datetime, 9, 2)::INT < 24 AND substr(datetime, 11, 2)::INT < 60 AND substr(datetime, 13, 2)::INT < 60
  AND praise IN (1, 2)
"""
