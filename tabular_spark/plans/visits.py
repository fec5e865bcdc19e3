"""When devices come, how long they stay and whether they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char
from tabular_spark.operators.sessions import number_sessions
from tabular_spark.sources.ingest import valid_date, valid_time
from tabular_spark.sources.tables import read_table

MOST_IDLE_SECONDS = 1800


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the devices first seen on a day that come back a number of days later."""
    dated = read_table(spark, root, "pageviews").where(has_visible_char("dev_id") & valid_date(F.col("stat_date")))
    days = dated.select("dev_id", F.to_date("stat_date", "yyyyMMdd").alias("day")).distinct()
    first = days.groupBy("dev_id").agg(F.min("day").alias("first_day"))
    active = (days.join(first, "dev_id").groupBy("first_day", F.date_diff("day", "first_day").alias("day_no"))
              .agg(F.count("*").alias("active")))
    cohorts = active.where("day_no = 0").select("first_day", F.col("active").alias("cohort"))
    return active.join(cohorts, "first_day").select("first_day", "day_no", "active", "cohort", (F.col("active") / F.col("cohort")).alias("rate"))


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each device, which end when it has been idle for half an hour."""
    views = read_table(spark, root, "pageviews").distinct().where(
        has_visible_char("dev_id") & valid_date(F.col("stat_date")) & valid_time(F.col("stat_time")))
    moment = F.to_timestamp_ntz(F.concat("stat_date", "stat_time"), F.lit("yyyyMMddHHmmss"))
    day_seconds = F.date_diff(F.to_date("stat_date", "yyyyMMdd"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
    clock = sum(F.substring("stat_time", 2 * i + 1, 2).cast("int") * 60 ** (2 - i) for i in range(3))
    timed = views.select("dev_id", "post_id", "stat_view", "stat_click", moment.alias("moment"), (day_seconds + clock).alias("second"))
    return number_sessions(timed, "dev_id", "second", MOST_IDLE_SECONDS).groupBy("dev_id", "session").agg(
        F.min("moment").alias("session_start"), F.max("moment").alias("session_end"),
        (F.max("second") - F.min("second")).alias("seconds"), F.count_distinct("post_id").alias("posts"),
        F.sum("stat_view").alias("views"), F.sum("stat_click").alias("clicks")).drop("session")


_DATED = r"""dev_id IS NOT NULL AND regexp_matches(dev_id, '[^\x00-\x20]') AND regexp_full_match(stat_date, '[0-9]{8}')
  AND strftime(try_strptime(stat_date, '%Y%m%d'), '%Y%m%d') = stat_date"""

DEVICE_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT dev_id, strptime(stat_date, '%Y%m%d')::DATE AS day FROM pageviews WHERE {_DATED}),
f AS (SELECT *, min(day) OVER (PARTITION BY dev_id) AS first_day FROM d),
c AS (SELECT first_day, count(DISTINCT dev_id) AS cohort FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS day_no, count(*) AS active, any_value(cohort) AS cohort, count(*) / any_value(cohort) AS rate
FROM f JOIN c USING (first_day) GROUP BY first_day, day_no
"""

DEVICE_SESSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM pageviews WHERE {_DATED} AND regexp_full_match(stat_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')),
t AS (SELECT *, strptime(stat_date || stat_time, '%Y%m%d%H%M%S')::TIMESTAMP AS moment FROM v),
b AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY dev_id ORDER BY moment) > INTERVAL 1800 SECOND, true) AS begins FROM t),
s AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY dev_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT dev_id, min(moment) AS session_start, max(moment) AS session_end, epoch(max(moment) - min(moment))::BIGINT AS seconds,
       count(DISTINCT post_id) AS posts, sum(stat_view)::BIGINT AS views, sum(stat_click)::BIGINT AS clicks
FROM s GROUP BY dev_id, session
"""
