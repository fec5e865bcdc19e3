"""Reports on how posts are responded to: label balance, reaction rates, words and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char, tokens
from tabular_spark.operators.ordering import prefix_sum
from tabular_spark.plans.engagement import ENGAGEMENT_TABLE_SQL, engagement_table
from tabular_spark.sources.ingest import valid_date, valid_time
from tabular_spark.sources.tables import read_table

LABELS = [0, 1, 2]


def engagement_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per label in each date slice of the engagement table; the usual labels always have a row."""
    counts = engagement_table(spark, root).groupBy("slice", "label").agg(F.count(F.lit(1)).alias("n"))
    usual = F.explode(F.array(*[F.lit(label) for label in LABELS])).alias("label")
    wanted = counts.select("slice").distinct().select("slice", usual).withColumn("n", F.lit(0).cast("bigint"))
    both = counts.unionByName(wanted).groupBy("slice", "label").agg(F.sum("n").alias("n"))
    return both.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("slice")))


def response_per_day(engagement: DataFrame) -> DataFrame:
    """Distinct view rows and reactions per post and day of an engagement table.

    Tied reactions repeat a view row. Rows are first reduced to one per device, so a popular post is counted in parts.
    """
    devices = engagement.groupBy("post_id", "stat_date", "dev_id").agg(F.count("praise").alias("reactions"))
    return devices.groupBy("post_id", "stat_date").agg(F.count(F.lit(1)).alias("view_rows"),
                                                       F.sum("reactions").alias("reactions"))


def post_reaction_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reactions per view row for every post and day, with the post's place among those of the day."""
    return rank_by_day(response_per_day(engagement_table(spark, root)).withColumn("rate", F.col("reactions") / F.col("view_rows")))


def rank_by_day(rates: DataFrame) -> DataFrame:
    """Adds ``rank``, 1 for the highest ``rate`` of a ``stat_date``; posts with equal rates share the best place.

    Posts are counted by rate first, and the number of those with a higher rate comes from running sums, so no task
    orders the posts of a day.
    """
    counts = rates.groupBy("stat_date", "rate").agg(F.count("*").alias("_n")).withColumn("_down", -F.col("rate"))
    better = prefix_sum(counts, ["_down"], "_n", "_better", by=["stat_date"]).select(
        "stat_date", "rate", (F.col("_better") + 1).cast("bigint").alias("rank"))
    return rates.join(better, ["stat_date", "rate"]).select(*rates.columns, "rank")


def post_word_response(spark: SparkSession, root: str) -> DataFrame:
    """Reaction rate of the posts that contain each word, and its ratio to the rate of all posts."""
    posts = read_table(spark, root, "posts")
    totals = (response_per_day(engagement_table(spark, root)).groupBy("post_id")
              .agg(F.sum("view_rows").alias("view_rows"), F.sum("reactions").alias("reactions")))
    viewed = posts.join(totals, "post_id")
    texts = [F.coalesce(tokens(c), F.array().cast("array<string>")) for c in ("title", "content")]
    words = viewed.select("view_rows", "reactions", F.explode(F.array_distinct(F.concat(*texts))).alias("word"))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("posts"), F.sum("view_rows").alias("view_rows"),
                                         F.sum("reactions").alias("reactions"))
    overall = posts.select("post_id").join(totals, "post_id").agg(F.sum("reactions") / F.sum("view_rows")).scalar()
    rate = F.col("reactions") / F.col("view_rows")
    return per_word.select("word", "posts", "view_rows", "reactions", rate.alias("rate"),
                           F.try_divide(rate, F.nullif(overall, F.lit(0.0))).alias("lift"))


def _moment(day, time):
    """Date and time digits as a moment without a zone; null unless both are real."""
    return F.when(valid_date(day) & valid_time(time), F.to_timestamp_ntz(F.concat(day, time), F.lit("yyyyMMddHHmmss")))


def reaction_view_delay(spark: SparkSession, root: str) -> DataFrame:
    """Every reaction with the device's last view of the post up to then, and the seconds between.

    Views and reactions of a device and post are put in order of time; the last view seen on the way is the match.
    """
    views = (read_table(spark, root, "pageviews").where(has_visible_char("dev_id"))
             .select("dev_id", "post_id", _moment(F.col("stat_date"), F.col("stat_time")).alias("moment"))
             .where("moment IS NOT NULL").distinct().withColumn("view_time", F.col("moment")))
    when = _moment(F.substring("datetime", 1, 8), F.expr("substring(datetime, 9)"))
    reactions = read_table(spark, root, "reactions").withColumn(
        "moment", F.when(has_visible_char("dev_id"), when)).withColumn("reacted", F.lit(True))
    # Reactions without a moment can't match; a group of their own each keeps them apart from one another.
    apart = F.when(F.col("moment").isNull(), F.xxhash64("dev_id", "post_id", "praise", "datetime"))
    order = (Window.partitionBy("dev_id", "post_id", "apart").orderBy("moment", F.col("reacted").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = reactions.unionByName(views, allowMissingColumns=True).withColumn("apart", apart)
    matched = both.withColumn("view_time", F.last("view_time", ignorenulls=True).over(order)).where("reacted")
    delay = F.timestamp_diff("SECOND", F.col("view_time"), F.col("moment"))
    return matched.select("dev_id", "post_id", "praise", "datetime", "view_time", delay.cast("bigint").alias("delay_seconds"))


def _with_engagement(statement: str) -> str:
    return f"WITH e AS ({ENGAGEMENT_TABLE_SQL}), {statement}"


_DAYS = """d AS (SELECT post_id, stat_date, COUNT(DISTINCT dev_id)::BIGINT AS view_rows, COUNT(praise)::BIGINT AS reactions
                 FROM e GROUP BY post_id, stat_date)"""

ENGAGEMENT_LABEL_BALANCE_SQL = _with_engagement("""
k AS (SELECT DISTINCT slice, label FROM e UNION SELECT slice, unnest([0, 1, 2]) FROM e)
SELECT k.slice, k.label, COUNT(e.slice)::BIGINT AS n, COUNT(e.slice) / (SELECT COUNT(*) FROM e t WHERE t.slice = k.slice) AS share
FROM k LEFT JOIN e ON e.slice = k.slice AND e.label = k.label GROUP BY k.slice, k.label
""")

POST_REACTION_RATES_SQL = _with_engagement(_DAYS + """
SELECT *, reactions / view_rows AS rate, rank() OVER (PARTITION BY stat_date ORDER BY reactions / view_rows DESC) AS rank FROM d
""")

REACTION_VIEW_DELAY_SQL = r"""
WITH v AS (SELECT DISTINCT dev_id, post_id, try_strptime(stat_date || stat_time, '%Y%m%d%H%M%S') AS t FROM pageviews
           WHERE regexp_full_match(stat_date || '-' || stat_time, '[0-9]{8}-[0-9]{6}') AND regexp_matches(dev_id, '[^\x00-\x20]')),
r AS (SELECT row_number() OVER () AS i, *, CASE WHEN regexp_full_match(datetime, '[0-9]{14}')
             THEN try_strptime(datetime, '%Y%m%d%H%M%S') END AS t FROM reactions),
m AS (SELECT r.i, MAX(v.t) AS view_time FROM r JOIN v ON r.dev_id = v.dev_id AND r.post_id = v.post_id AND v.t <= r.t GROUP BY r.i)
SELECT dev_id, post_id, praise, datetime, view_time, date_diff('second', view_time, t) AS delay_seconds FROM r LEFT JOIN m USING (i)
"""
