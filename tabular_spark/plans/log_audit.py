"""Audits of the raw view and reaction logs: volumes, duplicates, conflicts and orphans.

Each job answers one question a team asks before trusting the logs for the
engagement model, and reads the logs whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char, hex_id_to_number, is_blank
from tabular_spark.operators import audit
from tabular_spark.operators.relational import drop_blank_keys, orphan_keys
from tabular_spark.operators.splits import split_by_date
from tabular_spark.plans.engagement import latest_reactions, reaction_times
from tabular_spark.sources.tables import read_table

PAGEVIEW_COLUMNS = ["dev_id", "stat_date", "stat_time", "post_id", "post_type", "stat_view", "stat_click"]

# Parts of the month for the cleaned reaction log: below day 25, below day 28, the rest.
REACTION_PART_CUTOFFS = [("20251125", "1_24"), ("20251128", "25_27")]
REACTION_LAST_PART = "28_30"


def _pageviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pageviews")


def _reactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reactions")


def daily_log_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per logged date string: raw rows, distinct rows, blank-device rows, views and clicks.

    Distinct rows are grouped with their multiplicity first; the per-date
    totals are then sums over those groups, so the log is shuffled once.
    """
    pv = _pageviews(spark, root)
    by_row = pv.groupBy(*PAGEVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return by_row.groupBy("stat_date").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.sum(F.when(is_blank("dev_id"), F.col("_rows")).otherwise(0)).cast("bigint").alias("n_blank_dev"),
        F.sum(F.col("stat_view") * F.col("_rows")).cast("bigint").alias("views"),
        F.sum(F.col("stat_click") * F.col("_rows")).cast("bigint").alias("clicks"))


def post_counter_sums(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise sum of the (views, clicks) counter pair per post, repeats included."""
    return audit.group_array_sum(_pageviews(spark, root), ["post_id"], ["stat_view", "stat_click"], "counters")


def device_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numeric value of every distinct hexadecimal device id, as high and low 64-bit halves."""
    ids = _pageviews(spark, root).select("dev_id").distinct()
    hi, lo = hex_id_to_number("dev_id")
    return ids.filter(F.col("dev_id").rlike(r"^[0-9A-Fa-f]{1,32}\z")).select("dev_id", hi.alias("hi"), lo.alias("lo"))


def busy_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices holding at least 1% of the distinct view rows (crawlers and the like)."""
    distinct_rows = _pageviews(spark, root).distinct()
    per_device = distinct_rows.groupBy("dev_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_device.agg(F.sum("n")).scalar()
    return (per_device.filter(F.col("dev_id").isNotNull() & (F.col("n") >= total * 0.01))
            .select("dev_id", F.col("n").cast("bigint").alias("n"), (F.col("n") / total).cast("double").alias("share")))


def pageview_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows vs distinct rows vs distinct (device, post, day) keys."""
    return audit.duplicate_report(_pageviews(spark, root), ["dev_id", "post_id", "stat_date"])


def reaction_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows with a device, distinct rows, distinct rows without time, and rows kept as latest."""
    r = _reactions(spark, root)
    by_row = r.groupBy("dev_id", "post_id", "praise", "datetime").agg(F.count(F.lit(1)).alias("_rows"))
    by_day = by_row.withColumn("_day", F.substring("datetime", 1, 8))
    per_code = by_day.groupBy("dev_id", "post_id", "praise", "_day").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.col("dev_id").isNotNull(), F.col("_rows")).otherwise(0)).alias("_with_device"),
        F.count(F.lit(1)).alias("_distinct"))
    totals = per_code.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_with_device"), F.lit(0)).cast("bigint").alias("n_with_device"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_without_time"))
    n_latest = latest_reactions(r).agg(F.count(F.lit(1))).scalar()
    return totals.withColumn("n_latest", n_latest.cast("bigint"))


def repeated_reaction_keys(spark: SparkSession, root: str) -> DataFrame:
    """(device, post) pairs with more than one non-null reaction, exact repeats counted."""
    r = _reactions(spark, root).filter(F.col("dev_id").isNotNull())
    return audit.repeated_keys(r, ["dev_id", "post_id"], "praise", "n_reactions").select(
        "dev_id", "post_id", F.col("n_reactions").cast("bigint"))


def conflicting_reactions(spark: SparkSession, root: str) -> DataFrame:
    """(device, post) pairs that gave different reaction codes, with all their codes."""
    r = _reactions(spark, root).filter(F.col("dev_id").isNotNull())
    return audit.conflicting_labels(r, ["dev_id", "post_id"], "praise").select(
        "dev_id", "post_id", "n_reactions", "praises", F.col("gap").cast("int"))


def multi_type_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts logged under more than one post type."""
    return audit.multi_valued_keys(_pageviews(spark, root), "post_id", "post_type")


def orphan_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Reactions whose (device, post, day) has no view; null-safe keys, repeats kept."""
    r = _reactions(spark, root).withColumn("_day", F.substring("datetime", 1, 8))
    pv = _pageviews(spark, root)
    return orphan_keys(r, pv, [("dev_id", "dev_id"), ("post_id", "post_id"), ("_day", "stat_date")]).drop("_day")


def reaction_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices, posts, (device, post) pairs and (device, post, code) tuples.

    All four come from the distinct (device, post, code) tuples: the pairs and
    the devices regroup those, and posts are counted from a projection of them.
    """
    r = _reactions(spark, root)
    codes = r.groupBy("dev_id", "post_id", "praise").agg(F.lit(1).alias("_one"))
    pairs = codes.groupBy("dev_id", "post_id").agg(F.count(F.lit(1)).alias("_codes"))
    pair_totals = pairs.agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
                            F.coalesce(F.sum("_codes"), F.lit(0)).cast("bigint").alias("n_pair_codes"))
    n_devices = pairs.select("dev_id").distinct().agg(F.count("dev_id")).scalar()
    n_posts = pairs.select("post_id").distinct().agg(F.count(F.lit(1))).scalar()
    return pair_totals.select(n_devices.cast("bigint").alias("n_devices"), n_posts.cast("bigint").alias("n_posts"),
                              "n_pairs", "n_pair_codes")


def latest_daily_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest reaction to a post per day, ties and repeats kept."""
    return latest_reactions(_reactions(spark, root)).select(
        "dev_id", "post_id", "stat_date", "stat_time", "praise")


def device_view_reaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views and clicks per device (null device as its own group) with its reaction count.

    Both sides are aggregated before the join, so the join sees one row per
    device on each side.
    """
    views = _pageviews(spark, root).groupBy("dev_id").agg(
        F.sum("stat_view").cast("bigint").alias("views"), F.sum("stat_click").cast("bigint").alias("clicks"))
    reactions = (_reactions(spark, root).filter(F.col("dev_id").isNotNull())
                 .groupBy(F.col("dev_id").alias("r_dev_id")).agg(F.count(F.lit(1)).cast("bigint").alias("n_reactions")))
    return (views.join(reactions, views["dev_id"] == reactions["r_dev_id"], "left")
            .select("dev_id", "views", "clicks", "n_reactions"))


def clean_reaction_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (part, device, post, code) rows of reactions with a device id."""
    r = _reactions(spark, root).filter(F.col("dev_id").isNotNull())
    part = split_by_date("datetime", REACTION_PART_CUTOFFS, REACTION_LAST_PART, inclusive=False)
    return r.select(part.alias("part"), "dev_id", "post_id", "praise").distinct()


def write_reaction_parts(clean: DataFrame, path: str) -> None:
    """One headerless tab-separated folder per part (``part=1_24`` ...), replacing earlier output."""
    clean.write.mode("overwrite").partitionBy("part").option("sep", "\t").option("header", "false") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def post_reach_approx(spark: SparkSession, root: str, sketch_bits: int = 14) -> DataFrame:
    """Distinct devices per post and day by HyperLogLog sketches of bounded size.

    A sketch starts as a short list of hashes and grows to 2 to the power ``sketch_bits`` bytes at most, so the many
    posts with few devices cost little. With 14 bits the standard error is below 1%.
    """
    pv = drop_blank_keys(_pageviews(spark, root), ["dev_id"])
    sketch = F.hll_sketch_agg("dev_id", sketch_bits)
    return pv.groupBy("post_id", "stat_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("devices_est"))


# DuckDB SQL stating the exact results of the audits (DuckDB over views named after the tables).
DAILY_LOG_COUNTS_SQL = r"""
SELECT stat_date, COUNT(*)::BIGINT AS n_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pageviews p2 WHERE p2.stat_date = p.stat_date))::BIGINT AS n_distinct,
  COUNT(*) FILTER (WHERE dev_id IS NULL OR NOT regexp_matches(dev_id, '[^\x00-\x20]'))::BIGINT AS n_blank_dev,
  SUM(stat_view)::BIGINT AS views, SUM(stat_click)::BIGINT AS clicks
FROM pageviews p GROUP BY stat_date
"""

POST_COUNTER_SUMS_SQL = """
SELECT post_id, [SUM(stat_view)::BIGINT, SUM(stat_click)::BIGINT] AS counters FROM pageviews GROUP BY post_id
"""

DEVICE_ID_NUMBERS_SQL = """
WITH ids AS (SELECT DISTINCT dev_id FROM pageviews WHERE regexp_full_match(dev_id, '[0-9A-Fa-f]{1,32}')),
v AS (SELECT dev_id, ('0x' || lpad(lower(dev_id), 32, '0'))::UHUGEINT AS n FROM ids)
SELECT dev_id, (n >> 64)::DECIMAL(20,0) AS hi, (n & 18446744073709551615::UHUGEINT)::DECIMAL(20,0) AS lo FROM v
"""

BUSY_DEVICES_SQL = """
WITH d AS (SELECT DISTINCT * FROM pageviews), t AS (SELECT COUNT(*) AS total FROM d)
SELECT dev_id, COUNT(*)::BIGINT AS n, COUNT(*) / ANY_VALUE(t.total) AS share
FROM d, t WHERE dev_id IS NOT NULL GROUP BY dev_id HAVING COUNT(*) >= 0.01 * ANY_VALUE(t.total)
"""

PAGEVIEW_DUPLICATE_REPORT_SQL = """
SELECT (SELECT COUNT(*) FROM pageviews)::BIGINT AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pageviews))::BIGINT AS n_distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT dev_id, post_id, stat_date FROM pageviews))::BIGINT AS n_distinct_keys
"""

REACTION_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT dev_id, post_id, praise, substr(datetime, 1, 8) AS day, substr(datetime, 9, 6) AS t
           FROM reactions WHERE dev_id IS NOT NULL AND datetime IS NOT NULL),
latest AS (SELECT COUNT(*) AS n FROM (
  SELECT rank() OVER (PARTITION BY dev_id, post_id, day ORDER BY t DESC) AS rk FROM r) WHERE rk = 1)
SELECT (SELECT COUNT(*) FROM reactions)::BIGINT AS n_rows,
       (SELECT COUNT(dev_id) FROM reactions)::BIGINT AS n_with_device,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reactions))::BIGINT AS n_distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT dev_id, post_id, praise, substr(datetime, 1, 8) FROM reactions))::BIGINT
         AS n_distinct_without_time,
       (SELECT n FROM latest)::BIGINT AS n_latest
"""

REPEATED_REACTION_KEYS_SQL = """
SELECT dev_id, post_id, COUNT(praise)::BIGINT AS n_reactions FROM reactions
WHERE dev_id IS NOT NULL GROUP BY dev_id, post_id HAVING COUNT(praise) > 1
"""

CONFLICTING_REACTIONS_SQL = """
SELECT dev_id, post_id, COUNT(praise)::BIGINT AS n_reactions,
       list_sort(list(praise) FILTER (WHERE praise IS NOT NULL)) AS praises,
       (MAX(praise) - MIN(praise))::INTEGER AS gap
FROM reactions WHERE dev_id IS NOT NULL GROUP BY dev_id, post_id HAVING MAX(praise) - MIN(praise) > 0
"""

MULTI_TYPE_POSTS_SQL = """
SELECT post_id, COUNT(DISTINCT post_type)::INTEGER AS n_types, list_sort(list(DISTINCT post_type)) AS types
FROM pageviews WHERE post_type IS NOT NULL GROUP BY post_id HAVING COUNT(DISTINCT post_type) > 1
"""

ORPHAN_REACTIONS_SQL = """
SELECT r.* FROM reactions r WHERE NOT EXISTS (
  SELECT 1 FROM pageviews p WHERE p.dev_id IS NOT DISTINCT FROM r.dev_id
    AND p.post_id IS NOT DISTINCT FROM r.post_id AND p.stat_date IS NOT DISTINCT FROM substr(r.datetime, 1, 8))
"""

REACTION_DISTINCT_COUNTS_SQL = """
SELECT COUNT(DISTINCT dev_id)::BIGINT AS n_devices,
       (SELECT COUNT(*) FROM (SELECT DISTINCT post_id FROM reactions))::BIGINT AS n_posts,
       (SELECT COUNT(*) FROM (SELECT DISTINCT dev_id, post_id FROM reactions))::BIGINT AS n_pairs,
       (SELECT COUNT(*) FROM (SELECT DISTINCT dev_id, post_id, praise FROM reactions))::BIGINT AS n_pair_codes
FROM reactions
"""

LATEST_DAILY_REACTIONS_SQL = """
SELECT dev_id, post_id, stat_date, stat_time, praise FROM (
  SELECT dev_id, post_id, substr(datetime, 1, 8) AS stat_date, substr(datetime, 9, 6) AS stat_time, praise,
         rank() OVER (PARTITION BY dev_id, post_id, substr(datetime, 1, 8) ORDER BY substr(datetime, 9, 6) DESC) AS rk
  FROM reactions WHERE dev_id IS NOT NULL AND datetime IS NOT NULL) WHERE rk = 1
"""

DEVICE_VIEW_REACTION_TOTALS_SQL = """
WITH v AS (SELECT dev_id, SUM(stat_view)::BIGINT AS views, SUM(stat_click)::BIGINT AS clicks
           FROM pageviews GROUP BY dev_id),
r AS (SELECT dev_id, COUNT(*)::BIGINT AS n_reactions FROM reactions WHERE dev_id IS NOT NULL GROUP BY dev_id)
SELECT v.dev_id, v.views, v.clicks, r.n_reactions FROM v LEFT JOIN r ON v.dev_id = r.dev_id
"""

CLEAN_REACTION_LOG_SQL = """
SELECT DISTINCT CASE WHEN datetime < '20251125' THEN '1_24' WHEN datetime < '20251128' THEN '25_27'
                     ELSE '28_30' END AS part, dev_id, post_id, praise
FROM reactions WHERE dev_id IS NOT NULL
"""
