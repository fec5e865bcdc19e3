"""What to read next: posts that share readers, and whether the past of device and post foretells a reaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.functions.columns import has_visible_char
from tabular_spark.operators.level_forest import fit_forest
from tabular_spark.operators.ordering import with_row_index
from tabular_spark.plans.devices import HISTORY, with_history
from tabular_spark.plans.engagement import engagement_table
from tabular_spark.plans.engagement_model import FEATURES, SCORED_SLICES, TRAIN_SLICE, with_features
from tabular_spark.plans.log_audit import BUSY_DEVICES_SQL, busy_devices
from tabular_spark.plans.scorecard import area_under_curve
from tabular_spark.session import checkpoint_root
from tabular_spark.sources.tables import read_table

NEXT_POSTS = 10
POSTS_AT_ONCE = 1000


def shared_readers(seen: DataFrame, at_once: int = POSTS_AT_ONCE) -> DataFrame:
    """(a, b, common): for posts ``a`` < ``b`` that share readers, how many. ``seen`` has each (dev_id, post_id) once.

    The posts of a reader who has seen more than ``at_once`` are cut into pieces, and each two pieces meet on their own, so
    that a busy reader's pairs come from many tasks.
    """
    pieces = seen.groupBy("dev_id").agg(F.ceil(F.count("*") / at_once).cast("int").alias("pieces"))
    cut = seen.join(pieces, "dev_id").withColumn("piece", F.pmod(F.xxhash64("post_id"), "pieces"))
    met = cut.select("dev_id", "post_id", "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")).select(
        "dev_id", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "post_id", "piece")
    a, b = met.alias("a"), met.alias("b")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("dev_id", "low", "high")])
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.piece") != F.col("b.piece"))
    pairs = a.join(b, same & once & (F.col("a.post_id") < F.col("b.post_id")))
    return pairs.groupBy(F.col("a.post_id").alias("a"), F.col("b.post_id").alias("b")).agg(F.count("*").alias("common"))


def co_viewed_posts(spark: SparkSession, root: str) -> DataFrame:
    """For every post the ten others that share most readers with it; of equally shared ones those with fewer readers first.

    Devices with a hundredth of all views or more are crawlers, not readers. There can't be more than a hundred.
    Posts are numbered by their readers and id first. Their many pairs then need two numbers each, which also tell which of
    two equally shared posts comes first; ids and readers are looked up for the posts that are listed.
    """
    checkpoint_root(spark)
    views = read_table(spark, root, "pageviews").where(has_visible_char("dev_id")).select("dev_id", "post_id")
    crawlers = F.broadcast(busy_devices(spark, root).select("dev_id"))
    seen = views.join(crawlers, "dev_id", "left_anti").distinct().checkpoint()
    readers = seen.where("post_id IS NOT NULL").groupBy("post_id").agg(F.count("*").alias("n"))
    posts = with_row_index(readers, ["n", "post_id"], "number").checkpoint()
    pairs = shared_readers(seen.join(posts, "post_id").select("dev_id", F.col("number").alias("post_id")))
    both = pairs.select("common", F.inline(F.array(*[
        F.struct(F.col(x).alias("number"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("common"), "other"))
    listed = both.withColumn("rank", place).where(F.col("rank") <= NEXT_POSTS)
    others = posts.select(F.col("number").alias("other"), F.col("post_id").alias("other_post_id"))
    return listed.join(posts, "number").join(others, "other").select(
        "post_id", "rank", "other_post_id", "common", (F.col("common") / F.col("n")).alias("share"))


def engagement_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How well later reactions are foretold by nothing at all, by a forest on hashed ids, and by one on what was known of
    device and post: the error rate, and the area under the curve, in each later slice. Without rows to learn from, only
    the first is judged."""
    checkpoint_root(spark)
    table = engagement_table(spark, root).checkpoint()  # the history reads it again for devices and for posts
    rows = (with_features(with_history(table)).withColumn("reacted", (F.col("label") != 0).cast("int"))
            .select("slice", "reacted", *{*FEATURES, *HISTORY}).checkpoint())
    train, later = rows.where(F.col("slice") == TRAIN_SLICE), rows.where(F.col("slice").isin(*SCORED_SLICES))
    scored = later.select("slice", F.lit("none").alias("model"), "reacted", F.lit(0.0).alias("probability"))
    if not train.isEmpty():
        for name, features in {"ids": FEATURES, "history": ["view_n", "click_n", *HISTORY]}.items():
            model = fit_forest(train, features, "reacted")
            scored = scored.union(model.score(later.select("slice", "reacted", *features)).select("slice", F.lit(name), "reacted", "score"))
    scored = scored.withColumn("of", F.concat_ws(" ", "slice", "model")).checkpoint()
    wrong = (F.col("probability") > 0.5).cast("int") != F.col("reacted")
    report = scored.groupBy("of", "slice", "model").agg(
        F.count("*").alias("n"), F.sum("reacted").alias("reacted"), F.avg(wrong.cast("double")).alias("error_rate"))
    return report.join(area_under_curve(scored, "probability", "reacted", "of"), "of").drop("of")


CO_VIEWED_POSTS_SQL = rf"""
WITH busy AS ({BUSY_DEVICES_SQL}),
seen AS (SELECT DISTINCT dev_id, post_id FROM pageviews
         WHERE regexp_matches(dev_id, '[^\x00-\x20]') AND dev_id NOT IN (SELECT dev_id FROM busy)),
readers AS (SELECT post_id, count(*) AS n FROM seen GROUP BY post_id),
pairs AS (SELECT a.post_id, b.post_id AS other_post_id, count(*) AS common
          FROM seen a JOIN seen b ON a.dev_id = b.dev_id AND a.post_id <> b.post_id GROUP BY ALL),
placed AS (SELECT p.post_id, other_post_id, common, common / r.n AS share,
                  row_number() OVER (PARTITION BY p.post_id ORDER BY common DESC, o.n, other_post_id) AS rank
           FROM pairs p JOIN readers r ON r.post_id = p.post_id JOIN readers o ON o.post_id = other_post_id)
SELECT post_id, rank::INTEGER AS rank, other_post_id, common, share FROM placed WHERE rank <= {NEXT_POSTS}
"""
