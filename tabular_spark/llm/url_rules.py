"""URL rules by a sort-merge range join.

A host is turned into a key with its labels in reverse (``blog.example.net`` becomes ``net.example.blog.``), so the
hosts below a rule's host are an interval of keys, and intervals nest like domains. URLs and rule hosts are sorted
together. The last rule host before a URL then tells the whole stack of intervals that can be open there, and those that
still are decide. All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.llm.rows import field, freeze
from tabular_spark.sources.tables import read_table

# Host and path prefix of each rule, and what it says.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    parts = [F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit("")) for pattern in
             (r"(?s)^([^/?#]*)", r"(?s)^[^/?#]*([^?#]*)")]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot. The key of a domain starts those of its subdomains."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per rule host: its ``key`` and the ``stack`` of all rules of that host and the domains above it.

    ``rules`` has columns ``rule`` (host, then a path that starts with a slash) and ``verdict``. Of rules that are
    written twice the verdict that sorts first holds.
    """
    host, path = F.regexp_extract("rule", "^([^/]*)", 1), F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1)
    parsed = (rules.groupBy("rule").agg(F.min("verdict").alias("verdict"))
              .select(host_key(F.translate(host, UPPER, LOWER)).alias("key"),
                      F.struct(F.length("rule").alias("length"), F.length(host).alias("host_length"), "rule",
                               host_key(F.translate(host, UPPER, LOWER)).alias("key"), path.alias("path"), "verdict").alias("entry")))
    hosts = parsed.select("key").distinct()
    labels = F.split("key", r"\.")
    above = hosts.select("key", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n")).select(
        "key", F.concat(F.concat_ws(".", F.slice(labels, 1, F.col("n"))), F.lit(".")).alias("domain"))
    return (above.join(parsed.withColumnRenamed("key", "domain"), "domain")
            .groupBy("key").agg(F.array_sort(F.collect_list("entry")).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Give every URL the verdict of the longest rule that fits its host, or a domain above it, and starts its path.

    Returns one row per input row: ``id``, ``host``, ``path``, ``rule`` and ``verdict``; where no rule fits, ``rule`` is
    null and ``verdict`` is ``default``. Only ids and URLs are sorted. Ranges are cut between rows, not between hosts,
    so one host or one URL can fill many of them.
    """
    host, path = host_and_path(field(url_col))
    urls = pages.select(field(id_col).alias("id"), host.alias("host"), path.alias("path")).select(
        host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"), F.xxhash64("id", "path").alias("spread"),
        "id", "host", "path", F.lit(None).alias("stack"))
    starts = rule_stacks(rules).select("key", F.lit(0).alias("kind"), F.lit(0).alias("spread"), "stack")
    order = ["key", "kind", "spread"]
    ranges = freeze(urls.unionByName(starts, allowMissingColumns=True).repartitionByRange(*order)
                    .withColumn("range", F.spark_partition_id()))
    # The last rule host of each range; at most one row per partition, so the window over all of them is small.
    ends = ranges.where("kind = 0").groupBy("range").agg(F.max(F.struct("key", "stack")).alias("end"))
    ends = ranges.select("range").distinct().join(ends, "range", "left")
    opened = ends.select("range", F.last("end.stack", ignorenulls=True).over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("open_before"))
    sweep = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (ranges.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
             .join(opened, "range").withColumn("open", F.coalesce("open", "open_before")))
    fitting = F.filter("open", lambda r: F.startswith(F.col("key"), r["key"]) & F.startswith(F.col("path"), r["path"]))
    return (swept.withColumn("found", F.array_max(fitting))
            .select("id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as (host and path, verdict) as a table."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows).cast("array<struct<rule:string,verdict:string>>")))


def page_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    found = judge_urls(read_table(spark, tables_root, "pages"), rule_table(spark, SITE_RULES))
    return found.withColumnRenamed("id", "page_id")
