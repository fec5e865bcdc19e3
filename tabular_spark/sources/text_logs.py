"""Raw logs as text: one line per row, fields separated by tabs, nothing quoted or escaped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.plans.engagement import build_engagement_table
from tabular_spark.sources.text_lines import read_lines

# Fields of a line in order; those of type int must be 32-bit integers, and int? may also be empty.
PAGEVIEW_FIELDS = {"dev_id": "string", "stat_date": "string", "stat_time": "string", "post_id": "string", "post_type": "int?",
                   "stat_view": "int", "stat_click": "int"}
REACTION_FIELDS = {"dev_id": "string", "post_id": "string", "praise": "int", "datetime": "string"}


def parse_lines(lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed fields of every line, with ``line`` and ``reason``: what is wrong with it, or null.

    Text stays as it is, blanks, quotes and backslashes included; an empty number is null.
    """
    parts = F.split("value", "\t", -1)
    number = {name: F.when(F.get(parts, F.lit(i)).rlike(r"^[+-]?[0-9]+\z"), F.get(parts, F.lit(i)).try_cast("int"))
              for i, (name, kind) in enumerate(fields.items()) if kind != "string"}
    reason: Column = F.when(F.size(parts) != len(fields), F.lit("wrong_field_count"))
    for i, (name, kind) in enumerate(fields.items()):
        if kind != "string":
            wrong = number[name].isNull() & ((F.get(parts, F.lit(i)) != "") if kind == "int?" else F.lit(True))
            reason = reason.when(wrong, F.lit(f"bad_{name}"))
    typed = [number.get(name, F.get(parts, F.lit(i))).alias(name) for i, name in enumerate(fields)]
    return lines.select(*typed, F.col("value").alias("line"), reason.alias("reason"))


def engagement_from_lines(spark: SparkSession, pageviews: str, reactions: str, quarantine: str | None = None) -> DataFrame:
    """The engagement table from folders of text lines; bad lines go to ``quarantine`` with a reason, and nowhere else."""
    logs = {"pageviews": parse_lines(read_lines(spark, pageviews), PAGEVIEW_FIELDS),
            "reactions": parse_lines(read_lines(spark, reactions), REACTION_FIELDS)}
    if quarantine:
        for name, parsed in logs.items():
            parsed.where("reason IS NOT NULL").select("line", "reason").write.mode("overwrite").parquet(f"{quarantine}/{name}")
    good = {name: parsed.where("reason IS NULL").drop("line", "reason") for name, parsed in logs.items()}
    return build_engagement_table(good["pageviews"], good["reactions"])
