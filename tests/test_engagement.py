from pyspark.sql import Row
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.plans import engagement


def test_engagement_table_matches_sql(spark, sf001):
    assert_matches_sql(engagement.engagement_table(spark, sf001), sf001, engagement.ENGAGEMENT_TABLE_SQL)


def test_engagement_table_on_odd_rows(spark, odd):
    assert_matches_sql(engagement.engagement_table(spark, odd), odd, engagement.ENGAGEMENT_TABLE_SQL)


def test_engagement_rules_on_small_rows(spark):
    pv = spark.createDataFrame([
        ("a", "20251101", "000001", "p", 1, 1, 0),
        ("a", "20251101", "000001", "p", 1, 1, 0),   # exact repeat: counted once
        ("a", "20251101", "000002", "p", 1, 1, 1),
        (" ", "20251101", "000003", "p", 1, 1, 1),   # blank id: dropped
        (None, "20251101", "000003", "p", 1, 1, 1),
        ("b", "20251126", "000003", "q", 2, 0, 0),
        ("c", "20251130", "000003", "q", 2, 1, 0),
    ], "dev_id string, stat_date string, stat_time string, post_id string, post_type int, "
       "stat_view int, stat_click int")
    re = spark.createDataFrame([
        ("a", "p", 1, "20251101100000"),
        ("a", "p", 2, "20251101120000"),   # latest: kept
        ("a", "p", 2, "20251101120000"),   # tied repeat: kept too
        ("b", "q", 1, None),
    ], "dev_id string, post_id string, praise int, datetime string")
    rows = sorted(tuple(r) for r in engagement.build_engagement_table(pv, re).collect())
    assert rows == [
        ("a", "p", "20251101", 2, 1, 2, 2, "1_24"),
        ("a", "p", "20251101", 2, 1, 2, 2, "1_24"),
        ("b", "q", "20251126", 0, 0, None, 0, "25_27"),
        ("c", "q", "20251130", 1, 0, None, 0, "28_30"),
    ]


def test_slices_round_trip_as_json(spark, sf001, scratch_dir):
    table = engagement.engagement_table(spark, sf001)
    path = f"{scratch_dir}/engagement"
    engagement.write_engagement_slices(table, path)
    back = spark.read.schema(table.schema).json(path)
    assert sorted(map(tuple, back.select(*table.columns).collect()), key=repr) == \
        sorted(map(tuple, table.collect()), key=repr)
    assert {r.slice for r in back.select("slice").distinct().collect()} <= {"1_24", "25_27", "28_30"}


def test_latest_reaction_is_planned_with_group_limit(spark, sf001):
    plan = engagement.latest_reactions(
        spark.read.parquet(f"{sf001}/reactions.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan
