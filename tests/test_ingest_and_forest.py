import math

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.plans import engagement_model as EM
from tabular_spark.sources import ingest


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingested_tables_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(ingest.ingest_pageviews(spark, root), root, ingest.INGEST_PAGEVIEWS_SQL)
    assert_matches_sql(ingest.ingest_reactions(spark, root), root, ingest.INGEST_REACTIONS_SQL)


def test_quarantine_names_first_failure(spark):
    raw = spark.createDataFrame([
        (" ", "2025-11-05", "250000", "p", None, 1, 1),
        ("a", "20251131", "000000", "p", 1, 1, 1),
        ("a", "20251130", "240000", "p", 1, 1, 1),
        ("a", "20251130", "235959", "p", None, 1, 1),
        ("a", "20251130", "235959", "p", 1, 0, 0),
        ("a", "20251130", "235959", "p", 1, 0, 0),
    ], "dev_id string, stat_date string, stat_time string, post_id string, post_type int, stat_view int, "
       "stat_click int")
    checked = ingest.checked_pageviews(raw)
    assert [r.reason for r in checked.collect()] == ["blank_dev_id", "bad_stat_date", "bad_stat_time",
                                                     "missing_counter", None, None]
    clean = ingest.clean_pageviews(checked).collect()
    assert len(clean) == 1 and str(clean[0].event_time) == "2025-11-30 23:59:59"


def test_ingest_rerun_is_idempotent(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/pv"
    ingest.run_pageview_ingest(spark, sf001, out)
    first = spark.read.parquet(f"{out}/table").count()
    ingest.run_pageview_ingest(spark, sf001, out)
    table = spark.read.parquet(f"{out}/table")
    assert table.count() == first == ingest.ingest_pageviews(spark, sf001).count()
    raw = spark.read.parquet(f"{sf001}/pageviews.parquet").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    valid_raw = ingest.checked_pageviews(spark.read.parquet(f"{sf001}/pageviews.parquet")) \
        .filter(F.col("reason").isNull()).count()
    assert quarantined + valid_raw == raw


def test_engagement_forest_laws(spark, sf001, scratch_dir):
    run = EM.train_engagement_forest(spark, sf001, f"{scratch_dir}/work")
    scored = run.scored.cache()
    table = run.table
    for s in EM.SCORED_SLICES:
        assert scored.filter(F.col("slice") == s).count() == table.filter(F.col("slice") == s).count()
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0, 1, 2}
    loaded = RandomForestClassificationModel.load(run.model_path)
    again = loaded.transform(EM.with_features(table.filter(F.col("slice") == "25_27"))) \
        .select(F.col("prediction").cast("int")).collect()
    first = scored.filter(F.col("slice") == "25_27").select("prediction").collect()
    assert sorted(r[0] for r in again) == sorted(r[0] for r in first)
    EM.write_scored_lines(scored, f"{scratch_dir}/lines")
    lines = spark.read.text(f"{scratch_dir}/lines").collect()
    assert len(lines) == scored.count() and all(l.value.startswith("(") for l in lines)


def test_rows_to_learn_from_come_in_even_parts(spark):
    rows = spark.range(0, 5000, 1, 2)
    parts = EM.in_even_parts(rows, 100)
    sizes = parts.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 5000 and sizes.max() <= 110
