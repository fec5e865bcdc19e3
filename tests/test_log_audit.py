import pytest
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.operators import audit
from tabular_spark.plans import log_audit

EXACT = [
    (log_audit.daily_log_counts, log_audit.DAILY_LOG_COUNTS_SQL),
    (log_audit.post_counter_sums, log_audit.POST_COUNTER_SUMS_SQL),
    (log_audit.device_id_numbers, log_audit.DEVICE_ID_NUMBERS_SQL),
    (log_audit.busy_devices, log_audit.BUSY_DEVICES_SQL),
    (log_audit.pageview_duplicate_report, log_audit.PAGEVIEW_DUPLICATE_REPORT_SQL),
    (log_audit.reaction_duplicate_report, log_audit.REACTION_DUPLICATE_REPORT_SQL),
    (log_audit.repeated_reaction_keys, log_audit.REPEATED_REACTION_KEYS_SQL),
    (log_audit.conflicting_reactions, log_audit.CONFLICTING_REACTIONS_SQL),
    (log_audit.multi_type_posts, log_audit.MULTI_TYPE_POSTS_SQL),
    (log_audit.orphan_reactions, log_audit.ORPHAN_REACTIONS_SQL),
    (log_audit.reaction_distinct_counts, log_audit.REACTION_DISTINCT_COUNTS_SQL),
    (log_audit.latest_daily_reactions, log_audit.LATEST_DAILY_REACTIONS_SQL),
    (log_audit.device_view_reaction_totals, log_audit.DEVICE_VIEW_REACTION_TOTALS_SQL),
    (log_audit.clean_reaction_log, log_audit.CLEAN_REACTION_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_audit_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_hex_ids_ignore_case_and_leading_zeros(spark):
    from tabular_spark.functions.columns import hex_id_to_number
    df = spark.createDataFrame([("00ABC",), ("abc",), ("ffffffffffffffffffffffffffffffff",), ("xyz",), (None,)], "d string")
    hi, lo = hex_id_to_number("d")
    rows = [tuple(r) for r in df.select(hi, lo).collect()]
    assert rows[0] == rows[1] and int(rows[0][1]) == 0xABC
    assert int(rows[2][0]) == 2**64 - 1 and int(rows[2][1]) == 2**64 - 1
    assert rows[3] == (None, None) and rows[4] == (None, None)


def test_conflicting_labels_keep_repeats_in_order(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("a", 2), ("a", None), ("b", 1), ("b", 1)], "k string, praise int")
    rows = [tuple(r) for r in audit.conflicting_labels(df, ["k"], "praise").collect()]
    assert rows == [("a", 3, [1, 2, 2], 1)]


def test_post_reach_estimate_within_bounds(spark, sf001):
    est = log_audit.post_reach_approx(spark, sf001)
    pv = spark.read.parquet(f"{sf001}/pageviews.parquet").filter(F.col("dev_id").rlike(r"[^\x00-\x20]"))
    exact = pv.groupBy("post_id", "stat_date").agg(F.count_distinct("dev_id").alias("exact"))
    both = est.join(exact, ["post_id", "stat_date"], "full").collect()
    assert len(both) == exact.count()
    for r in both:
        err = abs(r.devices_est - r.exact)
        assert err <= 5 if r.exact < 100 else err <= 0.05 * r.exact


def test_null_profile_counts(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", None)], "a bigint, b string, c double")
    rows = {r.column_name: tuple(r) for r in audit.null_profile(df).collect()}
    assert rows["a"] == ("a", 1, "bigint", 2, 0)
    assert rows["b"] == ("b", 2, "string", 1, 1)
    assert rows["c"] == ("c", 3, "double", 1, 1)


def test_reaction_parts_round_trip(spark, sf001, scratch_dir):
    clean = log_audit.clean_reaction_log(spark, sf001)
    path = f"{scratch_dir}/parts"
    log_audit.write_reaction_parts(clean, path)
    back = spark.read.schema("dev_id string, post_id string, praise int, part string").option("sep", "\t").csv(path)
    assert sorted(map(tuple, back.select(*clean.columns).collect()), key=repr) == \
        sorted(map(tuple, clean.collect()), key=repr)
