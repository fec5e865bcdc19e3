import re
from collections import Counter

import pytest

from sql_helpers import assert_matches_sql
from tabular_spark.plans import stored_logs
from tabular_spark.plans.engagement import ENGAGEMENT_TABLE_SQL
from tabular_spark.plans.log_audit import ORPHAN_REACTIONS_SQL, PAGEVIEW_DUPLICATE_REPORT_SQL

JOBS = [
    (stored_logs.stored_engagement, ENGAGEMENT_TABLE_SQL),
    (stored_logs.stored_duplicates, PAGEVIEW_DUPLICATE_REPORT_SQL),
    (stored_logs.stored_orphans, ORPHAN_REACTIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_logs_give_the_same_results(spark, request, scratch_dir, which):
    root = request.getfixturevalue(which)
    logs = stored_logs.store_logs(spark, root, f"same_{which}", scratch_dir, buckets=5)
    for job, sql in JOBS:
        assert_matches_sql(job(logs), root, sql)


def test_stored_logs_are_not_shuffled(spark, sf001, scratch_dir):
    logs = stored_logs.store_logs(spark, sf001, "unshuffled", scratch_dir, buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [job(logs)._jdf.queryExecution().executedPlan().toString() for job, _ in JOBS]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    engagement, duplicates, orphans = [Counter(re.findall(r"Exchange (\w+)", plan)) for plan in plans]
    assert not engagement
    assert duplicates == {"SinglePartition": 1}  # one row of counts per task
    # Only the two sides that hold rows with null keys.
    assert sum(orphans.values()) <= 3 and "Bucketed: true" in plans[2]
