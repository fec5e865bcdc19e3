from tabular_spark.plans import engagement, log_audit, passengers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark, sf001):
    for job in [engagement.engagement_table, log_audit.daily_log_counts, log_audit.orphan_reactions,
                passengers.rate_model_predictions]:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(log_audit.post_counter_sums(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "post_id" in read_schema and "stat_view" in read_schema
    assert "dev_id" not in read_schema and "stat_time" not in read_schema


def test_latest_reaction_uses_partial_group_limit(spark, sf001):
    df = engagement.latest_reactions(spark.read.parquet(f"{sf001}/reactions.parquet"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(engagement.reaction_times(spark.read.parquet(f"{sf001}/reactions.parquet")))
    assert "PushedFilters: [IsNotNull(dev_id), IsNotNull(datetime)]" in plan
