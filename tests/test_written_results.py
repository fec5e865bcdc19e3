from tabular_spark.plans import passengers


def test_predictions_are_written_with_a_header(spark, odd, scratch_dir):
    passengers.write_all_predictions(spark, odd, scratch_dir)
    n = spark.read.parquet(f"{odd}/passengers_test.parquet").count()
    for name in ("gender_rule", "rate_model", "forest"):
        written = spark.read.option("header", "true").csv(f"{scratch_dir}/{name}")
        assert written.columns == ["passenger_id", "survived"] and written.count() == n
        assert {r.survived for r in written.select("survived").distinct().collect()} <= {"0", "1"}
