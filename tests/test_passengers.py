import pytest
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.plans import passengers as P

EXACT = [
    (P.survival_rates, P.SURVIVAL_RATES_SQL),
    (P.survival_rate_cube, P.SURVIVAL_RATE_CUBE_SQL),
    (P.fare_quantile_edges, P.FARE_QUANTILE_EDGES_SQL),
    (P.fare_quantile_bins, P.FARE_QUANTILE_BINS_SQL),
    (P.gender_rule_predictions, P.GENDER_RULE_PREDICTIONS_SQL),
    (P.rate_model_predictions, P.RATE_MODEL_PREDICTIONS_SQL),
    (P.compare_passenger_rules, P.COMPARE_PASSENGER_RULES_SQL),
    (P.rule_training_accuracy, P.RULE_TRAINING_ACCURACY_SQL),
    (P.top_fares, P.TOP_FARES_SQL),
    (P.capped_fares, P.CAPPED_FARES_SQL),
    (P.ingest_passengers, P.INGEST_PASSENGERS_SQL),
    (P.impute_passengers, P.IMPUTE_PASSENGERS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_passenger_queries_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def test_equal_depth_edges_small(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)] + [(None,)], "fare double")
    edges = sorted(tuple(r) for r in P.equal_depth_edges(df, "fare", 4).collect())
    assert edges == [(0, 1.0), (1, 3.0), (2, 5.0), (3, 7.0)]
    assert P.equal_depth_edges(df.limit(3), "fare", 4).count() == 0


def test_fare_bin_rules(spark):
    df = spark.createDataFrame([(9.99, 3), (10.0, 3), (40.0, 3), (512.0, 3), (None, 3), (None, 1)],
                               "fare double, pclass int")
    assert [r.fare_bin for r in P.fare_bin(df).collect()] == [0, 1, 3, 3, 0, 2]


def test_forest_predicts_every_test_passenger(spark, sf001):
    preds = P.forest_predictions(spark, sf001)
    test = spark.read.parquet(f"{sf001}/passengers_test.parquet")
    assert preds.count() == test.count()
    assert {r.survived for r in preds.select("survived").distinct().collect()} <= {0, 1}
    assert preds.select("passenger_id").distinct().count() == test.count()
