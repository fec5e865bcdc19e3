"""Models and reports that have laws, not one right result, and those that SQL can state."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sql_helpers import assert_matches_sql

from tabular_spark.operators import profile
from tabular_spark.plans import devices, housing, passengers, responses, scorecard, visits


@pytest.mark.parametrize("job, sql", [
    (devices.engagement_history, devices.ENGAGEMENT_HISTORY_SQL),
    (scorecard.applicant_information_value, scorecard.APPLICANT_INFORMATION_VALUE_SQL),
    (visits.device_retention, visits.DEVICE_RETENTION_SQL),
    (visits.device_sessions, visits.DEVICE_SESSIONS_SQL),
])
def test_job_matches_sql(spark, odd, sf001, job, sql):
    for root in (odd, sf001):
        assert_matches_sql(job(spark, root), root, sql)


def test_information_value_of_few_and_missing_values(spark):
    rows = [(1.0, 1), (2.0, 0), (float("nan"), 1), (None, 0)]
    df = spark.createDataFrame([(v, None, t) for v, t in rows], "v double, empty double, target int")
    found = {(r.feature, r.bin): (r.lower, r.n, r.defaults, r.woe, r.iv) for r in scorecard.information_value(df, ["v", "empty"], "target").collect()}
    assert found == {("v", 0): (None, 2, 1, 0.0, 0.0), ("v", 1): (1.0, 2, 1, 0.0, 0.0), ("empty", 0): (None, 4, 2, 0.0, 0.0)}


def test_segments_are_those_of_the_nearest_centre(spark, odd):
    rows = devices.device_segments(spark, odd).collect()
    points = {r.dev_id: [math.log1p(max(r[c], 0)) for c in devices.ACTIVITY] for r in rows}
    members = defaultdict(list)
    for r in rows:
        members[r.segment].append(points[r.dev_id])
    assert sorted(members) == [1, 2, 3]
    centres = {s: [sum(x) / len(x) for x in zip(*found)] for s, found in members.items()}
    for r in rows:
        off = {s: math.dist(points[r.dev_id], centre) for s, centre in centres.items()}
        assert r.distance == pytest.approx(off[r.segment], abs=0.01) and min(off.values()) > off[r.segment] - 0.01


def test_fewer_points_than_segments(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 90)], "id int, x long")
    found = {r.id: (r.segment, round(r.distance, 6)) for r in devices.segment(df, ["x"]).collect()}
    assert found[1] == found[2] != found[3] and {s for s, _ in found.values()} == {1, 2}
    assert [r.segment for r in devices.segment(df.where("id < 3"), ["x"]).collect()] == [1, 1]
    assert devices.segment(df.where("id > 3"), ["x"]).count() == 0


def test_area_under_curve_counts_pairs(spark):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.7, 0), ("a", 0.1, 0), ("b", 0.3, 1)]
    df = spark.createDataFrame(rows, "part string, score double, label int")
    ones, zeros = [0.9, 0.5], [0.5, 0.7, 0.1]
    want = sum((o > z) + (o == z) / 2 for o in ones for z in zeros) / 6
    assert {r.part: r.auc for r in scorecard.area_under_curve(df, "score", "label", "part").collect()} == {"a": pytest.approx(want), "b": None}


def test_risk_model_is_judged_on_both_parts(spark, sf001):
    rows = {r.part: r for r in scorecard.risk_model_report(spark, sf001).collect()}
    distinct = spark.read.parquet(f"{sf001}/applicants.parquet").distinct()
    n = distinct.count()
    assert (rows["test"].n, rows["train"].n) == (math.ceil(0.4 * n), n - math.ceil(0.4 * n))
    assert rows["test"].defaults + rows["train"].defaults == distinct.where("target = 1").count()
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in ("accuracy", "baseline", "auc"))
    assert rows["train"].auc > 0.7 and rows["test"].auc > 0.5


def test_price_models_beat_the_mean(spark, sf001):
    rows = {r.model: r for r in housing.district_price_model(spark, sf001).collect()}
    split = housing.district_stratified_split(spark, sf001)
    tests, n = split.where("is_test").count(), split.count()
    assert rows.keys() == {"mean", "linear", "forest"} and {(r.n_train, r.n_test) for r in rows.values()} == {(n - tests, tests)}
    assert all(0 <= r.mae <= r.rmse for r in rows.values())
    assert max(rows["linear"].rmse, rows["forest"].rmse) < 0.8 * rows["mean"].rmse


def test_every_passenger_is_predicted_once(spark, sf001):
    train = spark.read.parquet(f"{sf001}/passengers_train.parquet")
    rows = {r.rule: r for r in passengers.passenger_rules_crossval(spark, sf001).collect()}
    assert rows.keys() == {"gender", "rate", "forest"} and {r.n for r in rows.values()} == {train.count()}
    assert rows["gender"].correct == train.where(passengers.gender_rule() == F.col("survived")).count()
    assert all(r.accuracy == r.correct / r.n and r.accuracy > 0.55 for r in rows.values())


def test_gaps_are_filled_from_other_passengers(spark):
    schema = "passenger_id int, sex string, embarked string, age double, pclass int, fare double"
    known = spark.createDataFrame([(1, "male", "S", 20.0, 1, 50.0), (2, "male", "S", 40.0, 1, 70.0), (3, "female", "C", None, 2, 9.0)], schema)
    new = spark.createDataFrame([(7, "?", "Q", None, 1, None), (8, "female", None, 5.0, 3, None), (9, "male", "C", 1.0, 2, 3.0)], schema)
    found = {r.passenger_id: (r.sex_code, r.embarked, r.port_code, r.age, r.fare)
             for r in passengers.prepare_passengers(new, passengers.port_codes(known), known).collect()}
    assert found == {7: (1, "S", 1, 30.0, 60.0), 8: (0, "S", 1, 5.0, 50.0), 9: (1, "C", 0, 1.0, 3.0)}


def test_strata_of_missing_and_edge_incomes(spark, tmp_path):
    incomes = [None, float("nan"), 0.5, 1.5, 1.500001, 6.0, 6.1, 7.5, 15.0]
    schema = ", ".join(f"{c} {'long' if c == 'district_id' else 'string' if c == 'ocean_proximity' else 'double'}" for c in (
        "district_id", "median_income", "ocean_proximity"))
    spark.createDataFrame([(i, v, "INLAND") for i, v in enumerate(incomes)], schema).write.parquet(f"{tmp_path}/districts.parquet")
    strata = {r.district_id: r.income_cat for r in housing.income_strata(spark, str(tmp_path)).collect()}
    assert [strata[i] for i in range(len(incomes))] == [5, 5, 1, 1, 2, 4, 5, 5, 5]
    assert housing.district_stratified_split(spark, str(tmp_path)).where("is_test").count() == 1


def test_splits_are_compared_by_stratum(spark, sf001):
    rows = housing.district_split_comparison(spark, sf001).collect()
    sizes = {r.income_cat: r.n for r in rows if r.split == "md5"}
    total = sum(sizes.values())
    ids = [r.district_id for r in spark.read.parquet(f"{sf001}/districts.parquet").collect()]
    for digest in ("md5", "sha1", "sha256"):
        n_test = sum(hashlib.new(digest, i.to_bytes(8, "little", signed=True)).digest()[-1] < 51.2 for i in ids)
        assert sum(r.n_test for r in rows if r.split == digest) == n_test
    assert sum(r.n_test for r in rows if r.split == "random") == total // 5
    for r in rows:
        tests = sum(o.n_test for o in rows if o.split == r.split)
        assert r.n == sizes[r.income_cat] and (r.n_test == r.n // 5 or r.split != "stratified")
        assert r.share == pytest.approx(r.n / total) and r.error == pytest.approx(r.n_test / tests / r.share - 1)


def test_sketched_quartiles_are_near_the_exact_ranks(spark):
    draw = np.random.default_rng(8)
    values = np.r_[draw.lognormal(size=40_000), np.zeros(9000), np.full(3, np.nan)]
    rows = spark.createDataFrame(pd.DataFrame({"v": draw.permutation(values), "g": 1})).repartition(9).union(
        spark.createDataFrame([(None, 2), (5.0, 3)], "v double, g long"))
    found = {r.g: r for r in profile.describe_groups(rows, ["v"], "g").collect()}
    kept, r = values[~np.isnan(values)], found[1]
    assert (r["count"], r.min, r.max) == (len(kept), 0.0, kept.max()) and r.std == pytest.approx(kept.std(ddof=1))
    for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert r[q] in kept
        assert (kept < r[q]).sum() <= (p + 0.01) * len(kept) + 1 and (kept <= r[q]).sum() >= (p - 0.01) * len(kept) - 1
    assert (found[2]["count"], found[2].q50, found[2]["min"]) == (0, None, None)
    assert (found[3].q25, found[3].q75, found[3].std) == (5.0, 5.0, None)


def test_density_is_the_sum_of_all_curves(spark):
    draw = np.random.default_rng(9)
    v = np.r_[draw.normal(size=3000), 40 + draw.exponential(size=50), [-30.0] * 7]
    rows = spark.createDataFrame([(float(x),) for x in v] + [(None,)], "v double")
    for given in (None, 0.3):
        h = given or v.std(ddof=1) * len(v) ** -0.2
        found = profile.density_curve(rows, "v", 50, given).orderBy("point").collect()
        x = np.linspace(v.min(), v.max(), 50)
        want = np.exp(-(((x[:, None] - v) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert np.allclose([r.x for r in found], x)
        assert np.abs([r.density for r in found] - want).max() < 1e-12 * want.max()


def test_ranks_of_a_day_need_no_window_over_its_posts(spark):
    draw = random.Random(3)
    rows = [(f"d{draw.randrange(3)}", i, draw.randrange(6) / 4) for i in range(300)]
    found = responses.rank_by_day(spark.createDataFrame(rows, "stat_date string, post_id long, rate double"))
    for r in found.collect():
        assert r.rank == 1 + sum(day == r.stat_date and rate > r.rate for day, _, rate in rows)
    assert found.count() == len(rows)


def test_scorecard_adds_up_to_fitting_chances(spark):
    draw = np.random.default_rng(10)
    n = 3000
    a, b = draw.normal(size=n), draw.integers(0, 4, n).astype(float)
    target = (draw.random(n) < 1 / (1 + np.exp(2 - a - b / 2))).astype(int)
    data = [(int(t), None if i % 9 == 0 else float(x), float("nan") if i % 11 == 0 else float(y)) for i, (t, x, y) in enumerate(zip(target, a, b))]
    df = spark.createDataFrame(data, "target int, a double, b double")
    points = scorecard.scorecard_points(df, ["a", "b"], "target").collect()
    base = next(r.points for r in points if r.feature == "base")

    def row_points(feature, value):
        bins = sorted((r.bin, r.lower, r.points, r.woe) for r in points if r.feature == feature)
        missing = value is None or math.isnan(value)
        return next(p for p in reversed(bins) if (p[0] == 0 if missing else p[0] > 0 and p[1] <= value))

    picked = [(row_points("a", x), row_points("b", y)) for _, x, y in data]
    chances = 1 / (1 + np.exp(-np.array([base + p[2] + q[2] for p, q in picked])))
    assert chances.mean() == pytest.approx(1 - target.mean(), abs=1e-6)
    # At the optimum the slope of the penalised loss is zero for each coefficient.
    for k, feature in enumerate("ab"):
        woe = np.array([pair[k][3] or 0.0 for pair in picked])
        coefficient = next(r.points / r.woe for r in points if r.feature == feature and r.woe)
        assert coefficient + ((chances - (1 - target)) * woe).sum() == pytest.approx(0, abs=1e-3)
    assert scorecard.scorecard_points(df.where("target = 0"), ["a"], "target").count() == 0
