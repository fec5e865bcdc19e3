import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sql_helpers import assert_matches_sql
from tabular_spark.operators import profile
from tabular_spark.plans import credit as C

EXACT = [
    (C.credit_score_box, C.CREDIT_SCORE_BOX_SQL),
    (C.credit_score_density, C.CREDIT_SCORE_DENSITY_SQL),
    (C.credit_score_outliers, C.CREDIT_SCORE_OUTLIERS_SQL),
    (C.credit_score_ranks, C.CREDIT_SCORE_RANKS_SQL),
    (C.applicant_correlations, C.APPLICANT_CORRELATIONS_SQL),
    (C.applicant_feature_distances, C.APPLICANT_FEATURE_DISTANCES_SQL),
    (C.area_target_intervals, C.AREA_TARGET_INTERVALS_SQL),
    (C.applicant_dummies, C.APPLICANT_DUMMIES_SQL),
    (C.applicant_mean_fill, C.APPLICANT_MEAN_FILL_SQL),
    (C.applicant_null_profile, C.APPLICANT_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_credit_queries_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql)


def _avg_ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_feature_ranking_matches_numpy(spark, odd):
    got = {r.feature: r for r in C.applicant_feature_ranking(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/applicants.parquet").distinct().toPandas()
    for f in C.MEASURES:
        sub = pdf[pdf[f].notna()]
        x, y = sub[f].to_numpy(float), sub["target"].to_numpy(float)
        p = np.corrcoef(x, y)[0, 1] if len(x) > 1 and x.std() > 0 and y.std() > 0 else None
        rx, ry = _avg_ranks(x), _avg_ranks(y)
        s = np.corrcoef(rx, ry)[0, 1] if len(x) > 1 and rx.std() > 0 and ry.std() > 0 else None
        assert (got[f].pearson is None) == (p is None)
        if p is not None:
            assert math.isclose(got[f].pearson, p, abs_tol=1e-9)
        assert (got[f].spearman is None) == (s is None)
        if s is not None:
            assert math.isclose(got[f].spearman, s, abs_tol=1e-9)
    assert sorted(r.pearson_rank for r in got.values()) == list(range(1, len(C.MEASURES) + 1))


def test_spearman_small_case(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 1.0), (2.0, 4.0), (None, 4.0), (5.0, None), (7.0, 4.0)],
                               "x double, y double")
    both = df.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = C.spearman_with_target(both, ["x"], "y").collect()[0]
    assert math.isclose(r.spearman, 0.5, abs_tol=1e-9)
    assert math.isclose(profile.correlation_matrix(df, ["x", "y"]).collect()[0].r, 0.435194, abs_tol=1e-6)


def test_trimmed_outliers_small_case(spark):
    vals = [2, 3, 40, 44, 45, 50, 55, 60, 66, 73, 80]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, v double")
    rows = sorted((r.v, round(r.z, 6)) for r in profile.trimmed_zscore_outliers(df, "v", keep=["id"]).collect())
    assert rows == [(2.0, -2.440983), (3.0, -2.388426)]
    df2 = df.union(spark.createDataFrame([(99, 1.0)], "id int, v double"))
    assert profile.trimmed_zscore_outliers(df2, "v").count() == 0


def test_clusters_follow_average_linkage(spark, sf001):
    merges = C.applicant_feature_clusters(spark, sf001).collect()
    assert [m.step for m in merges] == list(range(1, len(C.MEASURES)))
    assert merges[-1].size == len(C.MEASURES)
    distances = [m.distance for m in merges]
    assert all(a <= b + 1e-9 * max(1, abs(b)) for a, b in zip(distances, distances[1:]))


def test_bootstrap_is_reproducible_and_sized(spark, sf001):
    a = C.applicant_bootstrap_sample(spark, sf001)
    b = C.applicant_bootstrap_sample(spark, sf001)
    assert a.count() == 50
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    ids = {r.applicant_id for r in spark.read.parquet(f"{sf001}/applicants.parquet").collect()}
    assert all(r.applicant_id in ids for r in a.collect())


def test_importance_vs_spearman_laws(spark, sf001):
    rows = C.importance_vs_spearman(spark, sf001).collect()
    assert len(rows) == len(C.MEASURES)
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)


def test_risk_scores_laws(spark, sf001):
    scores, accuracy, _, _ = C.score_risk(spark.read.parquet(f"{sf001}/applicants.parquet"))
    rows = scores.collect()
    n = spark.read.parquet(f"{sf001}/applicants.parquet").distinct().count()
    assert len(rows) == math.ceil(0.4 * n)
    assert all(0 <= r.probability <= 1 for r in rows)
    assert all(r.prediction == int(r.probability > 0.5) for r in rows)
    assert 0 <= accuracy.collect()[0].accuracy <= 1


def test_risk_study_is_written_whole(spark, odd, scratch_dir):
    C.write_risk_study(spark, odd, scratch_dir)
    accuracy = spark.read.parquet(f"{scratch_dir}/accuracy").first().accuracy
    assert 0.5 < accuracy <= 1 and spark.read.parquet(f"{scratch_dir}/scores").count() > 0
    assert spark.read.parquet(f"{scratch_dir}/correlation_ranking").count() == len(C.MEASURES)
    assert spark.read.parquet(f"{scratch_dir}/importance_ranking").count() >= len(C.MEASURES)
