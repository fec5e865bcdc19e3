from collections import Counter
from itertools import combinations

import pytest

from sql_helpers import assert_matches_sql
from tabular_spark.plans import recommendations


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_posts_with_most_shared_readers(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(recommendations.co_viewed_posts(spark, root), root, recommendations.CO_VIEWED_POSTS_SQL)


def test_pairs_of_posts_are_counted_by_number(spark, sf001, monkeypatch):
    kinds = []
    count = recommendations.shared_readers
    monkeypatch.setattr(recommendations, "shared_readers", lambda seen: kinds.append(dict(seen.dtypes)["post_id"]) or count(seen))
    recommendations.co_viewed_posts(spark, sf001)
    assert kinds == ["bigint"]


def test_busy_readers_are_cut_into_pieces(spark):
    # Made-up readers: one of every post, one of every third, one of a single post.
    read = {"all": range(23), "third": range(0, 23, 3), "one": [4]}
    seen = spark.createDataFrame([(dev, f"{post:02}") for dev, posts in read.items() for post in posts], "dev_id string, post_id string")
    want = Counter(pair for posts in read.values() for pair in combinations([f"{post:02}" for post in posts], 2))
    for at_once in (1, 4, 100):
        assert {(r.a, r.b): r.common for r in recommendations.shared_readers(seen, at_once).collect()} == want


def test_models_are_compared_on_the_later_slices(spark, sf001):
    rows = {(r["slice"], r.model): r for r in recommendations.engagement_model_comparison(spark, sf001).collect()}
    assert set(rows) == {(part, model) for part in ("25_27", "28_30") for model in ("none", "ids", "history")}
    for (part, model), r in rows.items():
        assert (r.n, r.reacted) == (rows[part, "none"].n, rows[part, "none"].reacted)
        if model == "none":
            assert r.auc == 0.5 and r.error_rate == pytest.approx(r.reacted / r.n)
        assert r.error_rate <= 0.5 and 0.4 < r.auc < 1


def test_without_earlier_rows_no_model_is_fitted(spark, sf001, tmp_path):
    for name, day in (("pageviews", "stat_date"), ("reactions", "datetime")):
        spark.read.parquet(f"{sf001}/{name}.parquet").where(f"{day} >= '20251126'").write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.model for r in recommendations.engagement_model_comparison(spark, str(tmp_path)).collect()} == {"none"}
