from collections import Counter, defaultdict

import pytest
from sql_helpers import assert_matches_sql, normalise

from tabular_spark.operators.splits import split_stratified
from tabular_spark.plans import credit, engagement, housing, passengers, responses


@pytest.mark.parametrize("job, sql", [
    (responses.engagement_label_balance, responses.ENGAGEMENT_LABEL_BALANCE_SQL),
    (responses.post_reaction_rates, responses.POST_REACTION_RATES_SQL),
    (responses.reaction_view_delay, responses.REACTION_VIEW_DELAY_SQL),
    (credit.applicant_branch_rates, credit.APPLICANT_BRANCH_RATES_SQL),
])
def test_job_matches_sql(spark, odd, sf001, job, sql):
    for root in (odd, sf001):
        assert_matches_sql(job(spark, root), root, sql)


def test_words_carry_the_response_of_their_posts(spark, sf001):
    rows, posts = defaultdict(set), defaultdict(int)
    for r in engagement.engagement_table(spark, sf001).collect():
        rows[r.post_id].add((r.dev_id, r.stat_date))
        posts[r.post_id] += r.praise is not None
    words, views, reactions = defaultdict(lambda: [0, 0, 0]), 0, 0
    for p in spark.read.parquet(f"{sf001}/posts.parquet").collect():
        if p.post_id in rows:
            views, reactions = views + len(rows[p.post_id]), reactions + posts[p.post_id]
            for word in set((p.title or "").split()) | set((p.content or "").split()):
                words[word] = [a + b for a, b in zip(words[word], (1, len(rows[p.post_id]), posts[p.post_id]))]
    want = [(w, n, v, x, x / v, x / v / (reactions / views)) for w, (n, v, x) in words.items()]
    assert normalise(map(tuple, responses.post_word_response(spark, sf001).collect())) == normalise(want)


def test_titles_are_read_from_names(spark, tmp_path):
    names = ["Orvik, Mrs. Tal (Ana Bel)", "St. Orvik, the Countess. of Bel", "Orvik, 　Mr . T", "No comma Mr. T", "Orvik,  . T", "Orvik, mr"]
    spark.createDataFrame([(i, i % 2, n) for i, n in enumerate(names)], "passenger_id long, survived int, name string") \
        .write.parquet(f"{tmp_path}/passengers_train.parquet")
    found = {r.title: (r.n, r.survivors) for r in passengers.passenger_title_rates(spark, str(tmp_path)).collect()}
    assert found == {"Mrs": (1, 0), "the Countess": (1, 1), "Mr": (1, 0), None: (3, 2)}


def test_a_fifth_of_each_stratum_is_test(spark, sf001):
    rows = housing.district_stratified_split(spark, sf001).collect()
    sizes, tests = Counter(r.income_cat for r in rows), Counter(r.income_cat for r in rows if r.is_test)
    assert len(rows) == spark.read.parquet(f"{sf001}/districts.parquet").count()
    assert {c: tests[c] for c in sizes} == {c: n // 5 for c, n in sizes.items()}
    strata = housing.income_strata(spark, sf001)
    again = split_stratified(strata.repartition(7), "district_id", "income_cat", 5, 42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert sorted(map(tuple, split_stratified(strata, "district_id", "income_cat", 5, 1).collect())) != sorted(map(tuple, rows))
