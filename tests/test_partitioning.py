from pyspark.sql import functions as F

from sql_helpers import normalise
from tabular_spark.operators.ordering import average_rank, with_row_index
from tabular_spark.plans import engagement


def test_engagement_ignores_input_partitioning(spark, odd):
    pv = spark.read.parquet(f"{odd}/pageviews.parquet")
    re = spark.read.parquet(f"{odd}/reactions.parquet")
    a = engagement.build_engagement_table(pv, re)
    b = engagement.build_engagement_table(pv.repartition(13, "post_id"), re.repartition(5))
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))


def test_no_task_gets_more_of_the_engagement_table_from_larger_logs(spark, sf001, monkeypatch):
    want = engagement.engagement_table(spark, sf001).collect()
    monkeypatch.setattr(engagement, "VIEWS_A_PART", 200)
    table = engagement.engagement_table(spark, sf001)
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 100 and max(sizes) < 400
    assert normalise(map(tuple, table.collect())) == normalise(map(tuple, want))


def test_ranks_and_positions_ignore_partitioning(spark, odd):
    apps = spark.read.parquet(f"{odd}/applicants.parquet")
    a = average_rank(apps, "credit_score").select("applicant_id", "credit_score", "rank")
    b = average_rank(apps.repartition(11), "credit_score").select("applicant_id", "credit_score", "rank")
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.collect()))
    corpus = spark.read.parquet(f"{odd}/corpus.parquet")
    idx = with_row_index(corpus.repartition(9), ["line_no"], "pos").orderBy("line_no").collect()
    assert [r.pos for r in idx] == list(range(len(idx)))


def test_row_index_with_many_ties_and_small_buckets(spark):
    # Made-up values: a third of the rows share one value, to exercise a hot bucket.
    rows = [(i, 5.0 if i % 3 == 0 else float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v double")
    out = with_row_index(df, ["v", "id"], "pos", n_buckets=4).orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(300))
    assert [(r.v, r.id) for r in out] == sorted((v, i) for i, v in rows)
    ranks = {r.id: r.rank for r in average_rank(df, "v").collect()}
    assert ranks[0] == ranks[3] and all(ranks[i] == ranks[0] for i in range(0, 300, 3))
