import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sql_helpers import assert_matches_sql, normalise
from tabular_spark.plans import engagement
from tabular_spark.streaming import log_streams as LS


def _write_chunks(src_file, out_dir, chunks, start, stop):
    table = pq.read_table(src_file)
    size = -(-table.num_rows // chunks)
    os.makedirs(out_dir, exist_ok=True)
    for i in range(start, stop):
        path = f"{out_dir}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_streams_resume_and_match_batch(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/source"
    state = f"{scratch_dir}/state"
    chunks = 6
    for name in ["pageviews", "reactions"]:
        _write_chunks(f"{sf001}/{name}.parquet", f"{source}/{name}.parquet", chunks, 0, 3)
    streams = LS.LogStreams(spark, source, state, files_per_trigger=1)
    streams.run()
    partial = streams.views().count()
    for name in ["pageviews", "reactions"]:
        _write_chunks(f"{sf001}/{name}.parquet", f"{source}/{name}.parquet", chunks, 3, chunks)
    restarted = LS.LogStreams(spark, source, state, files_per_trigger=1)
    restarted.run()
    restarted.run()   # nothing new: must not repeat rows
    assert restarted.views().count() >= partial
    got = engagement.build_engagement_table(restarted.views(), restarted.reactions())
    want = engagement.engagement_table(spark, sf001)
    assert normalise(map(tuple, got.collect())) == normalise(map(tuple, want.collect()))
    assert restarted.reactions().count() == spark.read.parquet(f"{sf001}/reactions.parquet").count()
    assert normalise(map(tuple, restarted.table("engagement").collect())) == normalise(map(tuple, want.collect()))


def _files(folder):
    return {path.relative_to(folder): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_only_touched_days_are_built_anew(spark, sf001, scratch_dir):
    source, state = f"{scratch_dir}/source", f"{scratch_dir}/state"
    views, reactions = spark.read.parquet(f"{sf001}/pageviews.parquet"), spark.read.parquet(f"{sf001}/reactions.parquet")
    late = views.stat_date.isin("20251105", "20251120")
    views.where(~late).coalesce(1).write.parquet(f"{source}/pageviews.parquet")
    reactions.coalesce(1).write.parquet(f"{source}/reactions.parquet")
    streams = LS.LogStreams(spark, source, state)
    streams.run()
    before = _files(f"{state}/engagement")
    views.where(late).coalesce(1).write.mode("append").parquet(f"{source}/pageviews.parquet")
    # The first try of the new batch stops between storing and building.
    broken = LS.LogStreams(spark, source, state)
    broken.refresh = lambda days: 1 / 0
    with pytest.raises(Exception, match="ZeroDivisionError"):
        broken.run()
    assert _files(f"{state}/engagement") == before
    streams.run()
    after = _files(f"{state}/engagement")
    assert before.items() <= after.items()
    assert {p.parts[0] for p in after.keys() - before.keys()} == {"log_day=20251105", "log_day=20251120"}
    assert_matches_sql(streams.table("engagement"), sf001, engagement.ENGAGEMENT_TABLE_SQL)
    assert_matches_sql(streams.table("post_activity"), sf001, LS.POST_ACTIVITY_SQL)


def test_post_activity_stream_matches_sql(spark, sf001):
    assert_matches_sql(LS.post_activity_stream(spark, sf001), sf001, LS.POST_ACTIVITY_SQL)


def test_engagement_stream_matches_sql(spark, odd):
    assert_matches_sql(LS.engagement_stream(spark, odd), odd, engagement.ENGAGEMENT_TABLE_SQL)
