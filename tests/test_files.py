from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import StructType
from tabular_spark.plans import engagement_model, flowers, passengers
from tabular_spark.sources import text_lines
from tabular_spark.sources.io import read_csv


@pytest.mark.parametrize("block_bytes", ["128m", "700b"])
def test_lines_are_numbered_over_files_and_blocks(spark, scratch_dir, block_bytes):
    # Invented lines with blanks, other separators and repeats.
    lines = ["", " ", "a\u2028b", "tab\t", "form\x0cfeed", "cr\r", "é" * 40, "again", "again"] * 60
    Path(f"{scratch_dir}/part-0.txt").write_bytes("".join(line + "\n" for line in lines[:500]).encode())
    Path(f"{scratch_dir}/part-1.txt").write_bytes(b"")
    Path(f"{scratch_dir}/part-2.txt").write_bytes("".join(line + "\n" for line in lines[500:]).encode())
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, block_bytes)
        found = text_lines.number_lines(spark, scratch_dir).orderBy("doc_id").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r.doc_id, r.text) for r in found] == list(enumerate(lines))


def test_csv_records_are_checked(spark, scratch_dir):
    # Records invented for the test, some of them broken on purpose.
    Path(f"{scratch_dir}/a.csv").write_bytes(
        b'name,extra,n,x\n"Smith, ""Jo""\r\n \\",e,1,0.1\n  b ,,,\nfew,1\nmany,e,1,2,3\nword,e,one,2\nhalf,e,1.5,2\nlast,e,3,1e-7\n')
    rows = read_csv(spark, scratch_dir, StructType.fromDDL("x double, name string, n int")).collect()
    assert [(r.x, r.name, r.n) for r in rows if r.reason is None] == [
        (0.1, 'Smith, "Jo"\r\n \\', 1), (None, "  b ", None), (1e-7, "last", 3)]
    assert [(r.reason, r.record) for r in rows if r.reason] == [
        ("wrong_field_count", "few,1"), ("wrong_field_count", "many,e,1,2,3"), ("bad_n", "word,e,one,2"), ("bad_n", "half,e,1.5,2")]
    with pytest.raises(ValueError, match="no column age"):
        read_csv(spark, scratch_dir, StructType.fromDDL("age int"))


def test_bad_passenger_records_are_only_in_the_quarantine(spark, scratch_dir):
    header = "passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked"
    Path(f"{scratch_dir}/train.csv").write_text(f"{header}\n1,1,3,A,female,22,0,0,T,7.25,,S\n2,1,third,B,male,,0,0,T,8,,S\n")
    Path(f"{scratch_dir}/test.csv").write_text(f"{header.replace('survived,', '')}\n3,1,C,,30.5,0,0,T,,,Q\n4,1\n")
    found = passengers.passengers_from_csv(spark, f"{scratch_dir}/train.csv", f"{scratch_dir}/test.csv", f"{scratch_dir}/bad")
    assert sorted((r.passenger_id, r.set, r.survived, r.sex, r.age) for r in found.collect()) == [
        (1, "train", 1, "female", 22.0), (3, "test", None, None, 30.5)]
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/bad/passengers_train").collect()] == ["bad_pclass"]
    assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/bad/passengers_test").collect()] == ["wrong_field_count"]


def test_specimens_are_read_from_lines(spark, scratch_dir):
    Path(f"{scratch_dir}/good.txt").write_text("5.1,3.5,1.4,0.2,alpina\n\n6,3,5,2,palustris\n\n")
    rows = flowers.read_specimens(spark, f"{scratch_dir}/good.txt").orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(5.1, 3.5, 1.4, 0.2, 0), (6.0, 3.0, 5.0, 2.0, 2)]
    for line in ("5.1,3.5,1.4,alpina", "5.1,3.5,1.4,wide,alpina", "5.1,3.5,1.4,0.2,rose", "5.1,3.5,1.4,NaN,alpina"):
        Path(f"{scratch_dir}/bad.txt").write_text(line + "\n")
        with pytest.raises(Exception, match="not a specimen|outside the fixed mapping"):
            flowers.read_specimens(spark, f"{scratch_dir}/bad.txt").collect()


def test_grids_follow_meshgrid(spark):
    rows = spark.createDataFrame([(0.0, 1.0, -1.0), (3.0, 2.0, 1.0)], "a double, b double, c double")
    found = flowers.feature_grid(rows, ["a", "b", "c"], 4).collect()
    want = np.stack(np.meshgrid(np.linspace(0, 3, 4), np.linspace(1, 2, 4), np.linspace(-1, 1, 4), indexing="ij"), -1).reshape(-1, 3)
    assert np.allclose([(r.x_1, r.x_2, r.x_3) for r in found], want)


def test_map_of_all_measurements_matches_the_model(spark, sf001):
    labelled = flowers.flower_labels(spark, sf001)
    n = 6
    found = flowers.space_map(labelled, n=n).collect()
    model = flowers.fit_ovr(labelled, flowers.MEASUREMENTS, found[0].c)
    grid = flowers.feature_grid(labelled, flowers.MEASUREMENTS, n)
    cells = flowers.VectorAssembler(inputCols=[f"x_{k}" for k in range(1, 5)], outputCol="features").transform(grid)
    want = {(r.step_1, r.step_2, int(r.prediction)): r["count"] for r in model.transform(cells).groupBy("step_1", "step_2", "prediction").count().collect()}
    assert len(found) == n * n
    for r in found:
        assert [r.n0, r.n1, r.n2] == [want.get((r.i, r.j, k), 0) for k in range(3)]


def test_scored_lines_are_written_and_counted(spark, odd, scratch_dir):
    run = engagement_model.train_engagement_forest(spark, odd, scratch_dir)
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/scored").collect()]
    assert sorted(lines) == sorted(f"({r.label},{r.prediction})" for r in run.scored.collect()) and lines
