"""Exact deduplication: sorted runs of text digests, merged in a tree.

Every partition turns its documents into a run of (digest, largest id, count), sorted by digest. Runs then meet in
rounds of ``fan_in``: each round merges the runs of a group, keeps one entry per digest, and sends it on. An entry
stands for any number of copies, so no task ever sees a group of copies as such, and texts are never shuffled. On
the way back each run is told the final entry of its digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import attach_by_key, field, freeze, row_identity, without
from tabular_spark.sources.tables import read_table

# A digest is checked by the text's length and a second, independent hash: entries merge only if all three agree.
DIGEST = ["digest", "n_bytes", "second_hash"]

COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One slim row per document with the digest of its text and the partition (``run``) it was read in, frozen."""
    text = F.coalesce(field(text_col), F.lit(""))
    return freeze(docs.select(
        field(id_col).alias("id"), row_identity(id_col, text_col).alias("identity"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"), F.spark_partition_id().alias("run")))


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge the runs of ``digest_runs`` into one entry per digest: ``keep`` (struct of the largest id) and ``size``.

    The struct makes Spark aggregate by sorting: runs are sorted and collapsed before they are sent, and merged as
    sorted streams where they arrive, in constant memory. After log(partitions) rounds one run is left, spread over
    the cluster by digest.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    runs = (rows.select("run", *DIGEST, F.struct("id").alias("keep"), F.lit(1).cast("long").alias("size")))
    last = rows.agg(F.max("run")).first()[0] or 0
    merge = [F.max("keep").alias("keep"), F.sum("size").alias("size")]
    runs = runs.groupBy("run", *DIGEST).agg(*merge)
    while last > 0:
        last //= fan_in
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .groupBy("run", *DIGEST).agg(*merge))
    return runs.drop("run")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Tell for every document which one of its identical texts stays.

    Returns one row per input row: ``identity``, ``id``, ``keep_id`` (the largest id with that text), ``group_size``,
    ``kept``, ``text_sha256``. A null text counts as empty. A null id stays only if its group has no other. Rows that
    repeat id and text count in ``group_size`` and share ``kept``. An empty table gives an empty result.
    """
    rows = digest_runs(docs, id_col, text_col)
    found = attach_by_key(rows, merge_runs(rows, fan_in), DIGEST)
    keep_id = F.col("keep.id")
    return found.select("identity", "id", keep_id.alias("keep_id"), F.col("size").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text and all its columns; the row with the largest id stays."""
    copies = find_copies(docs, id_col, text_col).where("NOT kept")
    return without(docs, copies, id_col, text_col, repeats=False)


def exact_copies(spark: SparkSession, tables_root: str) -> DataFrame:
    """Identical texts among the documents: which document stays, how many copies there are."""
    found = find_copies(read_table(spark, tables_root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
