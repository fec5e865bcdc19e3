"""Near-duplicate detection by MinHash signatures, confirmed on the full sets of word shingles.

Sets that agree in a band of their signatures meet under a leader. There their whole signatures are compared; sets that
may be similar go on together, and their shingles are intersected in one matrix product. Documents with equal sets are
one from the start, and what is compared is dealt out in blocks, so neither copies nor crowded bands fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.graph import components
from tabular_spark.llm.rows import attach_by_key, field, freeze, row_identity, without
from tabular_spark.llm.simhash import word_blocks
from tabular_spark.sources.tables import read_table

# 32 bands of 5 minima: of the pairs with a similarity of 0.8, one in 300,000 shares no band; of those with 0.85, one in 10^8.
BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
_numbers = np.random.default_rng(20)
FACTORS, SHIFTS = _numbers.integers(0, 1 << 32, (2, MINIMA, 1), np.uint32)
FACTORS |= 1
PLACES = _numbers.integers(0, 1 << 63, 64, np.uint64) | 1

# A set of signatures, or of shingles, that is compared in one task at once.
MOST_SIGNATURES, MOST_SETS, MOST_SHINGLES = 4096, 2048, 1 << 21


def _mix(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def shingle_set(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted distinct hashes (64 bits) of the word shingles of a whole text; a shorter text is one shingle.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    found, short = [], np.zeros(0, np.uint64)
    for words in word_blocks(text or "", shingle_words - 1):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        n = len(hashes) - shingle_words + 1
        if n > 0:
            found.append(np.unique(_mix(sum(hashes[i:i + n] * PLACES[i] for i in range(shingle_words)))))
        else:
            short = hashes
    if not found and len(short):
        found = [_mix((short * PLACES[:len(short)]).sum(keepdims=True))]
    return found[0] if len(found) == 1 else np.unique(np.concatenate([short[:0], *found]))


def signature(shingles: np.ndarray) -> bytes:
    """A byte of each of the smallest values that ``MINIMA`` universal hash functions take on a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        least = np.minimum(least, (FACTORS * short[start:start + 2048] + SHIFTS).min(axis=1))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what the symmetric matrix ``near`` connects, from the first of each group outwards."""
    unseen = np.ones(len(near), bool)
    for first in range(len(near)):
        stack = [first] if unseen[first] else []
        unseen[first] = False
        while stack:
            node = stack.pop()
            reached = np.flatnonzero(near[node] & unseen)
            unseen[reached] = False
            stack.extend(reached.tolist())
            yield from ((node, other) for other in reached.tolist())


def maybe_similar(signatures: list[bytes], least_equal: int) -> np.ndarray:
    """Which signatures agree in ``least_equal`` places or more."""
    rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    columns = np.ascontiguousarray(rows.T)
    near = np.zeros((len(rows), len(rows)), bool)
    for i, row in enumerate(rows):
        near[i] = (columns == row[:, None]).sum(axis=0, dtype=np.int16) >= least_equal
    return near


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have an intersection of ``percent`` of their union or more, by a matrix product over shared members."""
    sizes = np.array([len(s) for s in sets])
    members, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    owners, keep = np.repeat(np.arange(len(sets)), sizes), times[at] > 1
    owners, columns = owners[keep], shared[at[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    n_shared = int(shared[-1]) + 1
    both, width = np.zeros((len(sets), len(sets)), np.float32), min(max((1 << 23) // len(sets), 1), n_shared)
    for start in range(0, n_shared, width or 1):
        low, high = np.searchsorted(columns, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owners[low:high], columns[low:high] - start] = 1
        both += holds @ holds.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def in_blocks(members: DataFrame, group: str, most: int, weight: Column | None = None, most_weight: int = 1) -> DataFrame:
    """Add a ``block`` to the rows of each group so that any two of them share one, and none is much above the limits.

    A group within the limits is one block. Others are cut into parts, and each pair of parts is a block.
    """
    weight = F.lit(0) if weight is None else weight
    parts = members.groupBy(group).agg(F.greatest(
        F.ceil(F.count("*") / most), F.ceil(F.sum(weight) / most_weight)).alias("halves")).select(
        group, F.when(F.col("halves") > 1, 2 * F.col("halves")).otherwise(1).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    return members.join(parts, group).withColumn("block", F.explode(pairs)).drop("parts")


def candidate_groups(sets: DataFrame, least_equal: int) -> DataFrame:
    """Groups (``family``, ``node``) in which all sets meet that share a band and agree in ``least_equal`` minima.

    ``sets`` has a ``node`` and a ``signature``, one row for each distinct set. Most sets meet no other and are left out.
    """
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.substring("signature", i * BAND_ROWS + 1, BAND_ROWS).alias("minima"))
                      for i in range(BANDS)])
    dealt = sets.select("node", F.xxhash64("node").alias("order"), F.explode(bands).alias("key"))
    leaders = (dealt.groupBy("key").agg(F.min(F.struct("order", "node")).alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("key", "leader.node"))
    led = freeze(dealt.join(leaders.withColumnRenamed("node", "leader"), "key").select("leader", "node").distinct())
    blocks = (in_blocks(led, "leader", MOST_SIGNATURES).join(sets.select("node", "signature"), "node")
              .groupBy("leader", "block").agg(F.collect_list(F.struct("node", "signature")).alias("members")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                nodes = [m["node"] for m in members]
                family = list(range(len(nodes)))
                for a, b in _links(maybe_similar([m["signature"] for m in members], least_equal)):
                    family[b] = family[a]
                sizes = np.bincount(family)
                found += [(nodes[f], node) for f, node in zip(family, nodes) if sizes[f] > 1]
            yield pd.DataFrame(found, columns=["family", "node"])

    return blocks.select("members").mapInPandas(compare, "family binary, node binary").distinct()


def similar_links(groups: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the sets of each group that chains of similar ones connect.

    ``groups`` is (``family``, ``node``); ``texts`` has a ``text`` for each ``node``, of which its set is made again.
    """
    @F.pandas_udf("binary")
    def packed_set(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, shingle_words).tobytes() for text in column])

    sets = freeze(texts.select("node", packed_set("text").alias("shingles")))
    sized = groups.join(sets.select("node", F.octet_length("shingles").alias("bytes")), "node")
    blocks = (in_blocks(sized, "family", MOST_SETS, F.col("bytes") / 8, MOST_SHINGLES).join(sets, "node")
              .groupBy("family", "block").agg(F.collect_list(F.struct("node", "shingles")).alias("members")))

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                near = similar([np.frombuffer(m["shingles"], np.uint64) for m in members], percent)
                found += [(members[a]["node"], members[b]["node"]) for a, b in _links(near)]
            yield pd.DataFrame(found, columns=["a", "b"])

    return blocks.select("members").mapInPandas(confirm, "a binary, b binary").distinct()


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                 percent: int = 80) -> DataFrame:
    """Group documents that a chain of similar ones connects: shared shingles of ``percent`` or more of all of both.

    Returns one row per input row: ``identity``, ``id``, ``n_shingles`` and ``component_id`` (the smallest id of the group).
    A text with fewer words than a shingle is one shingle. Null texts and those without words are groups of their own.
    Repeated rows share a group. A null id names a group only if it has no other. An empty table gives an empty result.
    """
    @F.pandas_udf("n long, node binary, signature binary")
    def summary(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, shingle_words) for text in texts]
        return pd.DataFrame({"n": [len(s) for s in sets], "node": [xxhash.xxh128_digest(s.tobytes()) for s in sets],
                             "signature": [signature(s) if len(s) else b"" for s in sets]})

    # Two sets of this similarity agree in so many minima but for one pair in a billion (six deviations).
    share = percent / 100
    least_equal = int(MINIMA * share - 6 * (MINIMA * share * (1 - share)) ** 0.5)
    rows = freeze(docs.select(field(id_col).alias("id"), row_identity(id_col, text_col).alias("identity"),
                              summary(field(text_col)).alias("s"), F.spark_partition_id().alias("run")).select("*", "s.*").drop("s"))
    worded = rows.where("n > 0")
    sets = freeze(worded.groupBy("node").agg(F.min("id").alias("first_id"), F.min("identity").alias("identity"),
                                             F.first("signature").alias("signature")))
    groups = freeze(candidate_groups(sets, least_equal))
    chosen = sets.join(groups.select("node").distinct(), "node").select("identity", "node")
    texts = (docs.select(row_identity(id_col, text_col).alias("identity"), field(text_col).alias("text"))
             .join(chosen, "identity").dropDuplicates(["node"]))
    found = components(similar_links(groups, texts, shingle_words, percent)).withColumnRenamed("node", "member")
    named = found.join(sets, F.col("member") == F.col("node")).select("node", "root", "first_id")
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    facts = (sets.select("node", "first_id").join(named.join(names, "root").select("node", "component_id"), "node", "left")
             .select("node", F.coalesce("component_id", "first_id").alias("component_id")))
    return (attach_by_key(worded, facts, ["node"]).select("identity", "id", F.col("n").alias("n_shingles"), "component_id")
            .union(rows.where("n = 0").select("identity", "id", "n", "id")))


def similar_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles; the first document of each is kept."""
    found = find_similar(read_table(spark, tables_root, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
