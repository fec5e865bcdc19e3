"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits must agree in all but ``radius`` of a few bands of bits. Every choice of agreeing
bands is a shard key, so each pair of near fingerprints meets in at least one shard. A shard in which too many meet is
dealt out again by bands of its other bits, which bounds its size whatever the corpus holds. A shard holds its distinct fingerprints in a BK-tree, which is searched with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.graph import components
from tabular_spark.llm.rows import attach_by_key, field, freeze, row_identity, without
from tabular_spark.sources.tables import read_table

BITS = 64
BLOCK_BYTES = 1 << 22


def word_blocks(text: str, overlap: int, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` between ASCII white space, A-Z in lower case, in lists of bounded size.

    Each list repeats the last ``overlap`` words of the one before, so that no run of words is cut.
    """
    data = text.encode("utf-8", "surrogatepass")
    tail: list[bytes] = []
    start = 0
    while start < len(data):
        end = start + block_bytes
        while end < len(data) and data[end] not in b" \t\n\r\x0b\f":
            end += 1
        words = tail + data[start:end].lower().split()
        start = end
        yield words
        tail = words[-overlap:] if overlap else []


def fingerprint(text: str | None, shingle_words: int = 3, block_bytes: int = BLOCK_BYTES) -> int:
    """SimHash of the word shingles of a whole text, repeats counted, as an unsigned number of 64 bits.

    A bit is set if it is set in over half of the shingles' XXH64 values (seed 42). A text with fewer words than a
    shingle is one shingle; a text without words, and null, give 0.
    """
    ones, total, short = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks(text or "", shingle_words - 1, block_bytes):
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = np.array([digest(join(s), 42) for s in shingles], dtype="<u8")
        if len(hashes) == 0:
            short = words
            continue
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if total == 0:
        return xxhash.xxh64_intdigest(b" ".join(short), 42) if short else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


class BKTree:
    """Numbers in a tree whose edges carry the Hamming distance between parent and child."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored numbers at most ``radius`` bits away; only edges that can lead to one are followed."""
        stack = [self.root] if self.root else []
        while stack:
            stored, children = stack.pop()
            distance = (value ^ stored).bit_count()
            if distance <= radius:
                yield stored
            for step in range(distance - radius, distance + radius + 1):
                if step in children:
                    stack.append(children[step])


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly those ``values`` that chains of steps within ``radius`` connect."""
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    links = []
    for value in values:
        for near in tree.within(value, radius):
            a, b = top(value), top(near)
            if a != b:
                parent[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def shard_masks(radius: int, shared: int = 0) -> list[int]:
    """Masks of which two numbers within ``radius`` bits that agree on the bits of ``shared`` agree on at least one."""
    free = [bit for bit in range(BITS) if not shared >> bit & 1]
    bands = [sum(1 << int(bit) for bit in band) for band in np.array_split(free, radius + 3)]
    return [shared + sum(chosen) for chosen in combinations(bands, len(bands) - radius)]


def _signed(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks])


def _deal(prints: DataFrame, masks: Column) -> DataFrame:
    """A row for every fingerprint and shard that it belongs to."""
    return prints.select("print", F.explode(F.transform(masks, lambda m: F.struct(
        m.alias("mask"), F.col("print").bitwiseAND(m).alias("value")))).alias("shard"))


def near_links(prints: DataFrame, radius: int = 2, crowd: int = 2048) -> DataFrame:
    """Links (``a``, ``b``) between the distinct numbers in column ``print`` that connect all those within ``radius``.

    Shards of more than ``crowd`` numbers are split. For a radius of 2 the parts agree on all but 11 bits or fewer, so
    they hold 2048 numbers at most.
    """
    masks = shard_masks(radius)
    dealt = _deal(prints, _signed(masks))
    crowded = dealt.groupBy("shard").count().where(F.col("count") > crowd).select("shard")
    finer = F.array(*[F.struct(_signed([m])[0].alias("mask"), _signed(shard_masks(radius, m)).alias("parts")) for m in masks])
    parts = F.filter(finer, lambda f: f["mask"] == F.col("shard.mask"))[0]["parts"]
    members = (dealt.join(crowded, "shard", "left_anti").select("print", "shard")
               .union(_deal(dealt.join(crowded, "shard", "left_semi"), parts).distinct()))
    shards = members.groupBy("shard").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for prints in batch["prints"]
                     for link in spanning_links([int(p) & 0xFFFFFFFFFFFFFFFF for p in prints], radius)]
            yield pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return shards.select("prints").mapInPandas(search, "a long, b long").distinct()


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints a chain of steps of at most ``radius`` bits connects.

    Returns one row per input row: ``identity``, ``id``, ``print`` (signed), ``component_id`` (the smallest id of the
    group). Null and empty texts have fingerprint 0 and group like any other. Null ids never name a group unless it
    has no other. An empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def signed_print(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = freeze(docs.select(field(id_col).alias("id"), row_identity(id_col, text_col).alias("identity"),
                              signed_print(field(text_col)).alias("print"), F.spark_partition_id().alias("run")))
    prints = freeze(rows.groupBy("print").agg(F.min("id").alias("first_id")))
    groups = components(near_links(prints, radius)).withColumnRenamed("node", "print")
    names = groups.join(prints, "print").groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("print", "component_id")
    facts = (prints.join(named, "print", "left")
             .select("print", F.coalesce("component_id", "first_id").alias("component_id")))
    return attach_by_key(rows, facts, ["print"]).select("identity", "id", "print", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     radius: int = 2) -> DataFrame:
    """``docs`` with all its columns and one document of each group of near copies: that with the smallest id.

    Of several rows with that id, the one whose text has the smallest hash stays.
    """
    found = find_near_copies(docs, id_col, text_col, shingle_words, radius)
    first = (found.where(F.col("id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id").agg(F.min("identity").alias("identity")))
    others = found.join(first.select("identity"), "identity", "left_anti")
    return without(docs, others, id_col, text_col, repeats=False)


def near_copies(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of near-identical documents, for three-word shingles and fingerprints within two bits."""
    found = find_near_copies(read_table(spark, tables_root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")
