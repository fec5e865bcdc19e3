"""Benchmark decontamination: find test passages in training documents by their word windows.

Every window of ``window_words`` words of a benchmark item is a hash in a broadcast table. Documents are scanned window
by window; only windows whose hash is in the table leave the scan. These are then checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import broadcast_up_to, field, freeze, row_identity, whole_rows, without
from tabular_spark.sources.tables import read_table

BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{BETWEEN_WORDS}]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Up to so many windows are broadcast (16 bytes each and the hash table around them); with more, Spark joins by shuffle.
BROADCAST_WINDOWS = 4_000_000


def words_of(text: Column) -> Column:
    """Runs of digits, A-Z, a-z and non-ASCII characters, with A-Z in lower case and all else as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)  # then the faster ``lower`` changes nothing else
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(lowered, F.lit(f"{WORD}+"), F.lit(0))


def word_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for every window of ``n`` (one of ``lengths``) words: the columns of ``texts`` but ``words``, ``n``, ``at``, ``hash``.

    Each text also has one row in which ``n`` and ``hash`` are 0, so that one scan accounts for texts without windows.
    Hashes of windows of 2, 4, 8 ... words come from two of half the length, and those of ``n`` from such pieces, so a
    window costs a few hashes, not one for each of its words.
    """
    def paired(left: str, right: str, apart: int) -> Column:
        return F.zip_with(left, F.slice(right, apart + 1, F.size("words")), lambda a, b: F.xxhash64(a, b))

    hashed = texts.withColumn("of_1", F.transform("words", lambda w: F.xxhash64(w)))
    k = 1
    while 2 * k <= max(lengths, default=1):
        hashed = hashed.withColumn(f"of_{2 * k}", paired(f"of_{k}", f"of_{k}", k))
        k *= 2
    for n in lengths:
        pieces = [1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1]
        hashed, done = hashed.withColumn(f"windows_{n}", F.col(f"of_{pieces[0]}")), pieces[0]
        for piece in pieces[1:]:
            hashed, done = hashed.withColumn(f"windows_{n}", paired(f"windows_{n}", f"of_{piece}", done)), done + piece
    every = [F.struct(F.lit(n).alias("n"), F.slice(f"windows_{n}", 1, F.greatest(F.size("words") - (n - 1), F.lit(0)))
                      .alias("hashes")) for n in lengths]
    mark = F.struct(F.lit(0).alias("n"), F.array(F.lit(0).cast("long")).alias("hashes"))
    kept = [c for c in texts.columns if c != "words"]
    return (hashed.select(*kept, F.inline(F.array(mark, *every)))
            .select(*kept, "n", F.posexplode("hashes").alias("at", "hash")))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """Distinct windows of all items: ``n`` words, their ``hash`` and ``check`` (SHA-256), and the ``items`` they are in.

    An item with fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(field(item_col).alias("item"), words_of(field(text_col)).alias("words")).where("size(words) > 0")
    items = freeze(items.withColumn("length", F.least(F.size("words"), F.lit(window_words))))
    lengths = sorted(row.length for row in items.select("length").distinct().collect())  # window_words at most
    windows = word_windows(items.withColumn("all_words", F.col("words")), lengths).where("n = length")
    check = F.sha2(F.concat_ws(" ", F.slice("all_words", F.col("at") + 1, F.col("n"))), 256)
    return windows.groupBy("n", "hash", check.alias("check")).agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window_words: int = 13,
                       min_share: float = 0.05, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Find the benchmark items that occur in each document.

    Returns one row per distinct document (id and text): ``identity``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``spans`` (their places as [start, end), counted in words from 0), ``items`` and ``contaminated``
    (some words are hit, and their share is ``min_share`` or more). ``spans`` and ``items`` are null where nothing is
    hit. Null texts, and documents or benchmarks without words, hold nothing.
    """
    windows = freeze(benchmark_windows(benchmark, item_col, item_text_col, window_words))
    lengths = sorted(row.n for row in windows.select("n").distinct().collect())
    mark = docs.sparkSession.range(1).select(F.lit(0).alias("n"), F.lit(0).cast("long").alias("hash"))
    wanted = broadcast_up_to(windows.select("n", "hash").distinct().union(mark), broadcast_windows)
    texts = docs.select(row_identity(id_col, text_col).alias("identity"), field(text_col).alias("text"))
    split = texts.select("identity", words_of(F.col("text")).alias("words"))
    split = split.select("identity", "words", F.coalesce(F.array_size("words"), F.lit(0)).cast("long").alias("n_words"))
    place = F.when(F.col("n") > 0, F.struct("at", "n", "hash"))
    found = freeze(word_windows(split, lengths).join(wanted, ["n", "hash"])
                   .groupBy("identity", "n_words").agg(F.collect_set(place).alias("places")))
    hit_texts = (texts.join(found.where("size(places) > 0"), "identity").dropDuplicates(["identity"])
                 .select("identity", words_of(F.col("text")).alias("words"), "places"))
    checked = hit_texts.select("identity", F.inline(F.transform(
        "places", lambda p: F.struct(
            p["at"].alias("at"), p["n"].alias("n"), p["hash"].alias("hash"),
            F.sha2(F.concat_ws(" ", F.slice("words", p["at"] + 1, p["n"])), 256).alias("check")))))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end"))
    hits = (checked.join(windows, ["n", "hash", "check"]).groupBy("identity")
            .agg(F.array_sort(F.collect_set(span)).alias("places"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("identity", _merged(F.col("places")).alias("spans"), "items"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    share = F.lit(min_share).cast("decimal(10,9)") * F.col("n_words")
    return (found.drop("places").join(hits, "identity", "left")
            .withColumn("n_hit", F.coalesce(n_hit, F.lit(0)).cast("long"))
            .select("identity", "n_words", "n_hit", "spans", "items",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") >= share)).alias("contaminated")))


def _merged(places: Column) -> Column:
    """Sorted places with those that touch or overlap made one."""
    kind = "array<struct<start:int,end:int>>"

    def add(spans: Column, place: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], place["end"]).alias("end"))
        return (F.when(F.size(spans) == 0, F.array(place))
                .when(place["start"] <= last["end"], F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined)))
                .otherwise(F.concat(spans, F.array(place)))).cast(kind)

    return F.aggregate(places, F.array().cast(kind), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` with all its columns, less the contaminated documents; the others stay as they are."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options)
    return without(docs, found.where("contaminated"), id_col, text_col)


def cut_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              **options) -> DataFrame:
    """``docs`` with all its columns and rows, but without the words of benchmark passages and what stands before each."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options).select("identity", "spans")
    text = F.col("row").getField(text_col)
    pieces = F.regexp_extract_all(text, F.lit(rf"[{BETWEEN_WORDS}]*+(?:{WORD}++|\z)"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cut = F.when(F.col("spans").isNull(), text).otherwise(F.concat_ws("", kept))
    rows = whole_rows(docs, id_col, text_col).join(found, "identity", "left")
    return rows.select([cut.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, tables_root: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    docs = read_table(spark, tables_root, "documents")
    found = find_contamination(docs, read_table(spark, tables_root, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (docs.select("doc_id", row_identity("doc_id", "text").alias("identity")).join(found, "identity")
            .select("doc_id", "n_words", "n_hit", F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.concat_ws(",", ids), F.lit("")), 256).alias("items_sha256"), "contaminated"))
