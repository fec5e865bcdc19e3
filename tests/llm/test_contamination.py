import hashlib

from llm.corpus_helpers import empty_documents, odd_documents, plain_overlap

from tabular_spark.llm import decontaminate

ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"),
    (2, "short ÉCOLE item"),
    (3, None),
    (4, "..."),
    (5, "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"),
]
PASSAGE = "one, TWO three four five six seven eight nine ten eleven twelve thirteen fourteen"
TEXTS = [
    (1, f"before {PASSAGE} after"),
    (2, f"{PASSAGE}. {PASSAGE}! fifteen"),
    (3, "short éCOLE item"),  # only A-Z lose their case
    (4, "a short ÉCOLE; item and " + "more " * 100),
    (5, "one two three four five six seven eight nine ten eleven twelve"),
    (6, None), (7, ""), (None, PASSAGE),
    (8, PASSAGE.replace(" ", "  \n")), (8, PASSAGE.replace(" ", "  \n")),
]


def _tables(spark):
    return (spark.createDataFrame(TEXTS, "doc_id long, text string"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_windows_are_found_as_by_trying_all_places(spark):
    docs, benchmark = _tables(spark)
    found = {r.identity.id: r for r in decontaminate.find_contamination(docs, benchmark).collect()}
    for doc_id, text in TEXTS:
        n_words, n_hit, items = plain_overlap(text, ITEMS)
        r = found[doc_id]
        assert (r.n_words, r.n_hit, set(r["items"] or [])) == (n_words, n_hit, items)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        assert sum(s.end - s.start for s in r.spans or []) == n_hit


def test_shuffled_windows_give_the_same(spark):
    docs, benchmark = _tables(spark)
    broadcast = decontaminate.find_contamination(docs, benchmark).select("identity", "n_hit")
    shuffled = decontaminate.find_contamination(docs, benchmark, broadcast_windows=0).select("identity", "n_hit")
    assert sorted(map(str, broadcast.collect())) == sorted(map(str, shuffled.collect()))


def test_documents_or_spans_are_removed(spark):
    docs, benchmark = _tables(spark)
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [3, 4, 5, 6, 7]
    cut = {r.doc_id: r.text for r in decontaminate.cut_spans(docs, benchmark).collect()}
    assert cut[1] == "before after"
    assert cut[4] == "a and " + "more " * 100
    assert (cut[3], cut[6], cut[7]) == ("short éCOLE item", None, "")


def test_overlap_of_all_documents(spark, sf001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = decontaminate.benchmark_overlap(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, found = plain_overlap(texts[r.doc_id], items)
        listed = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n_words, n_hit, len(found), listed)
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    _, benchmark = _tables(spark)
    assert decontaminate.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()
    assert decontaminate.cut_spans(docs, benchmark).count() == docs.count()
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.drop_contaminated(empty_documents(spark), benchmark).count() == 0
