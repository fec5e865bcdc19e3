"""Small made-up documents and plain Python versions of what the corpus operators compute."""

import itertools
import re

ODD_DOCS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away", "en", "a", 57),
    (2, "The quick brown fox jumps over the lazy dog and runs away", "en", "a", 57),
    (3, None, None, None, None),
    (4, "", "en", "a", 0),
    (5, " \t\n ", None, "b", 4),
    (6, "ÉCOLE déjà vu, naïve façade — œuvre à l'été", "fr", None, 44),
    (6, "ÉCOLE déjà vu, naïve façade — œuvre à l'été", "fr", None, 44),
    (7, "12345 67890 !!! ???", "en", "b", 19),
    (None, "A row without an id", "en", "b", 19),
    (8, "long " * 60_000, "en", "a", 300_000),
    (9, "日本語の文章です 🙂 emoji", "ja", "c", 18),
    (10, "One.", "en", "c", 4),
]
# Names that clash with those the operators use themselves.
CLASHING = ["identity", "row", "run", "print", "words", "digest", "n", "at", "source_2", "copy", "id"]
DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, and columns with clashing names."""
    docs = spark.createDataFrame(ODD_DOCS, DOCS_SCHEMA)
    for name in CLASHING:
        docs = docs.withColumn(name, docs.text.substr(1, 2))
    return docs


def empty_documents(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


def components_of(pairs, nodes):
    """Smallest node reachable from each node."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def near_pairs(prints, radius):
    return [(a, b) for (a, x), (b, y) in itertools.combinations(prints.items(), 2) if (x ^ y).bit_count() <= radius]


def plain_words(text):
    """Words as the decontamination counts them."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, window=13):
    """Number of words, of hit words, and the items with an occurring window, by trying all places."""
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        item_words = plain_words(item_text)
        n = min(len(item_words), window)
        windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else []:
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), found
