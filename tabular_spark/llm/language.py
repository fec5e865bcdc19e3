"""Language identification with rank-order profiles of character n-grams.

A language is known by its most frequent n-grams of one to three characters, in order. A text is compared by how far
its own most frequent n-grams are out of place in each language's order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_spark.llm.rows import field
from tabular_spark.sources.tables import read_table

UNKNOWN = "und"
PROFILE_GRAMS = 400
BLOCK_CHARS = 1 << 20
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point its lower case, or 0 if it isn't a letter. Built once in each process."""
    if not _LETTERS:
        every = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        every[0xD800:0xE000] = 0  # surrogates aren't characters
        characters = every.view("U1")
        _LETTERS.append(np.where(np.char.isalpha(characters), np.char.lower(characters).view(np.uint32), 0).astype(np.uint64))
    return _LETTERS[0]


def _merge(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal n-grams."""
    if len(grams) == 0:
        return grams, counts
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts], np.add.reduceat(counts, starts)


def gram_counts(text: str | None, block_chars: int = BLOCK_CHARS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters in a whole text, and their counts.

    An n-gram is a number with 21 bits for each character. What isn't a letter is a gap, several in a row are one, and
    n-grams may begin or end with a gap but not span one. A text without letters has none. Long texts are counted in
    blocks, so that memory depends on the number of distinct n-grams only.
    """
    text = text or ""
    found = np.empty(0, np.uint64), np.empty(0, np.int64)
    before = np.zeros(1, np.uint64)  # the last two characters that are done
    for start in range(0, len(text), block_chars):
        block = text[start:start + block_chars].encode("utf-32-le", "surrogatepass")
        end = [0] if start + block_chars >= len(text) else []
        codes = np.concatenate((before, _letters()[np.frombuffer(block, "<u4")], np.array(end, np.uint64)))
        codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
        done = len(before)
        one = codes[done:]
        two = (codes[:-1] << np.uint64(21)) | codes[1:]
        three = (two[:-1] << np.uint64(21)) | codes[2:]
        three = three[max(0, done - 2):][codes[1:-1][max(0, done - 2):] != 0]
        grams, counts = np.unique(np.concatenate((one[one != 0], two[done - 1:], three)), return_counts=True)
        found = _merge(np.concatenate((found[0], grams)), np.concatenate((found[1], counts))) if start else (grams, counts)
        before = codes[-2:]
    return found


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most frequent n-grams in order; of equally frequent ones the smaller number comes first."""
    return grams[np.lexsort((grams, -counts))[:n]]


@dataclass(frozen=True)
class RankProfiles:
    """Places of n-grams in the order of each language; ``size`` is the place of those a profile doesn't have."""

    languages: tuple[str, ...]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def compare(self, text: str | None) -> tuple[str, float]:
        """The language whose order fits a text best, and 1 less its share of the largest possible distance.

        ``und`` and 0 if the text is null or has no letter, or if no language was learned.
        """
        ranked = most_frequent(*gram_counts(text), self.size)
        if len(ranked) == 0 or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, ranked), len(self.grams) - 1)
        places = np.where((self.grams[at] == ranked)[:, None], self.places[at], self.size)
        off = np.abs(places - np.arange(len(ranked))[:, None])
        distances = np.where(places == self.size, self.size, off).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / (self.size * len(ranked)))


def _first_places(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent n-grams of each language, placed from 0. Tasks drop all others before the shuffle."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return (counts.withColumn("place", place).where(F.col("place") <= size)
            .select("lang", "gram", (F.col("place") - 1).alias("place")))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_GRAMS) -> RankProfiles:
    """Learn a profile for every non-null value of ``lang_col`` from all its texts.

    N-grams are summed per task before they are shuffled; ``size`` rows for each language reach the driver. A table
    without labelled texts gives profiles of no language, by which every text is ``und``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counted = [gram_counts(t) for t in texts]
                grams, counts = (np.concatenate(x) for x in zip(*counted))
                if len(grams):
                    grams, counts = _merge(grams, counts)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    labelled = docs.select(field(lang_col).alias("lang"), field(text_col).alias("text")).dropna()
    counts = (labelled.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = _first_places(counts, size).toPandas()
    languages = tuple(sorted(top["lang"].unique()))
    grams = np.unique(top["gram"].to_numpy(np.uint64))
    places = np.full((len(grams), len(languages)), size, np.int32)
    places[np.searchsorted(grams, top["gram"].to_numpy(np.uint64)),
           np.searchsorted(np.array(languages, dtype=object), top["lang"].to_numpy())] = top["place"]
    return RankProfiles(languages, grams, places, size)


def predict_language(text: Column, profiles: RankProfiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text; see ``RankProfiles.compare``."""
    @F.pandas_udf("lang string, score double")
    def compare(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.compare(t) for t in texts], columns=["lang", "score"])

    return compare(text)


def keep_known_languages(docs: DataFrame, profiles: RankProfiles, text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less the texts in which no language can be told: null, or without a letter."""
    return docs.where(predict_language(field(text_col), profiles)["lang"] != UNKNOWN)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that profiles aren't learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document, from profiles of three quarters of the labelled ones."""
    docs = read_table(spark, tables_root, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
