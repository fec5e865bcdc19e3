"""Fill-in-the-middle examples: the middle of a text is moved behind its beginning and its end.

Texts are cut between units: runs of ASCII letters, and single other characters. Where the k-th boundary lies is looked up
in a learned index: straight lines predict the offsets of all boundaries to within 127 characters, and a byte for each
holds what its line misses it by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import field
from tabular_spark.sources.tables import read_table


def unit_boundaries(text: str) -> np.ndarray:
    """Offsets in code points at which the units of ``text`` begin, and its length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (codes | 32) - np.uint32(97) < 26
    return np.concatenate([[0], np.flatnonzero(~(letter[:-1] & letter[1:])) + 1, [len(codes)]]) if text else np.zeros(1, int)


@dataclass
class RankIndex:
    """Rising offsets by rank, as knots of straight lines and a residual of one byte for each offset."""

    ranks: np.ndarray
    knots: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, most: int = 127) -> RankIndex:
        """Halve a stretch of ranks until its line misses no offset by more than ``most`` (127 or less)."""
        residuals = np.zeros(len(offsets), np.int8)
        ends, open_stretches = [0], [(0, len(offsets) - 1)]
        while open_stretches:
            low, high = open_stretches.pop()
            if high > low:
                line = _on_line(np.arange(high - low + 1), high - low, offsets[low], offsets[high])
                missed = offsets[low:high + 1] - line
                if np.abs(missed).max() > most:
                    middle = (low + high) // 2
                    open_stretches += [(middle, high), (low, middle)]
                    continue
                residuals[low:high + 1] = missed
                ends.append(high)
        return cls(np.array(ends), offsets[ends], residuals)

    def offset(self, rank: int) -> int:
        """The offset of ``rank``, exactly."""
        at = max(int(np.searchsorted(self.ranks, rank)), 1)
        if len(self.ranks) == 1:
            return int(self.knots[0])
        low, high = self.ranks[at - 1], self.ranks[at]
        return int(_on_line(rank - low, high - low, self.knots[at - 1], self.knots[at]) + self.residuals[rank])


def _on_line(step: np.ndarray | int, steps: int, low: int, high: int) -> np.ndarray | int:
    return low + step * (high - low) // steps


def cut_places(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Units of each text, and the offsets of the two boundaries that the numbers ``one`` and ``other`` choose."""
    cuts = []
    for text, a, b in zip(texts, one, other):
        offsets = unit_boundaries(text)
        index = RankIndex.fit(offsets)
        low, high = sorted((a % len(offsets), b % len(offsets)))
        cuts.append((len(offsets) - 1, index.offset(low), index.offset(high)))
    return pd.DataFrame(cuts, columns=["n", "first", "second"])


def _draw(seed: int, id_col: str, place: int) -> Column:
    """The ``place``-th number of 32 bits drawn for a row by its id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(field(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """Turn every text into a training example with its middle at the end.

    Returns one row per input row: ``id``, ``text`` (null counts as empty), ``n`` units, ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and the ``example``. Form ``psm`` gives prefix, suffix, middle, each behind its mark
    of ``marks``; ``spm`` gives the suffix first; ``plain`` leaves the text as it is. Plain are ``plain_percent`` of the
    rows, all empty texts and all that contain a mark. Cuts and forms follow from ``seed`` and the id alone, so repeated
    rows get equal examples; a null id counts as an empty one. Other columns are left out. An empty table gives an
    empty result.
    """
    text = F.coalesce(field(text_col), F.lit(""))
    rows = docs.select(field(id_col).alias("id"), text.alias("text"), *[_draw(seed, id_col, i).alias(f"draw_{i}") for i in range(4)])
    places = F.pandas_udf(cut_places, "n long, first long, second long")
    rows = rows.withColumn("cut", places("text", "draw_0", "draw_1"))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("draw_2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    rows = rows.select("id", "text", F.col("cut.n").alias("n"), form.alias("form"), first.alias("first"), (second - first).alias("middle"))
    prefix = F.concat(F.lit(marks[0]), F.substr("text", F.lit(1), F.col("first")))
    suffix = F.concat(F.lit(marks[1]), F.substr("text", F.col("first") + F.col("middle") + 1))
    middle = F.concat(F.lit(marks[2]), F.substr("text", F.col("first") + 1, F.col("middle")))
    cut = F.col("form") != "plain"
    return rows.select(
        "id", "text", "n", "form", F.when(cut, F.col("first").cast("long")).alias("prefix_chars"),
        F.when(cut, F.col("middle").cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text")).alias("example"))


def restore_text(example: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``example`` was made of."""
    part = F.split(example, "|".join(f"\\Q{mark}\\E" for mark in marks))
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))).otherwise(example))


def middle_examples(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, by digest, beside that of the text rebuilt from each."""
    examples = fill_in_middle(read_table(spark, tables_root, "documents"))
    return examples.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("example", 256).alias("output_sha256"),
                           F.sha2(restore_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
