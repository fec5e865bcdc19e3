"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every pair of features has a weight, the inner product of two short vectors. The sum over all pairs follows from the
square of a sum less a sum of squares, so a text is scored in time linear in its distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_spark.llm.rows import broadcast_up_to, field, freeze
from tabular_spark.sources.tables import read_table

HASHED_WORDS = 1 << 12
MOST_LABELS = 20_000
MOST_BROADCAST = 100_000
FIT_TASKS = 6


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text's form, each between 0 and about 1. Roots keep small shares apart."""
    length = F.greatest(F.char_length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    run_on = F.zip_with(words, F.slice(words, 2, n_words), lambda a, b: F.when(a == b, 1).otherwise(0))
    shares = {
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / length,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "digits": F.regexp_count(text, F.lit(r"\p{N}")) / length,
        "lines": F.regexp_count(text, F.lit("\n")) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "repeated_words": F.aggregate(run_on, F.lit(0), lambda total, same: total + same) / n_words,
        "word_length": F.least(length / n_words / 20, F.lit(1.0)),
    }
    return {name: F.sqrt(share) for name, share in shares.items()}


def text_features(docs: DataFrame, text_col: str = "text", metadata: tuple[str, ...] = (), keep: tuple[Column, ...] = ()) -> DataFrame:
    """Columns ``keep`` and the vector ``features`` of each text. Null texts count as empty.

    ``metadata`` names numeric columns to add; their logarithm is used, and null counts as 0.
    """
    text = F.coalesce(field(text_col), F.lit(""))
    numbers = [F.coalesce(F.signum(field(c)) * F.log1p(F.abs(field(c))) / 20, F.lit(0.0)).cast("double").alias(f"m{i}")
               for i, c in enumerate(metadata)]
    texts = docs.select(*keep, text.alias("text"), F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "").alias("words"), *numbers)
    stats = structure(F.col("text"), F.col("words"))
    ready = texts.select("*", *[s.cast("double").alias(n) for n, s in stats.items()]).drop("text")
    stages = [HashingTF(numFeatures=HASHED_WORDS, inputCol="words", outputCol="counts"),
              Normalizer(inputCol="counts", outputCol="hashed"),
              VectorAssembler(inputCols=["hashed", *stats, *[f"m{i}" for i in range(len(metadata))]], outputCol="features")]
    return PipelineModel(stages).transform(ready).select(*ready.columns[:len(keep)], "features")


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine, or ``share`` of good labels as a constant score where there was nothing to tell apart."""

    machine: FMClassificationModel | None
    share: float
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame, text_col: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
        """Columns ``keep`` and ``score``, the probability of label 1, for every whole text."""
        if self.machine is None:
            return docs.select(*keep, F.lit(self.share).alias("score"))
        features = text_features(docs, text_col, self.metadata, keep)
        scored = self.machine.transform(features)
        return scored.select(*features.columns[:-1], vector_to_array("probability")[1].alias("score"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", metadata: tuple[str, ...] = (), most_labels: int = MOST_LABELS) -> QualityModel:
    """Fit on documents with a label of 0 or 1; others are ignored.

    At most ``most_labels`` labels are used, those whose id has the smallest hash, so a larger table makes no longer
    fit. With labels of one kind only, or none, the score is constant: their mean, or 0.5. Other columns of ``docs`` are
    left out, whatever their names.
    """
    known = (labels.select(field(id_col).alias("id"), field(label_col).cast("double").alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id").limit(most_labels))
    numbers = tuple(f"number_{i}" for i in range(len(metadata)))
    texts = docs.select(field(id_col).alias("id"), field(text_col).alias("text"),
                        *[field(c).alias(n) for c, n in zip(metadata, numbers)])
    labelled = texts.join(broadcast_up_to(known, MOST_BROADCAST), "id")
    examples = freeze(text_features(labelled, "text", numbers, (F.col("label"),)).repartition(FIT_TASKS))
    counts = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return QualityModel(None, counts.get(1.0, 0) / total if total else 0.5, metadata)
    machine = FMClassifier(factorSize=8, maxIter=60, stepSize=0.1, regParam=1e-5, seed=1).fit(examples)
    return QualityModel(machine, counts[1.0] / total, metadata)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels aren't learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """The probability that a reader would call a document good, from labels of two thirds of the documents."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_root, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))), metadata=("n_chars",))
    doc_id = F.col("doc_id")
    scored = model.score(docs, keep=(doc_id, held_out(doc_id).alias("held_out")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
