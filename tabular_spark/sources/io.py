"""CSV files with a header, checked record by record, and prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of CSV files as the columns of ``schema``, found by their names in the header, with a ``reason`` or null.

    ``reason`` tells why a record is bad: ``wrong_field_count``, or ``bad_`` and the name of a column whose number can't be
    read. ``record`` is a bad record's text. Quotes inside quoted fields are doubled, backslashes are ordinary, and fields
    keep their blanks and line breaks; an empty field is null. A record may span lines, so a file is read by one task:
    deliver a large table as many files.
    """
    reader = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
              .option("columnPruning", "false"))
    names = reader.csv(path).columns
    if missing := set(schema.names) - set(names):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    texts = StructType()
    for name in [*names, "_record"]:
        texts = texts.add(name, "string")
    records = reader.schema(texts).option("columnNameOfCorruptRecord", "_record").csv(path)
    reason = F.when(F.col("_record").isNotNull(), "wrong_field_count")
    typed = []
    for name, kind in zip(schema.names, (f.dataType for f in schema)):
        value = F.col(name).try_cast(kind)
        reason = reason.when(F.col(name).isNotNull() & value.isNull(), f"bad_{name}")
        typed.append(value.alias(name))
    return records.select(*typed, reason.alias("reason"), F.when(reason.isNotNull(), F.coalesce(
        "_record", F.to_csv(F.struct(*names), {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                                              "ignoreTrailingWhiteSpace": "false"}))).alias("record"))


def write_predictions(df: DataFrame, id_col: str, prediction: str, path: str, mode: str = "overwrite") -> None:
    """Two-column CSV with a header and an integer prediction."""
    (df.select(id_col, F.col(prediction).cast("int").alias(prediction))
     .write.mode(mode).option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
