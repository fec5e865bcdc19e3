"""Visits cut out of a log by the time between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def number_sessions(rows: DataFrame, key: str, second: str, most_idle: int, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Adds ``session``: a new one begins where a row comes more than ``most_idle`` seconds after the key's last row before it.

    ``second`` is a moment as a whole number of seconds; neither it nor the key may be null. Rows are put in order within slots
    of an hour, and what came before a slot is taken from one row per slot, so a key with a large part of the log is
    spread over as many tasks as it has busy hours.
    """
    slotted = rows.withColumn("_slot", F.floor(F.col(second) / slot_seconds))
    slots = slotted.groupBy(key, "_slot").agg(F.max(second).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slot")
    slots = slots.select(key, "_slot", F.lag("_last").over(earlier).alias("_before"))
    in_slot = Window.partitionBy(key, "_slot").orderBy(second)
    last = F.coalesce(F.lag(second).over(in_slot), F.col("_before"))
    begins = (last.isNull() | (F.col(second) - last > most_idle)).cast("int")
    marked = slotted.join(slots, [key, "_slot"]).withColumn("_begins", begins)
    # Rows of the same second belong together: the frame of a running sum over a range ends behind the last of them.
    counts = marked.groupBy(key, "_slot").agg(F.sum("_begins").alias("_n"))
    done = F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (marked.join(counts.select(key, "_slot", done.alias("_done")), [key, "_slot"])
            .withColumn("session", F.col("_done") + F.sum("_begins").over(in_slot))
            .drop("_slot", "_before", "_begins", "_done"))
