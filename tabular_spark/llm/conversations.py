"""Repair of conversations whose turns are missing, repeated, cut short or out of role.

Each conversation is given the cheapest edits after which its roles read: system or not, then user and assistant in turn.
Its turns are streamed twice through one task in sorted order. On the way from the last turn to the first, the least cost of
the rest is carried along, and each turn is marked with the edit to make there after each possible role. On the way
back the marks are followed. Only a few numbers are held in memory, and Spark's sorts hold the marks, so a
conversation can have any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_spark.llm.rows import field

# The initial of the last role so far ("" at the start), and that of the role that may be made up to follow it.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
COST = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
AT_THE_END = (0, 6, 3, 0)  # a user and an assistant turn are still to be inserted, or an assistant turn
BLANKS = r"\x20\x09-\x0D"
EDITED = "conv string, place long, edit string, role string, text string, fault string, missing long, illegal boolean"


@lru_cache(maxsize=1 << 16)
def mark_turn(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """Least costs from this turn on, and the first edit of the cheapest, for each role before it in ``FOLLOWING``.

    ``after`` has the costs from the next turn on. Of equally cheap edits the first in the alphabet is taken. Costs are
    given less the smallest, so that few different ones occur.
    """
    rest, best = dict(zip(FOLLOWING, after)), {}
    for last, following in FOLLOWING.items():
        edits = [(COST["D"] + rest[last], "D")]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            edits.append((COST["R"] + extra + rest[following], "R"))
            if initial == following or (last, initial) == ("", "s"):
                edits.append((extra + rest[initial], "K"))
        best[last] = min(edits)
    marks = []
    for last, following in FOLLOWING.items():
        one, two = best[following][0] + COST["I"], best[FOLLOWING[following]][0] + 2 * COST["I"]
        marks.append(min(best[last], (min(one, two), "I")))
    least = min(cost for cost, _ in marks)
    return tuple(cost - least for cost, _ in marks), "".join(edit for _, edit in marks)


def _mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark turns that come in order of conversation, from the last to the first."""
    current, after = object(), AT_THE_END
    for batch in batches:
        marks = []
        for conv, role, fault in zip(batch["conv"], batch["role"], batch["fault"]):
            if conv != current:
                current, after = conv, AT_THE_END
            after, mark = mark_turn(after, role[:1], fault)
            marks.append(mark)
        yield batch.assign(marks=marks)


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the marks of turns that come in order, and give the turns with their edits and the inserted ones."""
    current, last, place, states = None, "", 0, list(FOLLOWING)
    columns = [c.split()[0] for c in EDITED.split(", ")]

    def insert() -> tuple:
        nonlocal last, place
        last, place = FOLLOWING[last], place + 1
        return current, place, "I", NAMES[last], "", None, 0, False

    for batch in batches:
        rows = []
        for conv, first, role, text, fault, missing, illegal, marks in zip(*[batch[c] for c in (
                "conv", "first", "role", "text", "fault", "missing", "illegal", "marks")]):
            if first:
                while last in ("s", "u"):
                    rows.append(insert())
                current, last, place = conv, "", 0
            while (edit := marks[states.index(last)]) == "I":
                rows.append(insert())
            if edit == "K":
                last = role[:1]
            elif edit == "R":
                last = FOLLOWING[last]
                role = NAMES[last]
            place += 1
            rows.append((conv, place, edit, role, text, fault, missing, illegal))
        yield pd.DataFrame(rows, columns=columns)
    yield pd.DataFrame([insert() for _ in range({"s": 2, "u": 1}.get(last, 0))], columns=columns)


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation whose edited turns come in order."""
    columns = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    total = None

    def finished() -> tuple:
        return (total["conv"], *[total[c] for c in columns[1:7]], "".join(total["edits"]), total["digest"].hexdigest())

    for batch in batches:
        done = []
        for conv, place, edit, role, text, fault, missing, illegal in batch.itertuples(index=False):
            if place == 1:
                if total:
                    done.append(finished())
                total = dict.fromkeys(columns[1:7], 0) | {"conv": conv, "edits": [], "digest": sha256(), "separator": b""}
            total["edits"].append(edit)
            total["gaps"] += missing
            total["illegal"] += illegal
            total["cost"] += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
            if fault:
                total[fault] += 1
            if edit != "D":
                total["digest"].update(total["separator"] + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                total["separator"] = b"\n"
        yield pd.DataFrame(done, columns=columns)
    yield pd.DataFrame([finished()] if total else [], columns=columns)


def _marked_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their faults and marks, in order within partitions that hold whole conversations.

    The turns are shuffled once; all windows and sorts work within the partitions this makes.
    """
    space = F.lit(" ")
    rows = turns.select(field(conv_col).cast("string").alias("conv"), field(turn_col).alias("turn"),
                        F.coalesce(field(role_col), space).alias("role"), F.coalesce(field(text_col), space).alias("text"))
    rows = rows.repartition("conv").withColumn("copy", F.row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("turn")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text", "copy")
    fault = (F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))
    steps = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    skipped = F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0))
    rows = rows.select("conv", F.row_number().over(order).alias("at"), "role", "text", fault.alias("fault"),
                       F.coalesce(skipped, F.lit(0)).cast("long").alias("missing"),
                       F.coalesce(~steps.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    marked = rows.sortWithinPartitions("conv", F.desc("at")).mapInPandas(
        _mark, "conv string, at int, role string, text string, fault string, missing long, illegal boolean, marks string")
    return marked.withColumn("first", F.col("at") == 1).sortWithinPartitions("conv", "at")


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Make the cheapest edits that let every conversation read (system) user assistant user assistant ...

    Returns a row per edit: ``conv_id``, ``place``, ``edit`` (D deletes, I inserts an empty turn, K keeps, R gives the
    other role), ``role`` and ``text`` after it, ``fault`` of the given turn (blank, duplicate, truncated or null),
    ``missing`` turn numbers before it and whether its role was ``illegal`` after the one before. Leave out rows with edit D
    to have the repaired conversations.

    Turns are ordered by number, nulls first, then by role and text. Null roles and texts count as one space. Null
    conversation ids make one conversation. Other columns are left out. An empty table gives an empty result.
    """
    edited = _marked_turns(turns, conv_col, turn_col, role_col, text_col).mapInPandas(_edit, EDITED)
    return edited.select(F.col("conv").cast(turns.schema[conv_col].dataType).alias("conv_id"), *edited.columns[1:])


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """A row per conversation about what ``repair_turns`` finds and does.

    Returns ``conv_id``, the number of ``gaps`` in its turn numbers, of ``blank``, ``duplicate`` and ``truncated`` turns and
    of ``illegal`` changes of role, the ``cost`` and letters (``audit``) of its edits, and the digest of the repaired
    ``role:text`` lines. Odd rows are treated as there.
    """
    report = _marked_turns(turns, conv_col, turn_col, role_col, text_col).mapInPandas(
        lambda batches: _report(_edit(batches)),
        "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")
    return report.select(F.col("conv").cast(turns.schema[conv_col].dataType).alias("conv_id"), *report.columns[1:])
