import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

from tabular_spark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_repair(turns):
    """Cost, edits and repaired lines of a list of (role, text), by trying all edits in order of cost and name."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\r\x0b\f")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, roles, lines = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, lines, faults
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for name in ("user", "assistant"):
            heappush(queue, (cost + 3, edits + "I", at, roles + name[0], lines + (f"{name}:",)))
        if at == len(turns):
            continue
        role, text = turns[at]
        heappush(queue, (cost + 4, edits + "D", at + 1, roles, lines))
        if faults[at] not in ("blank", "duplicate"):
            more = 3 * (faults[at] == "truncated")
            heappush(queue, (cost + more, edits + "K", at + 1, roles + (role[:1] or "-"), lines + (f"{role}:{text}",)))
            for name in ("user", "assistant"):
                heappush(queue, (cost + more + 3, edits + "R", at + 1, roles + name[0], lines + (f"{name}:{text}",)))
    raise AssertionError("every conversation can be repaired")


def expected_report(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows))
    cost, edits, lines, faults = cheapest_repair([(r, x) for _, _, r, x in rows])
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(seed, conversations_, most):
    """Turns invented for the tests: short texts, many faults, odd roles, repeated and missing numbers."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and so", "Well. \n", "", " ", None, "é", "One more thing."]
    return [(None if c == 0 else c, rng.choice([None, *range(12)]) if rng.random() < 0.3 else t, rng.choice(roles), rng.choice(texts))
            for c in range(conversations_) for t in range(rng.randrange(1, most))]


def test_report_matches_a_search_of_all_edits(spark):
    rows = made_up_turns(5, 400, 9)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = defaultdict(list)
    for c, *rest in rows:
        groups[c].append(rest)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # conversations run over several batches
    try:
        found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {c: expected_report(group) for c, group in groups.items()}


def test_repaired_turns_follow_the_roles(spark):
    turns = spark.createDataFrame(made_up_turns(6, 50, 30), SCHEMA).withColumn("marks", conversations.F.lit(1))
    roles = defaultdict(str)
    for r in sorted(conversations.repair_turns(turns).where("edit <> 'D'").collect(), key=lambda r: r.place):
        roles[r.conv_id] += r.role[0]
    assert all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_a_long_conversation_and_none(spark):
    turns = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('Turn ', id, '.') AS text")
    report = conversations.repair_report(turns.where("turn <> 20000")).first()
    assert (report.gaps, report.illegal, report.cost, len(report.audit)) == (1, 1, 3, 30_000)
    assert report.audit.replace("K", "") == "I"
    assert conversations.repair_report(turns.limit(0)).count() == 0
    assert conversations.repair_turns(turns.limit(0)).count() == 0
