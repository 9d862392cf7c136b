"""Repairs against all possible edits, and against a search that keeps whole edit texts."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm.turn_repair import Costs, Repair, repair_conversations, summarise_repairs

PATTERN = re.compile("(s?(ua)+)?")
ROLES = ["system", "user", "assistant", "tool", ""]
COSTS = [Costs(), Costs(3, 2, 1, 4), Costs(1, 6, 2, 1), Costs(1, 1, 1, 0)]


def made_up_rows(rng, n):
    """Turns made up for the test, with any role and fault."""
    return [{"role": rng.choice(ROLES[:3] * 3 + ROLES), "fault": rng.choice([None] * 4 + ["blank", "duplicate", "truncated"])}
            for _ in range(n)]


def options(row, costs):
    yield "D", "", costs.delete
    if row["fault"] not in ("blank", "duplicate"):
        extra = costs.truncated if row["fault"] == "truncated" else 0
        yield "K", row["role"][:1] or "-", extra
        yield "R", "u", extra + costs.rerole
        yield "R", "a", extra + costs.rerole


def all_edits(rows, costs):
    gaps = [[(("I" * len(g)), g, costs.insert * len(g)) for g in ("", "u", "a", "ua", "au")]] * (len(rows) + 1)
    choices = [gaps[0]] + [c for row in rows for c in (list(options(row, costs)), gaps[0])]
    return min((sum(x[2] for x in way), "".join(x[0] for x in way)) for way in itertools.product(*choices)
               if PATTERN.fullmatch("".join(x[1] for x in way)))


def whole_texts(rows, costs):
    """The best cost and edits for each possible end of the roles so far."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def insert():
        for _ in range(3):
            for last, (cost, edits) in list(best.items()):
                for new in set(after[last]) - {"s"}:
                    best[new] = min(best.get(new, (10**9, "")), (cost + costs.insert, edits + "I"))

    for row in rows:
        insert()
        new_best = {}
        for last, (cost, edits) in best.items():
            for edit, role, price in options(row, costs):
                if not role or role in after[last]:
                    key = role or last
                    new_best[key] = min(new_best.get(key, (10**9, "")), (cost + price, edits + edit))
        best = new_best
    insert()
    return min(best[last] for last in ("", "a") if last in best)


def repair(rows, costs):
    found = Repair(costs)
    edits = [e for row in rows for e in found.add(row)] + found.finish()
    assert PATTERN.fullmatch("".join(e.role[:1] for e in edits if e.role))
    assert [e.row for e in edits if e.row] == rows
    cost = sum({"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}[e.initial]
               + (costs.truncated if e.initial in "KR" and e.row["fault"] == "truncated" else 0) for e in edits)
    return cost, "".join(e.initial for e in edits)


@pytest.mark.parametrize("costs", COSTS)
def test_cheapest_edits(costs):
    rng = random.Random(2)
    for _ in range(40):
        rows = made_up_rows(rng, rng.randint(0, 3))
        assert repair(rows, costs) == all_edits(rows, costs) == whole_texts(rows, costs), rows
    for _ in range(1500):
        rows = made_up_rows(rng, rng.randint(4, 25))
        assert repair(rows, costs) == whole_texts(rows, costs), rows


def test_edits_come_early():
    found = Repair(Costs())
    waiting = 0
    for i in range(1000):
        waiting += 1 - len(found.add({"role": ("user", "assistant")[i % 2 if i % 50 else 0], "fault": None}))
        assert waiting < 110


def test_summaries(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Yes. \n"),
             (2, None, "user", "What?"), (2, 7, "user", "Go on."), (2, 8, "assistant", "cut off"), (3, 5, None, None),
             (None, 0, "assistant", "Alone.")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id int, turn int, role string, text string, cost int").repartition(4)
    got = {r["conv_id"]: tuple(r)[1:] for r in summarise_repairs(repair_conversations(table)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (2, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.\nuser:Hi!\nassistant:Yes. \n")),
                   2: (0, 0, 0, 1, 1, 3, "KRD", digest("user:What?\nassistant:Go on.")),
                   3: (0, 1, 0, 0, 0, 2, "D", digest("")), None: (0, 0, 0, 0, 0, 2, "D", digest(""))}
    edits = repair_conversations(table).where("conv_id = 2").collect()
    assert [(e["edit"], e["role"], e["text"], e["old_role"], e["fault"]) for e in edits] == [
        ("K", "user", "What?", "user", None), ("R", "assistant", "Go on.", "user", None), ("D", None, None, "assistant", "truncated")]
    assert summarise_repairs(repair_conversations(table.where("false"))).collect() == []
