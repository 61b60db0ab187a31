"""Rings, related users and usual amounts against plain versions, with a party that holds a third of the rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from ledgerflow.operators.activity import user_totals
from ledgerflow.operators.payments import transfer_rings
from ledgerflow.operators.unusual import unusual_transfers
from ledgerflow.schemas import SILVER


def _silver(spark, rows):
    return spark.createDataFrame([(u, "acc", c, t, dt.date(2022, 1, 1), a) for u, c, t, a in rows], SILVER).repartition(5)


def test_rings_with_a_hub(spark):
    draw = random.Random(1)
    people = [f"p{i}" for i in range(40)]
    rows = [(*draw.sample(people, 2), draw.choice(["outgoing", "incoming", "refund"]), Decimal(draw.randint(1, 9))) for _ in range(400)]
    rows += [("hub", draw.choice(people), draw.choice(["outgoing", "incoming"]), Decimal(1)) for _ in range(200)]
    rows += [("p1", "p1", "outgoing", Decimal(5)), (None, "p2", "outgoing", None), ("p2", None, "incoming", None), ("p3", "p4", "outgoing", None)]
    paid = collections.defaultdict(list)
    for user, other, kind, amount in rows:
        if kind != "refund" and user and other:
            paid[(user, other) if kind == "outgoing" else (other, user)].append(amount)
    total = {pair: sum(a for a in found if a is not None) if any(a is not None for a in found) else None for pair, found in paid.items()}
    expected = {
        (a, b, c, total[a, b], total[b, c], total[c, a])
        for a, b, c in itertools.permutations([*people, "hub"], 3)
        if a < b and a < c and (a, b) in total and (b, c) in total and (c, a) in total
    }
    found = [tuple(r) for r in transfer_rings(_silver(spark, rows)).collect()]
    assert len(found) == len(expected) > 50 and set(found) == expected


def test_rings_with_an_empty_id_repeated_payments_and_parties_that_only_pay_or_receive(spark):
    rows = [("", "b", "outgoing", Decimal(1)), ("b", "c", "outgoing", None), ("", "c", "incoming", Decimal(-2))] * 2
    rows += [("pays", c, "outgoing", Decimal(1)) for c in ("", "b", "c")] + [(u, "receives", "outgoing", Decimal(1)) for u in ("", "b", "c")]
    assert [tuple(r) for r in transfer_rings(_silver(spark, rows)).collect()] == [("", "b", "c", Decimal(2), None, Decimal(-4))]
    assert transfer_rings(_silver(spark, rows[:2])).count() == 0


def test_usual_amounts_of_a_busy_user(spark):
    draw = random.Random(5)
    amounts = [("busy", Decimal(draw.choice([1, 10, 10**6, 10**13])) * draw.randint(1, 999) / 100) for _ in range(700)]
    amounts += [(f"u{draw.randint(0, 90)}", Decimal(draw.randint(-5000, 5000)) / 100) for _ in range(1400)]
    amounts += [(None, Decimal(3)), (None, Decimal(700)), ("empty", None), ("zero", Decimal(0)), ("zero", Decimal(0)), ("zero", Decimal(1))]
    sizes = collections.defaultdict(list)
    for user, amount in amounts:
        if amount is not None:
            sizes[user].append(abs(amount))
    usual = {user: sorted(found)[(len(found) + 1) // 2 - 1] for user, found in sizes.items()}
    expected = [(u, a, usual[u]) for u, a in amounts if a is not None and abs(a) > 20 * usual[u]]
    found = unusual_transfers(_silver(spark, [(u, "c", "incoming", a) for u, a in amounts]), factor=20).collect()
    assert sorted(((r.user_id, r.amount, r.usual_amount) for r in found), key=str) == sorted(expected, key=str)
    assert {None, "zero", "busy"} <= {u for u, _, _ in expected}


def test_user_totals_with_missing_ids_and_repeated_rows(spark):
    rows = [("a", "b", "incoming", Decimal(1)), ("a", "c", "outgoing", None), ("a", None, "refund", Decimal(2))] * 2
    rows += [(None, "b", None, None), (None, None, None, None), ("", "", "", Decimal(-1))]
    found = user_totals(_silver(spark, rows))
    assert {tuple(r) for r in found.collect()} == {("a", 6, 2, 1, Decimal(6)), (None, 2, 1, 1, None), ("", 1, 1, 1, Decimal(-1))}
    assert found.schema["total_amount"].dataType.simpleString() == "decimal(28,2)"
    assert user_totals(_silver(spark, [])).count() == 0
