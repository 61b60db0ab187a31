"""Followed money against plain versions that move cent by cent and payment by payment, on invented transfers."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators.tracing import money_trail, source_of_funds
from ledgerflow.schemas import SILVER

DAY = dt.date(2022, 3, 1)


def test_funds_equal_a_queue_of_cents(spark):
    draw = random.Random(4)
    kinds = ["incoming", "outgoing", "refund", None]
    rows = [
        (draw.choice(["a", "hub", "hub", None]), draw.choice(["x", None]), "c", draw.choice(kinds),
         draw.choice([None, *[DAY + dt.timedelta(i) for i in range(12)]]), draw.choice([None, Decimal(-3), Decimal(0), *[Decimal(i) / 100 for i in range(1, 9)]]))
        for _ in range(400)
    ]
    cents = collections.defaultdict(list)
    for user, account, _, kind, day, amount in sorted((r for r in rows if r[4]), key=lambda r: r[4]):
        if kind in ("incoming", "outgoing") and amount and amount > 0:
            cents[user, account, kind] += [day] * int(amount * 100)
    expected = collections.Counter()
    for user, account in {k[:2] for k in cents}:
        came, went = cents[user, account, "incoming"], cents[user, account, "outgoing"]
        for i in range(max(len(came), len(went))):
            expected[user, account, came[i] if i < len(came) else None, went[i] if i < len(went) else None] += 1
    found = source_of_funds(spark.createDataFrame(rows, SILVER).repartition(5)).collect()
    assert {tuple(r[:4]): int(r.amount * 100) for r in found} == expected and len(found) == len(expected)


def test_trail_equals_a_day_by_day_search(spark):
    draw = random.Random(9)
    people = [f"p{i}" for i in range(40)]
    rows = [(*draw.sample(people, 2), draw.choice(["outgoing", "incoming", "refund"]), DAY + dt.timedelta(draw.randrange(30))) for _ in range(260)]
    rows += [("p1", "p2", "outgoing", None), (None, "p1", "incoming", DAY), ("p1", None, "outgoing", DAY), ("p1", "p1", "outgoing", DAY)] + rows[:9]
    silver = spark.createDataFrame([(u, "x", c, kind, day, None) for u, c, kind, day in rows], SILVER)
    paid = {(u, c, day) if kind == "outgoing" else (c, u, day) for u, c, kind, day in rows if kind != "refund" and u and c and day}
    for start in (None, DAY + dt.timedelta(8)):
        reached = {"p1": start or dt.date.min}
        for day in sorted({x[2] for x in paid if x[2] >= reached["p1"]}):
            for _ in people:  # within a day, money may pass through any number of hands
                for payer, payee, at in paid:
                    if at == day and payer in reached:
                        reached.setdefault(payee, day)
        found = {r.party_id: r for r in money_trail(silver, "p1", start).collect()}
        assert {k: r.reached_on for k, r in found.items()} == {k: v for k, v in reached.items() if k != "p1"} and len(found) > 5
        for name, row in found.items():
            assert (row.from_id, name, row.reached_on) in paid
            steps = 0
            while name != "p1":
                name, steps = found[name].from_id, steps + 1
                assert steps <= len(found)
    assert money_trail(silver, "nobody").count() == 0
