"""Past gold against gold built anew for every day, on transfers made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerflow.operators.history import ARRIVED_ON, gold_history

DAY = dt.date(2022, 3, 1)


@pytest.mark.parametrize("smallest", [-9, 0])
def test_periods_equal_gold_of_every_day(spark, smallest):
    draw = random.Random(smallest)
    rows = [
        (draw.choice(["a", "b", "c", None]), draw.choice(["x", "y", "z", None]),
         draw.choice([None, *[Decimal(i) for i in range(smallest, 10)]]), DAY + dt.timedelta(draw.choice([0, 1, 2, 5, 9, 14, 15, 30])))
        for _ in range(150)
    ]
    # One user whose totals only grow next to users whose totals also fall, and one who begins late.
    rows += [("up", c, Decimal(i), DAY + dt.timedelta(i)) for i in range(0, 30, 3) for c in ("x", "y")]
    rows += [("late", "x", Decimal(-5), DAY + dt.timedelta(30)), ("late", "y", None, DAY + dt.timedelta(30))]
    arrived = spark.createDataFrame(rows, f"user_id string, counterparty_id string, amount decimal(18,2), {ARRIVED_ON} date")
    periods = gold_history(arrived).collect()

    for day in sorted({r[3] for r in rows}):
        totals = collections.defaultdict(dict)
        for user, party, amount, on in rows:
            if on <= day:
                before = totals[user].get(party)
                totals[user][party] = before if amount is None else (before or 0) + amount
        best = {
            user: min(pairs.items(), key=lambda p: (p[1] is None, -(p[1] or 0), p[0] is None, p[0] or ""))
            for user, pairs in totals.items()
        }
        valid = [p for p in periods if p.valid_from <= day and (p.valid_to is None or p.valid_to > day)]
        assert len(valid) == len(best)
        assert {p.user_id: (p.counterparty_id, p.total_amount) for p in valid} == best
