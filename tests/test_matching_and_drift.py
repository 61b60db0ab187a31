"""Reconciliation of two parties' books, and drift of a sender's amounts, on rows made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators.drift import amount_sketches, delivery_drift
from ledgerflow.operators.matching import matched_transfers
from ledgerflow.schemas import LEDGER_HEADER, SILVER

DAY = dt.date(2022, 3, 1)


def _greedy(sent: list[int], received: list[int], max_days: int) -> collections.Counter:
    """Each transfer sent, oldest first, takes the earliest one received in time that is still free."""
    free, pairs = sorted(received), collections.Counter()
    for day in sorted(sent):
        fit = next((r for r in free if 0 <= r - day <= max_days), None)
        if fit is not None:
            free.remove(fit)
        pairs[day, fit] += 1
    pairs.update((None, r) for r in free)
    return pairs


def test_matching_equals_a_greedy_pairing(spark):
    draw = random.Random(2)
    rows, books = [], collections.defaultdict(lambda: ([], []))
    for _ in range(3000):
        payer, payee = draw.choice([("a", "b")] * 3 + [("b", "a"), ("c", "d"), ("é", "a ")])
        amount, day, received = Decimal(draw.randint(1, 3)), draw.randint(0, 80), draw.random() < 0.5
        user, other = (payee, payer) if received else (payer, payee)
        rows.append((user, "x", other, "incoming" if received else "outgoing", DAY + dt.timedelta(day), amount))
        books[payer, payee, amount][received].append(day)
    incomplete = [
        (None, "x", "b", "outgoing", DAY, Decimal(1)), ("b", "x", None, "incoming", DAY, Decimal(1)),
        ("a", "x", "b", "outgoing", None, Decimal(1)), ("a", "x", "b", "incoming", DAY, None), ("a", "x", "b", "refund", DAY, Decimal(1)),
    ]
    found = matched_transfers(spark.createDataFrame(rows + incomplete, SILVER).repartition(4), max_days=3).collect()
    complete = [r for r in found if None not in (r.payer_id, r.payee_id, r.amount) and (r.sent_date or r.received_date)]
    assert collections.Counter(r.status for r in found if r not in complete) == {"only_sent": 2, "only_received": 2}

    counted = collections.defaultdict(collections.Counter)
    for r in complete:
        days = [d and (d - DAY).days for d in (r.sent_date, r.received_date)]
        assert r.status == ("only_received" if days[0] is None else "only_sent" if days[1] is None else "matched")
        counted[r.payer_id, r.payee_id, r.amount][tuple(days)] += 1
    assert counted == {key: _greedy(*days, 3) for key, days in books.items()}


def test_matching_keeps_every_repeated_row(spark):
    rows = [("", "x", "b", "outgoing", DAY, Decimal(1))] * 3 + [("b", "x", "", "incoming", DAY, Decimal(1))] * 2
    rows += [(None, None, None, "incoming", None, None)] * 2 + [(None, None, None, "outgoing", DAY, None)] * 2
    found = matched_transfers(spark.createDataFrame(rows, SILVER)).collect()
    assert collections.Counter(tuple(r) for r in found) == {
        ("", "b", Decimal(1), DAY, DAY, "matched"): 2,
        ("", "b", Decimal(1), DAY, None, "only_sent"): 1,
        (None, None, None, None, None, "only_received"): 2,
        (None, None, None, DAY, None, "only_sent"): 2,
    }
    assert matched_transfers(spark.createDataFrame([], SILVER)).count() == 0


def test_a_file_that_lost_its_decimal_point_drifts(spark):
    draw = random.Random(3)
    lines, files = [], []
    for i in range(9):
        source, amounts = ("quiet", []) if i == 8 else ("core", [round(draw.lognormvariate(4, 1), 2) for _ in range(600)])
        if i == 7:
            amounts = [a * 100 for a in amounts]
        files.append((i, f"{i}.csv", source, dt.datetime(2022, 1, 1 + i, tzinfo=dt.UTC)))
        lines += [(i, 1, LEDGER_HEADER)] + [(i, n, f"u,a,c,outgoing,1/2/2022,{a:.2f}") for n, a in enumerate(amounts, start=2)]
    deliveries = spark.createDataFrame(files, "delivery_id long, file_name string, source string, arrived_at timestamp")
    lines = spark.createDataFrame(lines, "delivery_id long, line_no int, line string")
    rows = {r.delivery_id: r for r in delivery_drift(deliveries, amount_sketches(lines)).collect()}
    assert [i for i in rows if rows[i].drifted] == [7]
    assert rows[7].drift > 0.9 and (rows[7].n_amounts, rows[7].n_history) == (600, 4200)
    assert (rows[0].drift, rows[0].n_history) == (None, 0) and (rows[8].drift, rows[8].n_amounts, rows[8].drifted) == (None, 0, False)
