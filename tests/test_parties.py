"""Spellings of one party brought together, on invented ids."""

from __future__ import annotations

import collections
import random

from ledgerflow.plans.parties import plain_spelling, unify_parties
from ledgerflow.schemas import BRONZE, GOLD
from ledgerflow.sources.stores import ParquetStore


def test_plain_spelling():
    assert {plain_spelling(x) for x in ("U7 ", "ü7", "u7", "\u3000Ü7\n", "Ü7")} == {"u7"}
    assert plain_spelling("İ") == "i" and plain_spelling("a b") == "a b" and plain_spelling(" \u0301 ") == ""
    assert plain_spelling("\x1fa") == "\x1fa"  # a control character, not white space


def test_unified_layers_do_not_split_money(spark, run_dir):
    draw = random.Random(2)
    ids = ["u1", "U1", "ú1", " u1", "u1\t", "u2", "U2", "u 2", "É", "e", "", " ", None]
    rows = [(draw.choice(ids), "x", draw.choice(ids), "outgoing", "1/2/2022", str(draw.randint(1, 50))) for _ in range(300)]
    store = ParquetStore(f"{run_dir}/store")
    found = {r.id: r for r in unify_parties(spark, spark.createDataFrame(rows, BRONZE), store).collect()}

    uses = collections.Counter(x for r in rows for x in (r[0], r[2]) if x is not None)
    assert {k: r.n_uses for k, r in found.items()} == uses
    party = {None: None}
    for name in uses:
        same = [x for x in uses if plain_spelling(x) == plain_spelling(name)]
        party[name] = min(same, key=lambda x: (-uses[x], x.encode()))
    assert {k: r.party_id for k, r in found.items()} | {None: None} == party

    totals = collections.Counter()
    for user, _, other, _, _, amount in rows:
        totals[party[user], party[other]] += int(amount)
    gold = {r.user_id: int(r.total_amount) for r in store.read(spark, "gold", schema=GOLD).collect()}
    assert gold == {u: max(t for (v, _), t in totals.items() if v == u) for u, _ in totals}
    assert store.read(spark, "silver").count() == len(rows)
