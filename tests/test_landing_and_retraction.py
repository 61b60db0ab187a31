"""Files checked before they land, and deliveries taken out again; files and checksums are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
from decimal import Decimal

import pytest

from ledgerflow.operators.deliveries import ledger_fields
from ledgerflow.plans import retraction, verified
from ledgerflow.schemas import LEDGER_HEADER
from ledgerflow.sources.stores import ParquetStore

LINES = "delivery_id long, line_no int, line string"


def _lines(spark, files):
    return spark.createDataFrame([(i, n, line) for i, found in files.items() for n, line in enumerate(found, start=1)], LINES).repartition(4)


def _landing(spark, run_dir, files, stated):
    deliveries = spark.createDataFrame([(i, f"{i}.csv") for i in stated], "delivery_id long, file_name string")
    checksums = spark.createDataFrame([(i, *s) for i, s in stated.items() if s], "delivery_id long, byte_size long, sha256 string")
    store = ParquetStore(run_dir)
    return verified.verified_landing(spark, _lines(spark, files), deliveries, checksums, store), store


def _stated(lines, size=0, digest=None):
    body = "".join(f"{line}\n" for line in lines).encode()
    return len(body) + size, digest or hashlib.sha256(body).hexdigest().upper()


def test_only_intact_files_land(spark, run_dir):
    long = [LEDGER_HEADER, *(f"ü{i},a,c,outgoing,1/2/2022,{i}" for i in range(30_000))]
    files = {i: [LEDGER_HEADER, f"u{i},a,c,outgoing,1/2/2022,5", "", '"x,y",,,, ,7,8'] for i in range(1, 6)} | {6: long}
    stated = {
        1: _stated(files[1]), 2: _stated(files[2], size=-1), 3: _stated(files[3], digest="0" * 64), 4: None,
        5: (_stated(files[5])[0], None), 6: _stated(long), 7: _stated([]),
    }
    bronze, store = _landing(spark, run_dir, files, stated)
    rows = [tuple(r) for r in bronze.collect()]
    assert len(rows) == 30_002 and ("u1", "a", "c", "outgoing", "1/2/2022", "5") in rows and ("x,y", None, None, None, " ", "7") in rows
    held = {r.delivery_id: r.held_back for r in store.read(spark, verified.CHECKS_LAYER).collect()}
    assert held == {
        1: None, 2: verified.WRONG_SIZE, 3: verified.WRONG_CHECKSUM, 4: verified.NOTHING_STATED, 5: verified.NOTHING_STATED, 6: None, 7: None
    }


def test_a_wrong_header_keeps_the_previous_bronze(spark, run_dir):
    good = {1: [LEDGER_HEADER, "u,a,c,outgoing,1/2/2022,5"]}
    _landing(spark, run_dir, good, {1: _stated(good[1])})
    bad = {2: ["user_id,account_id", "u,a"]}
    with pytest.raises(ValueError, match="delivery 2"):
        _landing(spark, run_dir, bad, {2: _stated(bad[2])})
    assert len(ParquetStore(run_dir).versions(spark, "bronze")) == 1


def _gold(rows):
    return {r.user_id: (r.counterparty_id, r.total_amount) for r in rows.collect()}


def test_retraction_repairs_gold_and_happens_once(spark, run_dir):
    def line(user, other, amount):
        return f"{user},a,{other},outgoing,1/2/2022,{amount}"

    files = {
        1: [LEDGER_HEADER, line("ana", "x", 10), line("ana", "y", 8), line("bo", "x", 5), line("", "z", 2)],
        2: [LEDGER_HEADER, line("ana", "y", 7), line("ana", "x", ""), line("cy", "x", 1), line("", "w", 9)],
        3: [LEDGER_HEADER, line("ana", "x", "n/a"), line("dee", "x", "")],
    }

    def ids(*found):
        return spark.createDataFrame([(i,) for i in found], "delivery_id long")

    store = ParquetStore(run_dir)
    gold = retraction.load_by_delivery(spark, ledger_fields(_lines(spark, files)), store)
    assert _gold(gold) == {"ana": ("y", 15), "bo": ("x", 5), "cy": ("x", 1), "dee": ("x", None), None: ("w", 9)}

    after = {"ana": ("x", Decimal(10)), "bo": ("x", 5), "dee": ("x", None), None: ("z", 2)}
    assert _gold(retraction.retract_deliveries(spark, ids(2, 99), store)) == after
    versions = glob.glob(f"{run_dir}/gold/version=*")
    assert _gold(retraction.retract_deliveries(spark, ids(2, 2), store)) == after
    assert glob.glob(f"{run_dir}/gold/version=*") == versions
    for layer, left in (("bronze", 6), ("silver", 6)):
        rows = retraction.read_layer(spark, store, layer)
        assert {r.delivery_id for r in rows.collect()} == {1, 3} and rows.count() == left
    log = retraction.read_layer(spark, store, retraction.RETRACTED_LAYER).collect()
    assert sorted(r.delivery_id for r in log) == [2, 99] and all(isinstance(r.retracted_at, dt.datetime) for r in log)


def test_a_retraction_that_stopped_halfway_is_repeated_in_full(spark, run_dir, monkeypatch):
    files = {i: [LEDGER_HEADER, f"u,a,c{i},outgoing,1/2/2022,{i}"] for i in (1, 2)}
    store = ParquetStore(run_dir)
    retraction.load_by_delivery(spark, ledger_fields(_lines(spark, files)), store)
    wrong = spark.createDataFrame([(2,)], "delivery_id long")
    write = ParquetStore.overwrite

    def stops(self, df, layer, **options):
        if layer == "silver":
            raise OSError("disk full")
        return write(self, df, layer, **options)

    monkeypatch.setattr(ParquetStore, "overwrite", stops)
    with pytest.raises(OSError, match="disk full"):
        retraction.retract_deliveries(spark, wrong, store)
    assert _gold(retraction.read_layer(spark, store, "gold")) == {"u": ("c2", 2)}
    monkeypatch.undo()
    assert _gold(retraction.retract_deliveries(spark, wrong, store)) == {"u": ("c1", 1)}
