"""Delivery diagnostics on made-up files: copies, late lines, malformed lines, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.deliveries import (
    contract_report_by_file,
    csv_malformed_lines,
    delivery_reconciliation,
    header_errors,
    late_lines,
    redelivered_files,
)
from ledgerflow.schemas import LEDGER_HEADER

H = LEDGER_HEADER
# Made-up delivered files: 2 resends 1 line for line (arriving later), 3 holds the
# same lines as 1 in another order of line numbers, 4 has only a header.
FILES = {
    1: [H, "u1,u1a1,u2,outgoing,1/3/2024,10", "u1,u1a1,u3,incoming,20/2/2024,5", ""],
    2: [H, "u1,u1a1,u2,outgoing,1/3/2024,10", "u1,u1a1,u3,incoming,20/2/2024,5", ""],
    3: [H, "u1,u1a1,u3,incoming,20/2/2024,5", "u1,u1a1,u2,outgoing,1/3/2024,10", ""],
    4: [H],
    5: ["user_id,account_id", 'u9,a,"c,d",x,31/2/2024,abc,extra', "u9,a,c,x,2/3/2024", "u9,a,c,x,1/3/2024,-3,"],
}
MANIFEST = [
    (1, "f1.csv", dt.date(2024, 3, 1), "2024-03-02 08:00:00", 2),
    (2, "f1.resend.csv", dt.date(2024, 3, 1), "2024-03-09 08:00:00", 2),
    (3, "f3.csv", dt.date(2024, 3, 1), "2024-03-02 09:00:00", None),
    (4, "f4.csv", dt.date(2024, 3, 1), "2024-03-02 07:00:00", 0),
    (5, "f5.csv", dt.date(2024, 3, 2), "2024-03-03 07:00:00", 9),
]


def _tables(spark):
    lines = spark.createDataFrame(
        [(d, i + 1, text) for d, texts in FILES.items() for i, text in enumerate(texts)],
        "delivery_id long, line_no int, line string",
    )
    manifest = spark.createDataFrame(
        MANIFEST, "delivery_id long, file_name string, business_date date, arrived_at string, declared_rows long"
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    return lines, manifest


def test_redelivered_files(spark):
    lines, manifest = _tables(spark)
    assert [tuple(r) for r in redelivered_files(lines, manifest).collect()] == [(2, "f1.resend.csv", 1)]


def test_late_lines(spark):
    lines, manifest = _tables(spark)
    got = sorted(tuple(r) for r in late_lines(lines, manifest).collect())
    feb20, mar1 = dt.date(2024, 2, 20), dt.date(2024, 3, 1)
    assert got == [
        (1, 3, feb20, mar1, 10),
        (2, 3, feb20, mar1, 10),
        (3, 2, feb20, mar1, 10),
        (5, 4, mar1, dt.date(2024, 3, 2), 1),
    ]


def test_malformed_lines_and_header_check(spark):
    lines, manifest = _tables(spark)
    got = sorted(tuple(r) for r in csv_malformed_lines(lines).collect())
    assert got == [
        (5, 2, 7, 'u9,a,"c,d",x,31/2/2024,abc,extra'),
        (5, 3, 5, "u9,a,c,x,2/3/2024"),
        (5, 4, 7, "u9,a,c,x,1/3/2024,-3,"),
    ]
    assert [r.delivery_id for r in header_errors(lines).collect()] == [5]


def test_report_by_file_and_reconciliation(spark):
    lines, manifest = _tables(spark)
    report = {r.delivery_id: tuple(r)[1:] for r in contract_report_by_file(lines, manifest).collect()}
    assert report[1] == (2, 0, 0, 0, 0, 0)
    assert report[4] == (0, 0, 0, 0, 0, 0)
    assert report[5] == (3, 1, 2, 1, 1, 0)
    status = {r.delivery_id: (r.actual_rows, r.status) for r in delivery_reconciliation(lines, manifest).collect()}
    assert status == {1: (2, "match"), 2: (2, "match"), 3: (2, "undeclared"), 4: (0, "match"), 5: (3, "mismatch")}
