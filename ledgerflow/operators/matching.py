"""Reconcile both parties' books: pair each transfer sent with the one its receiver recorded."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.payments import PAYEE, PAYER, directed_transfers
from ledgerflow.schemas import AMOUNT, AMOUNT_TYPE, DATE

MATCHED, ONLY_SENT, ONLY_RECEIVED = "matched", "only_sent", "only_received"

_PAIRED = "payer_id string, payee_id string, cents long, status string, sent_day int, received_day int, n long"


def pair_days(rows: Iterable[tuple], max_days: int) -> Iterator[tuple]:
    """Pair transfers sent with transfers received 0 to ``max_days`` days later, oldest first.

    ``rows`` are (key, day, number sent, number received), sorted by key and day, None first; a day may come in
    two rows, first those sent, then those received.  Yields (key, status, day sent, day received, number); one
    of the days is None for transfers left over.  As every transfer has the same number of days to arrive, no
    other pairing leaves fewer of them over.  A None in the key or as the day fits nothing.
    """
    key, waiting = None, deque()
    for row_key, day, sent, received in rows:
        while waiting and (row_key != key or day - waiting[0][0] > max_days):
            yield key, ONLY_SENT, waiting[0][0], None, waiting.popleft()[1]
        key = row_key
        if day is None or None in key:
            if sent:
                yield key, ONLY_SENT, day, None, sent
            if received:
                yield key, ONLY_RECEIVED, None, day, received
            continue
        if sent:
            waiting.append([day, sent])
        while received and waiting:
            n = min(received, waiting[0][1])
            yield key, MATCHED, waiting[0][0], day, n
            received -= n
            waiting[0][1] -= n
            if not waiting[0][1]:
                waiting.popleft()
        if received:
            yield key, ONLY_RECEIVED, None, day, received
    for day, n in waiting:
        yield key, ONLY_SENT, day, None, n


def matched_transfers(silver: DataFrame, max_days: int = 3) -> DataFrame:
    """Every incoming and outgoing transfer, paired with its counterpart in the other party's books.

    A transfer sent fits one received between the same parties, of the same amount, dated 0 to
    ``max_days`` days later.  Returns payer_id, payee_id, amount, sent_date, received_date and
    ``status``: matched, only_sent or only_received, with NULL for the missing side's date.
    Transfers with a NULL id, amount or date fit none.

    The transfers of one payer, payee and amount are brought together and put in order once.  Equal ones
    then follow each other, so they are counted as they are read and paired all at once.
    """
    cents = (F.col(AMOUNT) * 100).cast("long").alias("cents")
    directed = directed_transfers(silver).select(PAYER, PAYEE, cents, F.unix_date(DATE).alias("day"), (~F.col("sent")).alias("received"))
    in_order = directed.repartition(PAYER, PAYEE, "cents").sortWithinPartitions(*directed.columns)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transfers = (transfer for b in batches for transfer in zip(*(c.to_pylist() for c in b.columns)))
        counted = ((transfer, sum(1 for _ in equal)) for transfer, equal in groupby(transfers))
        rows = ((key, day, 0 if received else n, n if received else 0) for (*key, day, received), n in counted)
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
        names = [PAYER, PAYEE, "cents", "status", "sent_day", "received_day", "n"]
        for some in batched(pair_days(rows, max_days), 10_000):
            columns = zip(*((*found[0], *found[1:]) for found in some))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    paired = in_order.mapInArrow(pair, _PAIRED).select(
        PAYER,
        PAYEE,
        (F.col("cents").cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE).alias(AMOUNT),
        F.date_from_unix_date("sent_day").alias("sent_date"),
        F.date_from_unix_date("received_day").alias("received_date"),
        "status",
        "n",
    )
    return paired.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("n")
