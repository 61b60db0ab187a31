"""Land only files that arrived intact: sizes and checksums are compared before any row reaches bronze."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.deliveries import DELIVERY, LINE, LINE_NO, header_errors, ledger_fields
from ledgerflow.plans.refresh import BRONZE_LAYER
from ledgerflow.schemas import BRONZE, LEDGER_COLUMNS
from ledgerflow.sources.csv_ledger import delivered_rows_sql
from ledgerflow.sources.stores import ParquetStore

CHECKS_LAYER = "file_checks"
NOTHING_STATED, WRONG_SIZE, WRONG_CHECKSUM = "nothing stated", "wrong size", "wrong checksum"

VERIFIED_LANDING_SQL = delivered_rows_sql(
    """delivery_id IN (
  SELECT delivery_id FROM (SELECT delivery_id, string_agg(line || chr(10), '' ORDER BY line_no) AS body
                           FROM ledger_lines GROUP BY delivery_id) AS files
  JOIN delivery_checksums AS c USING (delivery_id)
  WHERE c.byte_size = strlen(body) AND lower(c.sha256) = sha256(body))"""
)


def file_digests(lines: DataFrame) -> DataFrame:
    """Per delivered file: ``byte_size`` and ``sha256`` of its lines in order, each followed by a line feed.

    A checksum runs through a file from its first byte to its last, so one task reads a file; it
    holds one batch of lines at a time, however long the file is.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"delivery_id": current, "byte_size": size, "sha256": running.hexdigest()}])

        current, size, running = None, 0, hashlib.sha256()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if ids[start] != current:
                    if current is not None:
                        yield result()
                    current, size, running = int(ids[start]), 0, hashlib.sha256()
                text = "\n".join([*batch.column(1).slice(start, end - start).to_pylist(), ""]).encode()
                running.update(text)
                size += len(text)
        if current is not None:
            yield result()

    in_order = lines.select(DELIVERY, LINE_NO, LINE).repartition(DELIVERY).sortWithinPartitions(DELIVERY, LINE_NO)
    return in_order.select(DELIVERY, LINE).mapInArrow(digest, "delivery_id long, byte_size long, sha256 string")


def check_files(lines: DataFrame, deliveries: DataFrame, checksums: DataFrame) -> DataFrame:
    """Per delivery its size and digest, and ``held_back``: why the file is not what its sender stated, NULL if it is."""
    stated = checksums.select(DELIVERY, F.col("byte_size").alias("stated_size"), F.lower("sha256").alias("stated_sha256"))
    found = deliveries.select(DELIVERY, "file_name").join(file_digests(lines), DELIVERY, "left").join(stated, DELIVERY, "left")
    size = F.coalesce("byte_size", F.lit(0).cast("long"))
    digest = F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest()))  # a file without lines has no bytes
    reason = (
        F.when(F.col("stated_size").isNull() | F.col("stated_sha256").isNull(), NOTHING_STATED)
        .when(F.col("stated_size") != size, WRONG_SIZE)
        .when(F.col("stated_sha256") != digest, WRONG_CHECKSUM)
    )
    return found.select(DELIVERY, "file_name", size.alias("byte_size"), digest.alias("sha256"), reason.alias("held_back"))


def verified_landing(
    spark: SparkSession, lines: DataFrame, deliveries: DataFrame, checksums: DataFrame, store: ParquetStore
) -> DataFrame:
    """Replace bronze by the rows of all intact files; returns bronze read back.

    ``lines`` holds the delivered text (delivery_id, line_no, line), ``checksums`` what each sender states
    (delivery_id, byte_size, sha256).  All files are checked first, and the outcome is stored as the
    layer ``file_checks`` with the reason for each file held back.  An intact file whose header is
    not the six columns in order fails the run, and the previous bronze stays the current one.
    """
    store.overwrite(check_files(lines, deliveries, checksums), CHECKS_LAYER)
    checks = store.read(spark, CHECKS_LAYER)
    intact = lines.join(checks.where(F.col("held_back").isNull()).select(DELIVERY), DELIVERY, "left_semi")
    wrong = header_errors(intact).first()
    if wrong:
        raise ValueError(f"delivery {wrong[DELIVERY]} has the header {wrong[LINE]!r}")
    store.overwrite(ledger_fields(intact).select(*LEDGER_COLUMNS), BRONZE_LAYER)
    return store.read(spark, BRONZE_LAYER, schema=BRONZE)
