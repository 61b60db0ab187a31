"""Take wrongly loaded deliveries out of the stored layers again, and repair gold where they counted.

A pair's total can be taken back by subtraction, but a user's top counterparty cannot: the runner-up must
be known.  So the pair totals are stored too, with the number of rows and amounts behind each one,
and gold is worked out again from them for the users that a retracted delivery touched.

Bronze and silver keep the delivery of every row.  Parquet files cannot lose single rows, so both
are written anew without the retracted ones: one pass, without a shuffle.  All layers of one state have
the same number, and the list of retracted deliveries is written last; until then, readers and a
repeated run see the state before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.clean import to_silver
from ledgerflow.operators.deliveries import DELIVERY, REDELIVERED_FILES_SQL
from ledgerflow.operators.mart import GOLD_SQL, project_columns, top_k_pairs
from ledgerflow.plans.incremental import refresh_touched_gold
from ledgerflow.schemas import AMOUNT, COUNTERPARTY, LEDGER_COLUMNS, TOTAL, TOTAL_TYPE, USER
from ledgerflow.sources.csv_ledger import delivered_rows_sql
from ledgerflow.sources.stores import ParquetStore

BRONZE_LAYER, SILVER_LAYER, PAIRS_LAYER, GOLD_LAYER = "bronze", "silver", "pair_totals", "gold"
RETRACTED_LAYER = "retracted_deliveries"

_KEPT_ROWS = delivered_rows_sql(f"delivery_id NOT IN (SELECT delivery_id FROM ({REDELIVERED_FILES_SQL}) AS copies)")
RETRACT_DELIVERIES_SQL = GOLD_SQL.replace("FROM transfers", f"FROM ({_KEPT_ROWS}) AS transfers")


def _counted_pairs(silver: DataFrame) -> DataFrame:
    return silver.groupBy(USER, COUNTERPARTY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(AMOUNT).alias("n_amounts"), F.sum(AMOUNT).alias(TOTAL)
    )


def _state(spark: SparkSession, store: ParquetStore) -> int:
    """Number of the newest complete state."""
    return int(store.versions(spark, RETRACTED_LAYER)[-1].split("-", 1)[0])


def read_layer(spark: SparkSession, store: ParquetStore, layer: str) -> DataFrame:
    """A layer as of the newest complete state."""
    return store.read(spark, layer, at_sequence=_state(spark, store))


def load_by_delivery(spark: SparkSession, rows: DataFrame, store: ParquetStore) -> DataFrame:
    """Build all layers from bronze ``rows`` with their ``delivery_id``; returns gold read back."""
    number = _state(spark, store) + 1 if store.exists(spark, RETRACTED_LAYER) else 0
    store.overwrite(rows.select(DELIVERY, *LEDGER_COLUMNS), BRONZE_LAYER, sequence=number)
    store.overwrite(to_silver(store.read(spark, BRONZE_LAYER, at_sequence=number)), SILVER_LAYER, sequence=number)
    store.overwrite(_counted_pairs(store.read(spark, SILVER_LAYER, at_sequence=number)), PAIRS_LAYER, sequence=number)
    pairs = store.read(spark, PAIRS_LAYER, at_sequence=number)
    store.overwrite(project_columns(top_k_pairs(pairs, 1)), GOLD_LAYER, sequence=number)
    store.overwrite(spark.createDataFrame([], f"{DELIVERY} long, retracted_at timestamp"), RETRACTED_LAYER, sequence=number)
    return read_layer(spark, store, GOLD_LAYER)


def retract_deliveries(spark: SparkSession, deliveries: DataFrame, store: ParquetStore) -> DataFrame:
    """Remove the rows of ``deliveries`` (delivery_id) from the layers of :func:`load_by_delivery`; returns gold read back.

    Gold equals gold of the remaining deliveries; only rows of users with a retracted transfer are
    replaced.  Deliveries without rows, or retracted before, change nothing.
    """
    before = {layer: read_layer(spark, store, layer) for layer in (BRONZE_LAYER, SILVER_LAYER, PAIRS_LAYER, GOLD_LAYER, RETRACTED_LAYER)}
    asked = deliveries.select(DELIVERY).distinct().join(before[RETRACTED_LAYER], DELIVERY, "left_anti")
    number = _state(spark, store) + 1
    # The list is stored under its own name first, so that every layer leaves out the same deliveries.
    store.overwrite(asked, "asked_retractions", sequence=number)
    asked = store.read(spark, "asked_retractions", at_sequence=number)
    if asked.isEmpty():
        return before[GOLD_LAYER]

    gone = _counted_pairs(before[SILVER_LAYER].join(asked, DELIVERY, "left_semi")).alias("g")
    same = F.col(f"p.{USER}").eqNullSafe(F.col(f"g.{USER}")) & F.col(f"p.{COUNTERPARTY}").eqNullSafe(F.col(f"g.{COUNTERPARTY}"))
    n_rows, n_amounts = (F.col(f"p.{n}") - F.coalesce(f"g.{n}", F.lit(0)) for n in ("n_rows", "n_amounts"))
    total = F.col(f"p.{TOTAL}") - F.coalesce(f"g.{TOTAL}", F.lit(0))
    left = before[PAIRS_LAYER].alias("p").join(gone, same, "left").where(n_rows > 0)
    left = left.select(
        f"p.{USER}", f"p.{COUNTERPARTY}", n_rows.alias("n_rows"), n_amounts.alias("n_amounts"),
        F.when(n_amounts > 0, total).cast(TOTAL_TYPE).alias(TOTAL),
    )
    store.overwrite(left, PAIRS_LAYER, sequence=number)
    pairs = store.read(spark, PAIRS_LAYER, at_sequence=number)
    touched = gone.select(USER).distinct()
    store.overwrite(refresh_touched_gold(before[GOLD_LAYER], pairs, touched), GOLD_LAYER, sequence=number)
    for layer in (BRONZE_LAYER, SILVER_LAYER):
        store.overwrite(before[layer].join(asked, DELIVERY, "left_anti"), layer, sequence=number)
    retracted = before[RETRACTED_LAYER].union(asked.withColumn("retracted_at", F.current_timestamp()))
    store.overwrite(retracted, RETRACTED_LAYER, sequence=number)
    return read_layer(spark, store, GOLD_LAYER)
