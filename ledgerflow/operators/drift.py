"""Compare each delivered file's amounts with its sender's earlier files, to catch faults such as lost decimal points.

Every file leaves a quantile sketch of its amounts behind (KLL: Karnin, Lang and Liberty, 2016).  A
sketch stays small however long the file is, and sketches of several files merge into one, so a new file
is judged without reading any earlier file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import parse_amount
from ledgerflow.operators.deliveries import DELIVERY, ledger_fields
from ledgerflow.schemas import AMOUNT
from ledgerflow.session import materialize, scratch_path

#: Size of the sketches.  Ranks are off by less than 0.2 % of the amounts, with a probability of 99 %.
SKETCH_SIZE = 4096
#: Amounts at which two files are compared, evenly spaced by rank in each of them.
POINTS = 500

AMOUNT_SKETCHES = "delivery_id bigint, n_amounts bigint, sketch binary"

def amount_sketches(lines: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per delivery with a valid amount: ``n_amounts`` and a ``sketch`` of their sizes in cents, repeated lines each time."""
    cents = (F.abs(parse_amount(AMOUNT)) * 100).cast("long")
    sizes = ledger_fields(lines).select(DELIVERY, cents.alias("cents")).where(F.col("cents").isNotNull())
    sketch = F.kll_sketch_agg_bigint("cents", F.lit(sketch_size)).alias("sketch")
    return sizes.groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("n_amounts"), sketch)


def _largest_differences(files: DataFrame, points: int = POINTS) -> DataFrame:
    """Per delivery: ``drift``, the largest difference, over all amounts x, between the shares of amounts up to x.

    ``sizes`` and ``history`` hold as many amounts each, evenly spaced by rank.  Going up through both, every
    one of the file's amounts adds a step and every one of the history's takes one away.
    """
    steps = F.concat(
        F.transform("sizes", lambda x: F.struct(x.alias("size"), F.lit(1).alias("step"))),
        F.transform("history", lambda x: F.struct(x.alias("size"), F.lit(-1).alias("step"))),
    )
    each = files.select(DELIVERY, F.inline(steps)).groupBy(DELIVERY, "size").agg(F.sum("step").alias("step"))
    up_to = Window.partitionBy(DELIVERY).orderBy("size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = each.select(DELIVERY, F.abs(F.sum("step").over(up_to)).alias("apart"))
    return apart.groupBy(DELIVERY).agg((F.max("apart") / points).alias("drift"))


def delivery_drift(deliveries: DataFrame, sketches: DataFrame, factor: float = 2.5) -> DataFrame:
    """How far each delivery's amounts lie from those of its source's earlier deliveries.

    ``drift`` is the largest difference between the two distributions (Kolmogorov-Smirnov), off by less
    than 0.01; ``drifted`` is whether it exceeds ``factor * sqrt(1 / n_amounts + 1 / n_history)``.
    Without amounts on either side, drift is NULL and drifted false.  Deliveries count as history in
    order of arrival, drifted or not.

    A source's sketches are merged one after the other: one small row per file.
    """
    files = deliveries.select(DELIVERY, "file_name", "source", "arrived_at").join(sketches, DELIVERY, "left")
    earlier = Window.partitionBy("source").orderBy("arrived_at", DELIVERY).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    counted = files.select(
        DELIVERY,
        "file_name",
        "source",
        F.coalesce("n_amounts", none).alias("n_amounts"),
        F.coalesce(F.sum("n_amounts").over(earlier), none).alias("n_history"),
        "sketch",
        F.kll_merge_agg_bigint("sketch").over(earlier).alias("merged"),
    )
    both = (F.col("n_amounts") > 0) & (F.col("n_history") > 0)
    sized = counted.withColumns(
        {
            "sizes": F.when(both, F.kll_sketch_get_quantile_bigint("sketch", ranks)),
            "history": F.when(both, F.kll_sketch_get_quantile_bigint("merged", ranks)),
        }
    )
    sized = materialize(sized.drop("sketch", "merged"), scratch_path(deliveries.sparkSession, "drift"))
    limit = F.sqrt(F.lit(1.0) / F.col("n_amounts") + F.lit(1.0) / F.col("n_history")) * factor
    judged = sized.drop("sizes", "history").join(_largest_differences(sized.where(both)), DELIVERY, "left")
    drifted = F.when(F.col("drift").isNotNull(), F.col("drift") > limit).otherwise(False)
    return judged.select(DELIVERY, "file_name", "source", "n_amounts", "n_history", "drift", drifted.alias("drifted"))
