"""Leave out documents that a join would drop anyway, before their texts are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filter in bits; 8 MB whatever the number of documents.
SLOTS = 1 << 26


def possible_members(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text) whose doc_id may be among ``ids`` (doc_id).

    A bitmap with one slot per remainder of the id goes to every task.  Ids that share a slot
    pass too, so the join must follow; with very many ids the filter only loses its effect.
    """
    slots = ids.where("doc_id is not null").select(F.pmod("doc_id", F.lit(SLOTS)).cast("int").alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
    words = words.toArrow()
    bitmap = np.zeros(SLOTS // 64, dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    sent = documents.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).fill_null(0).to_numpy() % SLOTS
            bits = sent.value[slots // 64] >> (slots % 64).astype(np.uint64)
            yield batch.filter(pa.array(bits & np.uint64(1) == 1))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(keep, "doc_id long, text string")
