"""Groups inside partitions that are already sorted by their key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal keys side by side in one partition, ready for :func:`sorted_groups`."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """One table per run of equal integer keys; a run may span several batches."""
    open_rows: list[pa.RecordBatch] = []
    open_key: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for v in values:
            changed |= v[1:] != v[:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            key = tuple(v[start] for v in values)
            if open_rows and key != open_key:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_key = key
            open_rows.append(batch.slice(start, end - start))
    if open_rows:
        yield pa.Table.from_batches(open_rows)
