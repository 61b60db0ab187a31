"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring of hash values.  A row belongs to the
first point clockwise from its own hash; once that point's shard is full, the row goes on
clockwise to the next shard with room (Mirrokni, Thorup and Zadimoghaddam, 2018).  So no shard
exceeds its bound, and a change in the number of shards moves few rows.

All rows between two points take the same way, so only their number matters: the ring is
filled with counts per arc, as many as there are points whatever the number of rows.
Each arc's rows, in order of their hash, are then cut into stretches, one per shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import numbered
from ledgerflow.llm.spans import mix
from ledgerflow.session import materialize, scratch_path

SHARDS = 8
#: Points on the ring per shard; more of them make the shards' own arcs more equal.
POINTS = 256


def ring_points(shards: int, points: int = POINTS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ring's points in order and the shard of each; a shard's points don't depend on the other shards."""
    shard, copy = np.divmod(np.arange(shards * points, dtype=np.uint64), np.uint64(points))
    at = mix(mix(shard + np.uint64(seed << 32)) + copy).view(np.int64)
    order = np.argsort(at, kind="stable")
    return at[order], shard[order].astype(np.int64)


def shard_limits(rows: int, shards: int, slack_percent: int) -> np.ndarray:
    """How many rows each shard may hold; the limits differ by one at most and add up to the rows plus the slack."""
    room = rows + rows * slack_percent // 100
    return room // shards + (np.arange(shards) < room % shards)


def fill_ring(counts: np.ndarray, owners: np.ndarray, limits: np.ndarray) -> pd.DataFrame:
    """Deal the rows of each arc to shards: one row per stretch with arc, ``until`` (its end in the arc), shard and ``shift``.

    Arc i ends at point i, whose shard is ``owners[i]``; the last arc goes on to the first
    point.  In each round the open rows of every arc reach the next shard with room, which takes
    them in ring order.  A row's slot in its shard is its number in the arc plus ``shift``.
    """
    points, room, left = len(owners), limits.copy(), counts.copy()
    at, done = np.arange(len(counts)) % points, np.zeros_like(counts)
    stretches = []
    while left.any():
        has_room = np.flatnonzero(room[owners] > 0)
        at = has_room[np.searchsorted(has_room, at) % len(has_room)]
        shard = owners[at]
        order = np.argsort(shard, kind="stable")
        ahead = np.cumsum(left[order]) - left[order]
        first = np.searchsorted(shard[order], shard[order])
        taken = np.zeros_like(left)
        taken[order] = np.clip(room[shard[order]] - (ahead - ahead[first]), 0, left[order])
        some = np.flatnonzero(taken)
        stretches.append(pd.DataFrame({"arc": some, "start": done[some], "shard": shard[some], "rows": taken[some]}))
        done, left = done + taken, left - taken
        np.subtract.at(room, shard, taken)
    dealt = pd.concat(stretches).sort_values(["arc", "start"], ignore_index=True)
    slot = dealt.groupby("shard")["rows"].cumsum() - dealt["rows"]
    return pd.DataFrame(
        {"arc": dealt["arc"], "until": dealt["start"] + dealt["rows"], "shard": dealt["shard"], "shift": slot - dealt["start"]}
    )


def shard_rows(rows: DataFrame, shards: int = SHARDS, slack_percent: int = 0, points: int = POINTS, seed: int = 11) -> DataFrame:
    """The rows with their ``shard`` (from 0) and ``slot``, their place in it, from 0 without gaps.

    The hash of ``doc_id`` decides the place on the ring.  No shard holds more than its share of
    all rows plus ``slack_percent``; without slack the shards' row counts differ by one at most,
    with slack fewer rows move when shards are added.  Rows that share a doc_id, or have
    none, are dealt out one by one and may lie in several shards.  Columns of ``rows`` named
    shard or slot are replaced.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "shards")
    ends, owners = ring_points(shards, points, seed)

    @F.pandas_udf("int")
    def arc_at(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, position).astype(np.int32))

    position = F.xxhash64(F.lit(seed), "doc_id")
    kept = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    hashed = materialize(rows.select(kept, position.alias("position")), f"{folder}/hashed")
    placed = numbered(hashed, [F.col("position")], folder).withColumn("arc", arc_at("position"))
    found = placed.groupBy("arc").agg(F.count(F.lit(1)).alias("n")).toPandas()  # one row per point at most
    counts = np.zeros(len(ends) + 1, dtype=np.int64)
    counts[found["arc"]] = found["n"]
    if not counts.any():
        return rows.select("*").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    stretches = fill_ring(counts, owners, shard_limits(int(counts.sum()), shards, slack_percent))
    before = (np.cumsum(counts) - counts)[stretches["arc"]]
    # Arcs follow each other in the global order, so a stretch is known by its end there.
    until, shard, shift = (before + stretches["until"]).to_numpy(), stretches["shard"].to_numpy(), (stretches["shift"] - before).to_numpy()

    @F.pandas_udf("shard int, slot long")
    def dealt(place: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(until, place, side="right")
        return pd.DataFrame({"shard": shard[at].astype(np.int32), "slot": place + shift[at]})

    return placed.select("row", dealt("place").alias("to")).select("row.*", "to.shard", "to.slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    sized = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
