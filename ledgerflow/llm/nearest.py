"""Approximate nearest neighbours: inverted lists scanned a few dimensions at a time.

Vectors are spread over lists by their nearest centre, and a query visits as many of the
nearest lists as a sample needs to reach the wanted recall.  Within a list, vectors are
rotated at random and stored in column blocks.  After such a rotation, the distance over
the first dimensions estimates the whole, so a test after each block abandons candidates
that are almost surely too far (Gao and Long, 2023).
Candidates that survive are measured exactly, in double precision on the original vectors.

Equal vectors are one entry with its smallest ids, as no others can be among the nearest;
equal queries are searched once.  Only the centres are fitted on a sample, of at most
``FIT_ROWS`` vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import slot, within_sample
from ledgerflow.session import materialize, scratch_path

FIT_ROWS = 20_000
MOST_LISTS = 4096
#: Share of the true neighbours that the visited lists should hold.
RECALL = 0.97
BLOCK_ROWS = 4096
QUERY_ROWS = 128
COLUMNS = 16
#: How many standard errors a candidate's estimate may lie above the bound.
CONFIDENCE = 3.0
KEY = ["key_a", "key_b"]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, ``vector`` as doubles, and a two-part key of its value.

    Leaves out vectors that are NULL, empty, zero or hold NULL or non-finite components, and
    those whose length is not the table's most common one, which have no distance to the rest.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common.n if common else 0))
    return rows.withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit(1), "vector")})


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Plain k-means on distinct sample vectors."""
    sample = np.unique(sample, axis=0)
    centres = np.random.default_rng(seed).permutation(sample)[: max(1, count)]
    for _ in range(rounds):
        nearest = nearest_centres(sample, centres, 1)[:, 0]
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each vector, in no fixed order."""
    distance = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argpartition(distance, min(count, len(centres)) - 1, axis=1)[:, :count]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class ScannedList:
    """One block of a list: original vectors, and their rotation in blocks of ``COLUMNS`` dimensions."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray):
        self.vectors, self.rotation = vectors, rotation
        turned = (vectors @ rotation).astype(np.float32)
        self.columns = [np.ascontiguousarray(turned[:, i : i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]

    def search(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector row, exact distance) of each query's ``count`` nearest, with all ties at the border."""
        width = queries.shape[1]
        start = min(len(self.vectors), 4 * count)
        asked, found = (x.ravel() for x in np.indices((len(queries), start)))
        distance = self.measure(queries, asked, found)
        if start < len(self.vectors):
            bound = np.partition(distance.reshape(-1, start), count - 1, axis=1)[:, count - 1] ** 2
            turned = (queries @ self.rotation).astype(np.float32)
            block, part = self.columns[0][start:], turned[:, :COLUMNS]
            partial = (block**2).sum(axis=1) + (part**2).sum(axis=1)[:, None] - 2 * part @ block.T
            seen = part.shape[1]
            query, row = np.nonzero(partial <= (bound * self.slack(seen, width))[:, None])
            partial, row = partial[query, row], row + start
            for block in self.columns[1:]:
                partial = partial + ((block[row] - turned[query, seen : seen + COLUMNS]) ** 2).sum(axis=1)
                seen += block.shape[1]
                near = partial <= bound[query] * self.slack(seen, width)
                query, row, partial = query[near], row[near], partial[near]
            asked, found = np.concatenate((asked, query)), np.concatenate((found, row))
            distance = np.concatenate((distance, self.measure(queries, query, row)))
        order = np.lexsort((distance, asked))
        asked, found, distance = asked[order], found[order], distance[order]
        begin = np.searchsorted(asked, np.arange(len(queries)))
        last = np.minimum(begin + count, np.append(begin[1:], len(asked))) - 1
        near = distance <= distance[last][asked]
        return asked[near], found[near], distance[near]

    @staticmethod
    def slack(seen: int, width: int) -> float:
        """The part of the squared bound that the first ``seen`` dimensions of a near vector almost surely keep to."""
        return (seen / width) * (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-3

    def measure(self, queries: np.ndarray, asked: np.ndarray, found: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[found] - queries[asked]) ** 2).sum(axis=1))


def needed_visits(sample: np.ndarray, centres: np.ndarray, count: int, recall: float) -> int:
    """How many lists a query must visit to meet ``recall`` of its neighbours, judged within the sample."""
    queries = sample[:: max(1, len(sample) // 200)]
    distance = (sample**2).sum(axis=1) - 2 * queries @ sample.T
    near = np.argpartition(distance, min(count, len(sample) - 1), axis=1)[:, : count + 1]
    home = nearest_centres(sample, centres, 1)[:, 0]
    order = np.argsort((centres**2).sum(axis=1) - 2 * queries @ centres.T, axis=1)
    place = np.argsort(order, axis=1)
    visited = np.take_along_axis(place, home[near], axis=1)
    return 1 + int(np.quantile(visited, recall, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other vectors of each query by Euclidean distance, as far as they are found.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` holds the vec_ids to search for.
    Returns query_id, rank (from 1; ties go to the smaller id), vec_id and score, the distance.
    Unusable vectors (see :func:`usable_vectors`) neither search nor are found.  Repeated rows count
    once.  A vec_id with several vectors is several candidates and searches with each of them.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "nearest")
    rows = usable_vectors(vectors)
    smallest = F.dense_rank().over(Window.partitionBy(*KEY).orderBy("vec_id"))
    entries = rows.withColumn("n", smallest).where(F.col("n") <= count + 1).groupBy(*KEY)
    entries = entries.agg(F.any_value("vector").alias("vector"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    entries = materialize(entries, f"{folder}/entries")

    total = entries.count()
    sample = entries.where(within_sample(total, FIT_ROWS, *KEY)).orderBy(slot(*KEY), *KEY).limit(FIT_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    sample = _matrix(sample) if len(sample) else np.zeros((1, 1))
    centres = fit_centres(sample, min(MOST_LISTS, int(np.sqrt(total)) // 2, len(sample) // 16))
    visits = needed_visits(sample, centres, count, recall)
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(sample.shape[1],) * 2))[0]

    def assign(visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = nearest_centres(_matrix(batch.column("vector")), centres, visits)
                    lists = pa.array(list(lists.astype(np.int32)), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "lists"])

        return run

    kinds = "key_a long, key_b long, vector array<double>, ids array<long>, lists array<int>"
    stored = entries.mapInArrow(assign(1), kinds).withColumn("list", F.col("lists")[0]).drop("lists")
    stored = materialize(stored, f"{folder}/lists")
    blocks = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("n_blocks"))
    stored = stored.join(blocks, "list").withColumn("block", F.pmod(F.col("key_a"), "n_blocks").cast("int"))

    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), *KEY).distinct()
    searched = entries.join(asked.select(*KEY).distinct(), KEY).mapInArrow(assign(visits), kinds)
    searched = searched.withColumn("list", F.explode("lists")).join(blocks, "list")
    searched = searched.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    columns = ["list", "block", "is_query", *KEY, "vector", "ids"]
    work = stored.withColumn("is_query", F.lit(0)).select(*columns)
    work = work.union(searched.withColumn("is_query", F.lit(1)).select(*columns))
    work = work.repartition("list", "block").sortWithinPartitions("list", "block", "is_query")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, scanned = None, [], None
        for batch in batches:
            marks = np.column_stack([batch.column(x).to_numpy() for x in ("list", "block", "is_query")])
            bounds = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if place != tuple(marks[start, :2]):
                    place, held, scanned = tuple(marks[start, :2]), [], None
                if not marks[start, 2]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if scanned is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    ids = table["ids"].to_pylist()
                    scanned = ScannedList(_matrix(table["vector"].combine_chunks()), rotation)
                for at in range(0, part.num_rows, QUERY_ROWS):
                    some = part.slice(at, QUERY_ROWS)
                    asked, rows, distance = scanned.search(_matrix(some.column("vector")), count + 1)
                    each = [len(ids[row]) for row in rows]
                    keys = [np.repeat(some.column(x).to_numpy()[asked], each) for x in KEY]
                    found = [i for row in rows for i in ids[row]]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, keys), pa.array(found, pa.int64()), pa.array(np.repeat(distance, each))],
                        [*KEY, "vec_id", "score"],
                    )

    found = work.mapInArrow(scan, "key_a long, key_b long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy(*KEY).orderBy("score", "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= count + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        asked.join(found, KEY)
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
