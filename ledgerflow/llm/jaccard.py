"""Link documents whose sets of word n-grams are nearly equal, and name the connected groups.

1. Documents with equal sets are folded into one, so exact copies cost nothing below.
2. Min-hash bands bring similar sets together in *families*.  Two sets at the lowest
   similarity that links (0.85) fail to meet with a probability below 1e-8.
3. Inside a family a signature tree finds the links: nodes hold the OR of their members'
   token bitmaps and the range of their sizes, and a dual traversal drops node pairs whose
   largest possible overlap is too small.  Pairs left are compared exactly, unless they are
   already connected.
4. A family too large for one task is cut into blocks.  Every block also gets the same few
   hubs, which connects most near copies at once; only documents outside the family's main
   group are then compared across blocks.

Groups are transitive, so one path of exact links per group is enough and the many
pairs within it are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.groups import sorted_groups, together
from ledgerflow.llm.membership import possible_members
from ledgerflow.llm.memory import release_memory
from ledgerflow.llm.spans import LOWER, TextBlock, mix, span_hashes, text_blocks, word_windows
from ledgerflow.operators.graph import DST, SRC, component_roots
from ledgerflow.session import materialize, remove_own_folder, scratch_path

BANDS = 40
BAND_ROWS = 6
BLOCK_DOCS = 1024
HUBS = 16
FANOUT = 8


def shingle_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """Each text's set of hashed word n-grams, sorted; with fewer words, the whole sequence is one."""
    starts, ends, first = block.words()
    hashes = span_hashes(block.running_hash(LOWER), starts, ends)
    windows, at = word_windows(hashes, first, size)
    bounds = np.searchsorted(at, first)
    for text in range(len(block)):
        words = hashes[first[text] : first[text + 1]]
        if 0 < len(words) < size:
            yield mix(np.array([int(np.sum(words * np.arange(3, 2 * len(words) + 3, 2, dtype=np.uint64))) & (2**64 - 1)], dtype=np.uint64) + np.uint64(len(words)))
        else:
            yield np.unique(windows[bounds[text] : bounds[text + 1]])


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[::2] | np.uint32(1), seeds[1::2]


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """One key per band; two sets share a band's key with probability similarity ** BAND_ROWS."""
    factor, shift = _permutations()
    lowest = np.full(len(factor), 2**32 - 1, dtype=np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(lowest, (short[at : at + 512, None] * factor + shift).min(axis=0), out=lowest)
    rows = lowest.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, k])
    return keys


def _summaries(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, two sums that name the set, and its band keys."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch.column(1)):
                counts, low, high, keys = [], [], [], []
                for tokens in shingle_sets(block, size):
                    counts.append(len(tokens))
                    low.append(tokens.sum(dtype=np.uint64))
                    high.append(mix(tokens).sum(dtype=np.uint64))
                    keys.append(band_keys(tokens).view(np.int64) if len(tokens) else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(counts, pa.int64()),
                        pa.array(np.array(low, dtype=np.uint64).view(np.int64)),
                        pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "keys"],
                )
        release_memory()

    schema = "doc_id long, n_shingles long, low long, high long, keys array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(summarize, schema)


def _with_tokens(members: DataFrame, size: int) -> DataFrame:
    """Replace ``text``, the last column, by ``tokens``: the packed, sorted shingle hashes."""
    names = members.columns[:-1]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch.column("text")):
                tokens = pa.array([x.tobytes() for x in shingle_sets(block, size)], pa.binary())
                kept = batch.slice(start, end - start).select(names)
                yield pa.RecordBatch.from_arrays([*kept.columns, tokens], [*names, "tokens"])
        release_memory()

    kinds = ", ".join(f"{name} {kind}" for name, kind in members.dtypes[:-1])
    return members.mapInArrow(tokenize, f"{kinds}, tokens binary")


class SignatureTree:
    """Sets in order of size under nodes of ``FANOUT``: OR of bitmaps, range of sizes, most tokens hidden by shared bits."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets], dtype=np.int64)
        bits = 1 << int(np.clip(4 * self.sizes.max(), 1 << 10, 1 << 15) - 1).bit_length()
        flags = np.zeros((len(sets), bits), dtype=bool)
        for i, tokens in enumerate(sets):
            flags[i, (tokens & np.uint64(bits - 1)).astype(np.int64)] = True
        hidden = self.sizes - flags.sum(axis=1)
        bitmap = np.packbits(flags, axis=1).view(np.uint64)
        self.levels = [(bitmap, self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bitmap, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(hidden, at),
                )
            )

    def similar(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (left < right) that may reach the similarity, most promising first."""
        left = right = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bitmap, low, high, hidden = self.levels[depth]
            if depth < len(self.levels) - 1:
                child = np.arange(FANOUT)
                left, right = (
                    np.repeat(left, FANOUT**2) * FANOUT + np.tile(np.repeat(child, FANOUT), len(left)),
                    np.repeat(right, FANOUT**2) * FANOUT + np.tile(child, len(right) * FANOUT),
                )
                inside = (left < len(low)) & (right < len(low)) & (left <= right)
                left, right = left[inside], right[inside]
            overlap = np.concatenate(
                [np.bitwise_count(bitmap[left[i : i + 4096]] & bitmap[right[i : i + 4096]]).sum(axis=1) for i in range(0, len(left), 4096)]
                or [np.zeros(0)]
            ).astype(np.int64)
            overlap = np.minimum(overlap + np.minimum(hidden[left], hidden[right]), np.minimum(high[left], high[right]))
            keep = (100 + percent) * overlap >= percent * (low[left] + low[right])
            left, right, overlap = left[keep], right[keep], overlap[keep]
        apart = left < right
        left, right, overlap = left[apart], right[apart], overlap[apart]
        order = np.argsort(-overlap / (self.sizes[left] + self.sizes[right]), kind="stable")
        return left[order], right[order]


def spanning_links(sets: list[np.ndarray], percent: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Exact links that connect all linked sets, one path per connected group.

    Members of the same ``groups`` are known to be connected already.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    if groups is not None:
        _, first, inverse = np.unique(groups, return_index=True, return_inverse=True)
        root = first[inverse]
    links = []
    tree = SignatureTree([sets[i] for i in order])
    for a, b in zip(*(order[x].tolist() for x in tree.similar(percent))):
        x, y = find(a), find(b)
        if x == y:
            continue
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            root[max(x, y)] = min(x, y)
            links.append((a, b))
    return links


def _links(members: DataFrame, percent: int, *keys: str) -> DataFrame:
    """Links within each group of ``members`` (doc_id, tokens, ``known`` group or NULL), as graph edges."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, *keys):
            ids = group.column("doc_id").to_numpy()  # an id may have several texts, and a hub may also stand in the block
            sets = [np.frombuffer(tokens.as_py(), dtype=np.uint64) for tokens in group.column("tokens")]
            found = spanning_links(sets, percent, group.column("known").to_numpy()) if len(sets) > 1 else []
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b]))], [SRC, DST]
                )

    return together(members, *keys).mapInArrow(link, f"{SRC} long, {DST} long")


def linked_groups(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per document: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are runs without ASCII white space, with A-Z lower-cased.  Two documents link when
    their sets of ``size``-word shingles share at least ``percent`` % of their union.  A
    document without words has no shingles and links with nothing, like one whose text is
    NULL.  Rows that share a doc_id are one vertex; a NULL doc_id gets a NULL component.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "jaccard")
    sets = materialize(_summaries(documents, size), f"{folder}/sets")
    named = ["n_shingles", "low", "high"]
    distinct = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy(*named)
    distinct = materialize(
        distinct.agg(F.min("doc_id").alias("first_id"), F.min_by("keys", "doc_id").alias("keys")), f"{folder}/distinct"
    )

    keyed = distinct.select("first_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("first_id").alias(DST), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keyed.join(shared, "key").where(F.col("first_id") > F.col(DST)).select(F.col("first_id").alias(SRC), DST)
    edges = materialize(met.distinct(), f"{folder}/met")
    roots = component_roots(edges)
    member = roots.select(F.col(SRC).alias("doc_id"), F.col(DST).alias("family"))
    member = member.union(roots.select(F.col(DST), F.col(DST)).distinct())
    counts = member.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("n_blocks"))
    member = member.join(counts, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))

    member = materialize(member, f"{folder}/families")
    texts = possible_members(documents, member).join(member, "doc_id").select("doc_id", "family", "n_blocks", "block", "text")
    texts = materialize(texts, f"{folder}/texts")  # so that no task needs Python workers for two steps
    members = materialize(_with_tokens(texts, size), f"{folder}/members").withColumn("known", F.col("doc_id"))
    split = members.where("n_blocks > 1")
    hubs = split.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("n_blocks") * (BLOCK_DOCS // HUBS)) == 0)
    hubs = hubs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    links = materialize(_links(members.unionByName(hubs), percent, "family", "block"), f"{folder}/links")

    if not split.isEmpty():
        links = links.union(_links_across(split, component_roots(links), percent))
        links = materialize(links, f"{folder}/all-links")

    for name in ("met", "families", "texts", "members"):  # the links are stored, so nothing reads these tables again
        remove_own_folder(spark, f"{folder}/{name}")
    links = links.union(_same_document(sets, distinct, named))
    groups = component_roots(links).select(F.col(SRC).alias("first_id"), F.col(DST).alias("root"))
    grouped = distinct.join(groups, "first_id", "left").select(*named, F.coalesce("root", "first_id").alias("component_id"))
    return sets.join(grouped, named, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _same_document(sets: DataFrame, distinct: DataFrame, named: list[str]) -> DataFrame:
    """Links between the different sets of rows that share a doc_id."""
    full = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    several = full.groupBy("doc_id").agg(*[F.min(c).alias(f"least_{c}") for c in named], *[F.max(c).alias(f"most_{c}") for c in named])
    differ = " or ".join(f"least_{c} != most_{c}" for c in named)
    held = full.join(several.where(differ).select("doc_id"), "doc_id").join(distinct.select(*named, "first_id"), named)
    least = held.groupBy("doc_id").agg(F.min("first_id").alias(DST))
    return held.join(least, "doc_id").where(F.col("first_id") > F.col(DST)).select(F.col("first_id").alias(SRC), DST).distinct()


def _links_across(split: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between blocks of large families that the hubs did not already connect.

    The largest connected group of a family stays where it is; all other members visit every
    block, in portions of bounded size.
    """
    known = roots.select(F.col(SRC).alias("doc_id"), F.col(DST).alias("root"))
    grouped = split.drop("known").join(known, "doc_id", "left").withColumn("known", F.coalesce("root", "doc_id")).drop("root")
    sizes = grouped.groupBy("family", "known").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("known", F.struct("n", "known")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    main = main.where(F.col("all") > F.col("most"))
    portions = F.ceil((F.col("all") - F.col("most")) / BLOCK_DOCS).cast("int")
    open_rows = grouped.join(main.select("family", "main", portions.alias("portions")), "family")
    columns = ["doc_id", "tokens", "known", "family", "block", "portion"]
    at_home = open_rows.withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    visitors = (
        open_rows.where(F.col("known") != F.col("main"))
        .withColumn("portion", F.pmod(F.xxhash64(F.lit(2), "doc_id"), "portions").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    )
    return _links(at_home.select(*columns).union(visitors.select(*columns)), percent, "family", "block", "portion")


def near_copies(documents: DataFrame) -> DataFrame:
    """Documents that are near copies (five words, similarity 0.8) of one with a smaller doc_id, the ``component_id``."""
    groups = linked_groups(documents, size=5, percent=80)
    return groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id", "component_id").distinct()


def one_per_group(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id."""
    return documents.join(near_copies(documents), "doc_id", "left_anti")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 %."""
    return linked_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
