"""Quality rules judged together: an isolation forest on each document's rule statistics.

Fixed rules first reject documents that are too short or mostly repeat themselves.  The
rest are scored by an isolation forest (Liu, Ting and Zhou, 2008): random splits isolate
unusual documents after few steps, so a short mean path marks an anomaly.  The path
length at which a document is rejected comes from labelled documents.

Statistics, scores and verdicts cover every document.  Only the model is fitted on a
sample: at most ``FIT_ROWS`` labelled documents, the ones with the smallest hashed ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.memory import in_slices
from ledgerflow.llm.sampling import slot, within_sample
from ledgerflow.llm.spans import count_per_text, mix, span_hashes, text_blocks, word_windows
from ledgerflow.session import materialize, scratch_path

FIT_ROWS = 20_000
TREES = 100
TREE_ROWS = 256
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: At most this share of the labelled good documents may be rejected by the forest.
GOOD_LOSS = 0.005
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _statistics(column: pa.Array) -> dict[str, np.ndarray]:
    parts: dict[str, list[np.ndarray]] = {name: [] for name in STATISTICS}
    for _, _, block in text_blocks(column):
        starts, ends, first = block.words()
        bounds = block.offsets
        # A code point has one byte that is not a continuation byte.
        points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int64)))
        parts["n_words"].append(np.diff(first))
        parts["word_chars"].append(count_per_text(first, points[ends] - points[starts]))
        parts["n_symbols"].append(count_per_text(bounds, _SYMBOLS[block.data]))

        sums = block.running_hash()
        line_start, line_end, line_first = block.lines()
        worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
        text_of = np.repeat(np.arange(len(block)), np.diff(line_first))
        keys = mix(span_hashes(sums, line_start, line_end) + text_of.astype(np.uint64))[worded]
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(worded), dtype=bool)
        again[np.flatnonzero(worded)[order[1:][keys[order[1:]] == keys[order[:-1]]]]] = True
        parts["n_dup_lines"].append(count_per_text(line_first, again))

        windows, at = word_windows(span_hashes(sums, starts, ends), first, REPEAT_WINDOW)
        text_of = np.searchsorted(first, at, side="right")
        keys = mix(windows + text_of.astype(np.uint64))
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        repeated = at[np.unique(np.concatenate((order[same], order[same + 1])))]
        edges = np.zeros(len(starts) + 1, dtype=np.int64)
        edges[repeated] += 1
        np.subtract.at(edges, repeated + REPEAT_WINDOW, 1)
        parts["n_repeat_words"].append(count_per_text(first, np.cumsum(edges[:-1]) > 0))
    return {k: np.concatenate(v) if v else np.zeros(0, dtype=np.int64) for k, v in parts.items()}


def rule_statistics(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id and the rule statistics, as longs.

    Words are runs without ASCII white space.  ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal
    an earlier line of the text, and ``n_repeat_words`` the words inside 8-word windows that
    occur twice or more in the text.  A NULL text has all zero.
    """

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = _statistics(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(found[k], pa.int64()) for k in STATISTICS)], ["doc_id", *STATISTICS]
        )

    schema = "doc_id long, " + ", ".join(f"{k} long" for k in STATISTICS)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(in_slices, measure), schema)


def rates(stats: dict[str, np.ndarray]) -> np.ndarray:
    """The rule statistics as rates, so that long documents are not odd for their length.

    Symbols per word (logarithm), word length, and repeated lines and words per word.  The word length is
    drawn towards 5 by 50 imagined words, so that short documents are not odd for a few long words.
    """
    words = np.maximum(stats["n_words"], 1)
    symbols, length = np.log1p(1000 * stats["n_symbols"] / words), (stats["word_chars"] + 5 * 50) / (words + 50)
    return np.column_stack([symbols, length, stats["n_dup_lines"] / words, stats["n_repeat_words"] / words])


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among n random keys."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n - 1)


class IsolationForest:
    """Random trees over ``rows``; :meth:`path_length` is the mean depth at which a row is isolated."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.depth = int(np.ceil(np.log2(max(2, min(tree_rows, len(rows))))))
        self.trees = []
        for _ in range(trees if len(rows) else 0):
            nodes: list[list[float]] = []
            self._grow(rows[random.permutation(len(rows))[:tree_rows]], 0, nodes, random)
            self.trees.append(np.array(nodes))

    def _grow(self, rows: np.ndarray, depth: int, nodes: list[list[float]], random: np.random.Generator) -> int:
        """Append this subtree's nodes as [feature or -1, split or path length, left, right]; return its place."""
        place = len(nodes)
        nodes.append([-1, depth + float(_expected_path(len(rows))), place, place])
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth < self.depth and len(varied):
            feature = int(random.choice(varied))
            split = random.uniform(low[feature], high[feature])
            left = rows[:, feature] <= split
            nodes[place] = [feature, split, *(self._grow(rows[x], depth + 1, nodes, random) for x in (left, ~left))]
        return place

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                feature = tree[at, 0].astype(np.int64)
                goes_left = rows[np.arange(len(rows)), np.maximum(feature, 0)] <= tree[at, 1]
                at = np.where(feature < 0, at, np.where(goes_left, tree[at, 2], tree[at, 3]).astype(np.int64))
            total += tree[at, 1]
        return total / max(1, len(self.trees))


def calibrated_threshold(paths: np.ndarray, good: np.ndarray, good_loss: float = GOOD_LOSS) -> float:
    """The path length below which documents are rejected.

    Among cuts that lose at most ``good_loss`` of the good rows, the one that separates good
    from bad best (share of bad caught minus share of good lost); 0, which rejects nothing,
    where either class is missing or no cut helps.
    """
    if not good.any() or good.all():
        return 0.0
    cuts = np.unique(paths)
    caught = np.searchsorted(np.sort(paths[~good]), cuts) / (~good).sum()
    lost = np.searchsorted(np.sort(paths[good]), cuts) / good.sum()
    gain = np.where(lost <= good_loss, caught - lost, -1.0)
    best = int(np.argmax(gain))
    return float(cuts[best - 1] + cuts[best]) / 2 if gain[best] > 0 else 0.0


def _fails_fixed_rules(n_words, n_repeat_words):
    """Whether a document is too short or mostly repeats itself, for columns or arrays."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _with_fixed_rules(stats: DataFrame) -> DataFrame:
    return stats.withColumn("base_failed", _fails_fixed_rules(F.col("n_words"), F.col("n_repeat_words")))


class QualityModel:
    """An isolation forest over how far each rate lies outside the range of the good rows, and where it rejects.

    Within that range no value is odd: many good documents hold one repeated line, which would isolate
    them as fast as junk.  The range is widened by a tenth on both sides.
    """

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        inside = rows[good] if good.any() else np.zeros((1, rows.shape[1]))
        margin = (inside.max(axis=0) - inside.min(axis=0)) / 10
        self.low, self.high = inside.min(axis=0) - margin, inside.max(axis=0) + margin
        self.forest = IsolationForest(self._outside(rows))
        self.threshold = calibrated_threshold(self.forest.path_length(self._outside(rows)), good)

    def _outside(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.clip(rows, self.low, self.high)

    def path_length(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.path_length(self._outside(rates(stats)))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """The model of at most ``fit_rows`` labelled documents that pass the fixed rules."""
    usable = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = documents.select("doc_id").join(usable, "doc_id").count()
    chosen = documents.select("doc_id", "text").where(within_sample(total, fit_rows, "doc_id")).join(usable, "doc_id")
    judged = _with_fixed_rules(rule_statistics(chosen.select("doc_id", "text"))).where(~F.col("base_failed"))
    sample = judged.join(usable, "doc_id").orderBy(slot("doc_id"), "doc_id").limit(fit_rows).toPandas()
    return QualityModel(rates({k: sample[k].to_numpy(dtype=np.int64) for k in STATISTICS}), sample["quality"].to_numpy() == 1)


def judge_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Statistics and verdict per document: doc_id, the statistics, ``base_failed``, ``path_length`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with another value or NULL are
    ignored).  Without usable labels only the fixed rules decide.  Documents may repeat; each row
    is judged on its own.
    """
    spark = documents.sparkSession
    judged = _with_fixed_rules(materialize(rule_statistics(documents), scratch_path(spark, "quality")))
    model = fit_quality(documents, labels, fit_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in STATISTICS}
            paths = model.path_length(found)
            passed = ~batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(paths, pa.float64()), pa.array(passed & (paths >= model.threshold))],
                [*batch.schema.names, "path_length", "kept"],
            )

    kinds = ", ".join(f"{name} {kind}" for name, kind in judged.dtypes)
    return judged.mapInArrow(score, f"{kinds}, path_length double, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules and the forest keep, with their columns.

    Each row is judged by its own text, also if it has no doc_id or shares it with others.
    """
    model = fit_quality(documents, labels)

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = _statistics(batch.column("text").cast(pa.string()))
        passed = ~_fails_fixed_rules(found["n_words"], found["n_repeat_words"])
        yield batch.filter(pa.array(passed & (model.path_length(found) >= model.threshold)))

    return documents.mapInArrow(partial(in_slices, keep), documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the quality verdict of every document."""
    return judge_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
