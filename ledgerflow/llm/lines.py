"""Find lines that recur across documents, also with some of their words changed, added or left out.

Partition-based edit join (Li, Deng, Wang and Feng, 2011) over words.  The longer a line, the more edits
it may have: one for every 40 words, between 1 and 5.  Two lines within k edits share one of k + 1 segments
exactly, at nearly the same place.  So every distinct line indexes its own segments, and probes
those that a line of its length, or of a few words less, would share with it.  Lines that meet are
verified with a banded, bit-parallel edit distance.

Some segments stand in very many lines.  There the pairs are never listed.  Two lines are within one
edit exactly if they agree once a word is struck from one or both, so each such line is grouped under
its struck forms instead: first without whole blocks of words, then, where another line agrees, without
single words of the block.  With more edits than one, such a line is first compared with the commonest
line of a segment they share, which links most variants of a text.  Lines that are still apart meet by
classes of words: k edits change the words of at most 2 k classes, so of 2 k + 1 one is left as it was.
Linked lines form classes.  A class is boilerplate if it repeats enough words: its length times the
documents after the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.jaccard import near_copies
from ledgerflow.llm.membership import possible_members
from ledgerflow.llm.memory import release_memory
from ledgerflow.llm.spans import TextBlock, mix, powers, span_hashes, text_blocks
from ledgerflow.operators.graph import DST, SRC, component_roots
from ledgerflow.session import materialize, remove_own_folder, scratch_path

#: A line may have one edit for every so many words, at least 1 and at most ``MOST_EDITS``.
WORDS_PER_EDIT = 40
MOST_EDITS = 5
#: Shorter lines recur only when equal: one word is too much of them.
LEAST_WORDS = 8
#: A class of lines is boilerplate if its words, times the documents after the first, reach this number:
#: 50 words in the second document, 10 words in the sixth, a single word in the fifty-first.
REPEATED_WORDS = 50
#: Segments in more distinct lines than this are resolved by struck forms, not by pairs.
PAIRED_LINES = 16
#: Blocks of words that are left out in turn, to find where single words need to be struck.
BLOCKS = 8
#: Lines whose forms are sent on together.
FORMED_LINES = 1024
#: Lines of a group that are paired with the rest of it in one portion.
PORTION_LINES = 1000
VERIFIED_PAIRS = 4096
COMPARED_PAIRS = 256


def _running(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sum over word hashes, to hash any run of words."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(max(1, len(hashes)))[0], out=sums[1:])
    return sums, powers(len(hashes) + 1)[1]


def _run_hash(running: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums, inverse = running
    return (sums[end] - sums[start]) * inverse[start]


class WordLines:
    """The lines with words of a block of texts: text, number in the text (from 1), first and last word, and hashes."""

    def __init__(self, block: TextBlock):
        starts, ends, _ = block.words()
        self.hashes = span_hashes(block.running_hash(), starts, ends)
        line_start, line_end, first = block.lines()
        begin, end = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
        text = np.repeat(np.arange(len(block)), np.diff(first))
        worded = end > begin
        self.begin, self.end, self.text = begin[worded], end[worded], text[worded]
        self.number = (np.arange(len(text)) - first[text] + 1)[worded]
        self.running = _running(self.hashes)
        self.key = mix(_run_hash(self.running, self.begin, self.end) + (self.end - self.begin).astype(np.uint64))

    def segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All segment keys: the line of each, the key, and whether it is one of the line's own segments.

        A key names a line length, a segment and its words.  A line that is ``longer`` than another by some
        words looks for the other's segments wherever so many edits could have moved them.
        """
        size = self.end - self.begin
        rows, keys, own = [], [], []
        for longer in range(MOST_EDITS + 1):
            edits = np.where(size - longer >= LEAST_WORDS, allowed_edits(size - longer), -1)
            for k in range(max(1, longer), MOST_EDITS + 1):
                some = np.flatnonzero(edits == k)
                length = size[some] - longer
                for i in range(k + 1) if len(some) else ():
                    first, last = i * length // (k + 1), (i + 1) * length // (k + 1)
                    for moved in range(max(-i, longer - k + i), min(i, longer + k - i) + 1):
                        words = _run_hash(self.running, self.begin[some] + first + moved, self.begin[some] + last + moved)
                        rows.append(some)
                        keys.append(mix(words + (length * (MOST_EDITS + 1) + i).astype(np.uint64)))
                        own.append(np.full(len(some), longer == 0 and moved == 0))
        if not rows:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
        return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


def allowed_edits(n_words: np.ndarray) -> np.ndarray:
    """How many edits turn a line of so many words into another one of its class, the shorter of two lines deciding."""
    return np.clip(n_words // WORDS_PER_EDIT, 1, MOST_EDITS)


def _line_table(documents: DataFrame) -> DataFrame:
    """One row per line with words: doc_id, line number, key and number of its words, and segment keys (none if it is short)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch.column(1)):
                lines = WordLines(block)
                n_words = lines.end - lines.begin
                rows, keys, own = lines.segments()
                order = np.argsort(rows, kind="stable")
                ends = pa.array(np.searchsorted(rows[order], np.arange(len(n_words) + 1)).astype(np.int32))
                fields = [pa.array(keys[order].view(np.int64)), pa.array(own[order])]
                segments = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["segment", "own"]))
                ids = batch.column(0).slice(start, end - start).take(pa.array(lines.text))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(lines.number.astype(np.int32)), pa.array(lines.key.view(np.int64)),
                        pa.array(n_words.astype(np.int32)), segments,
                    ],
                    ["doc_id", "line_no", "line", "n_words", "segments"],
                )
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, line_no int, line long, n_words int, segments array<struct<segment: long, own: boolean>>"
    )


def _line_words(documents: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """The word hashes of some lines, given by the document and number of one occurrence."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch.column("text")):
                lines = WordLines(block)
                bounds = np.searchsorted(lines.text, np.arange(len(block) + 1))
                keys, words = [], []
                for text, numbers in enumerate(batch.column("numbers").slice(start, end - start).to_pylist()):
                    rows = bounds[text] + np.searchsorted(lines.number[bounds[text] : bounds[text + 1]], sorted(set(numbers)))
                    keys += lines.key[rows].view(np.int64).tolist()
                    words += [lines.hashes[lines.begin[i] : lines.end[i]].view(np.int64) for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(words, pa.list_(pa.int64()))], ["line", "words"])
        release_memory()

    places = wanted.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list("at.line_no").alias("numbers"))
    places = materialize(places, f"{folder}/places")
    texts = possible_members(documents, places).join(places, "doc_id").select("text", "numbers")
    # Stored in between, like all tables below that Python has made and Python reads: a task that
    # runs several such steps at once needs as many workers.
    texts = materialize(texts, f"{folder}/texts")
    return texts.mapInArrow(read, "line long, words array<long>").dropDuplicates(["line"])


def within_edits(left: list[np.ndarray], right: list[np.ndarray], limit: int) -> np.ndarray:
    """For each pair of word sequences, whether at most ``limit`` edits turn one into the other.

    Works on the band of ``2 * limit + 1`` diagonals around the main one, as bits of one register
    per number of edits, for all pairs at once.
    """
    size_a = np.array([len(x) for x in left], dtype=np.int64)
    size_b = np.array([len(x) for x in right], dtype=np.int64)
    rows, width = int(size_a.max(initial=0)), 2 * limit + 1
    a = np.zeros((len(left), rows), dtype=np.int64)
    b = np.zeros((len(left), rows + 2 * limit + 1), dtype=np.int64)
    for i, (x, y) in enumerate(zip(left, right)):
        a[i, : len(x)] = x
        b[i, limit : limit + min(len(y), rows + limit + 1)] = y[: rows + limit + 1]
    full = (1 << width) - 1
    # Bit d: the first words of a match d - limit more words of b, within e edits.
    reach = [np.full(len(left), sum(1 << (limit + d) for d in range(e + 1)), dtype=np.int64) for e in range(limit + 1)]
    final = [x.copy() for x in reach]
    for i in range(rows):
        same = np.zeros(len(left), dtype=np.int64)
        for d in range(width):
            place = i + d - limit
            same |= ((a[:, i] == b[:, i + d]) & (place >= 0) & (place < size_b)).astype(np.int64) << d
        before = reach
        reach = [before[0] & same]
        for e in range(1, limit + 1):
            # replaced, left out of b, or added in b
            reach.append((before[e] & same) | before[e - 1] | (before[e - 1] >> 1) | ((reach[e - 1] << 1) & full))
        for e in range(limit + 1):
            final[e] = np.where(i < size_a, reach[e], final[e])
    shift = size_b - size_a + limit
    inside = (shift >= 0) & (shift < width)
    return inside & ((final[limit] >> np.clip(shift, 0, width)) & 1 == 1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, none of them empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _verified(pairs: DataFrame) -> DataFrame:
    """Keep the pairs (two lines with their words) that are within the edit limit."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, VERIFIED_PAIRS):
            words = [[x.values.to_numpy() for x in part.column(k)] for k in ("words_a", "words_b")]
            shorter = np.minimum(*([len(x) for x in side] for side in words))
            near = np.zeros(len(shorter), dtype=bool)
            for limit in range(1, MOST_EDITS + 1):
                # In order of length, so that one long line doesn't widen the table of all pairs.
                alike = np.flatnonzero(allowed_edits(shorter) == limit)
                alike = alike[np.argsort(shorter[alike], kind="stable")]
                for some in np.array_split(alike, -(-len(alike) // COMPARED_PAIRS) or 1):
                    near[some] = within_edits(*([side[i] for i in some] for side in words), limit)
            yield part.select([SRC, DST]).filter(pa.array(near))

    return pairs.select(SRC, DST, "words_a", "words_b").mapInArrow(verify, f"{SRC} long, {DST} long")


def _bounds(size: int) -> np.ndarray:
    """Where the blocks of a line of ``size`` words begin, and its end."""
    return np.arange(BLOCKS + 1) * size // BLOCKS


def _open_blocks(lines: DataFrame, folder: str) -> DataFrame:
    """The lines (line, words) that agree with another one outside a block of words, with the blocks as bits of ``roles``.

    Bits from 0 on: blocks that differ from a line of the same length; from ``BLOCKS`` on: blocks
    in which a shorter line may lack a word; bit ``2 * BLOCKS``: a longer line may have one more.
    """

    def leave_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles = np.arange(2 * BLOCKS, dtype=np.int32)
        for batch in _slices(batches, FORMED_LINES):
            found = []
            for words in batch.column(1):
                (sums, inverse), size = _running(words.values.to_numpy().view(np.uint64)), len(words)
                forms = []
                for longer in (0, 1):
                    bounds = _bounds(size - longer)
                    start, end = bounds[:-1], bounds[1:] + longer
                    rest = sums[start] + (sums[size] - sums[end]) * inverse[end - start]
                    forms.append(mix(mix(rest) + ((size - longer) * BLOCKS + np.arange(BLOCKS)).astype(np.uint64)))
                found += forms
            lines = np.repeat(batch.column(0).to_numpy(), len(roles))
            forms = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(lines), forms, pa.array(np.tile(roles, batch.num_rows))], ["line", "form", "role"])

    forms = materialize(lines.select("line", "words").mapInArrow(leave_out, "line long, form long, role int"), f"{folder}/left-out")
    own = F.col("role") < BLOCKS
    counts = forms.groupBy("form").agg(F.count(F.lit(1)).alias("n"), F.count_if(own).alias("n_own")).where("n > 1 and n_own > 0")
    differs = F.when(~own | (F.col("n_own") > 1), F.expr("shiftleft(1, role)")).otherwise(0)
    meets_longer = F.when(own & (F.col("n") > F.col("n_own")), 1 << 2 * BLOCKS).otherwise(0)
    roles = forms.join(counts, "form").groupBy("line").agg(F.bit_or(differs.bitwiseOR(meets_longer)).alias("roles"))
    return lines.join(roles, "line")


def _struck_links(lines: DataFrame, folder: str) -> DataFrame:
    """Links among lines (line, words) by striking one word: the smallest line of each group stands for it.

    Lines of one length are one replacement apart if they agree without the word at the same
    place; a line is one word longer than another if striking a word gives the other.  Words
    are struck only in blocks outside which another line agrees.
    """

    def strike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, FORMED_LINES):
            keys, kinds, counts = [], [], []
            for words, roles in zip(batch.column(1), batch.column(2).to_pylist()):
                (sums, inverse), size = _running(words.values.to_numpy().view(np.uint64)), len(words)
                at = np.arange(size)
                # The words before the struck one, then those after it, moved up by one place.
                struck = sums[at] + (sums[size] - sums[at + 1]) * inverse[1]
                wanted = np.zeros((2, size), dtype=bool)
                for longer in (0, 1):
                    bounds = _bounds(size - longer)
                    for k in range(BLOCKS):
                        if roles >> (longer * BLOCKS + k) & 1:
                            wanted[longer, bounds[k] : bounds[k + 1] + longer] = True
                placed, anywhere = wanted
                whole = sums[size:] if roles >> 2 * BLOCKS else sums[:0]
                parts = mix(struck[placed]) + at[placed].astype(np.uint64), struck[anywhere], whole
                kinds.append(np.repeat([2, 0, 1], [len(x) for x in parts]).astype(np.int32))
                keys += parts
                counts.append(len(kinds[-1]))
            forms = pa.array(mix(np.concatenate(keys)).view(np.int64))
            lines = pa.array(np.repeat(batch.column(0).to_numpy(), counts))
            yield pa.RecordBatch.from_arrays([lines, forms, pa.array(np.concatenate(kinds))], ["line", "form", "kind"])

    # kind 2: struck at a known place; kind 1: the whole line; kind 0: struck anywhere, to meet a whole line
    opened = materialize(_open_blocks(lines, folder).select("line", "words", "roles"), f"{folder}/open")
    forms = materialize(opened.mapInArrow(strike, "line long, form long, kind int"), f"{folder}/struck")
    centre = F.when(F.max("kind") == 2, F.min("line")).otherwise(F.min(F.when(F.col("kind") == 1, F.col("line"))))
    centres = forms.groupBy("form").agg(centre.alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1 and centre is not null")
    met = forms.join(centres, "form").where(F.col("line") != F.col("centre"))
    return met.select(F.greatest("line", "centre").alias(SRC), F.least("line", "centre").alias(DST)).distinct()


def word_class_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line by classes of its words, and the edit limit each one is for.

    An edit takes a word from one class and adds one to another at most, so lines within k edits have
    the same words in the same order in one of 2 k + 1 classes.  The shorter line decides the limit, so
    a line also has keys for the limit of lines a few words shorter.
    """
    keys, limits = [], []
    for limit in np.unique(allowed_edits(len(words) - np.arange(MOST_EDITS + 1))):
        if limit > 1:
            classes = (mix(words) % np.uint64(2 * limit + 1)).astype(np.int64)
            order = np.argsort(classes, kind="stable")
            bounds = np.searchsorted(classes[order], np.arange(2 * limit + 2))
            hashes = _run_hash(_running(words[order]), bounds[:-1], bounds[1:])
            keys.append(mix(mix(hashes) + np.arange(2 * limit + 1).astype(np.uint64) + np.uint64(limit << 8)))
            limits.append(np.full(2 * limit + 1, limit, dtype=np.int32))
    return np.concatenate(keys), np.concatenate(limits)


def _links_apart(lines: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """Links among long lines (line, words) that ``roots`` (src, dst), the classes found so far, do not join yet.

    In a group of lines that share a key, the largest class stays as it is; all others are compared with the
    whole group, in portions of bounded size.  Each line has a sketch of 64 bits, which tell whether the number of its
    words with a certain hash is odd.  An edit changes two of them at most, so most pairs end there.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, FORMED_LINES):
            found, sketches = [], []
            for words in batch.column(1):
                hashes = words.values.to_numpy().view(np.uint64)
                found.append(word_class_keys(hashes))
                sketches.append(np.bitwise_xor.reduce(np.uint64(1) << (mix(hashes) >> np.uint64(58))))
            counts = [len(keys) for keys, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(batch.column(0).to_numpy(), counts)),
                    pa.array(np.concatenate([keys for keys, _ in found]).view(np.int64)),
                    pa.array(np.concatenate([limits for _, limits in found])),
                    pa.array(np.repeat(np.array(sketches, dtype=np.uint64), counts).view(np.int64)),
                ],
                ["line", "key", "edits", "sketch"],
            )

    keyed = materialize(lines.select("line", "words").mapInArrow(read, "line long, key long, edits int, sketch long"), f"{folder}/keyed")
    keyed = keyed.join(roots.select(F.col(SRC).alias("line"), F.col(DST).alias("root")), "line", "left")
    keyed = keyed.withColumn("root", F.coalesce("root", "line"))
    sizes = keyed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("n_others"))
    portions = F.ceil(F.col("n_others") / PORTION_LINES).cast("int")
    groups = groups.where("n_others > 0").select("key", "main", portions.alias("portions"))
    apart = materialize(keyed.join(groups, "key"), f"{folder}/apart")
    others = apart.where("root != main").withColumn("portion", F.pmod(F.xxhash64("line"), "portions").cast("int"))
    everyone = apart.withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    met = everyone.alias("a").join(others.alias("b"), ["key", "portion"])
    met = met.where("a.root != b.root and bit_count(a.sketch ^ b.sketch) <= 2 * a.edits")
    pairs = met.select(F.greatest("a.line", "b.line").alias(SRC), F.least("a.line", "b.line").alias(DST)).distinct()
    return _verified(_with_words(materialize(pairs, f"{folder}/pairs-apart"), lines))


def _with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs of lines with the words of both."""
    pairs = pairs.join(words.select(F.col("line").alias(SRC), F.col("words").alias("words_a")), SRC)
    return pairs.join(words.select(F.col("line").alias(DST), F.col("words").alias("words_b")), DST)


def line_links(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links between distinct lines (line, ``at``: one occurrence, segments, ``n``: occurrences), as graph edges."""
    folder = scratch_path(documents.sparkSession, "line-links")
    keyed = distinct.select("line", F.inline("segments"))  # many rows, so they carry nothing else
    counts = keyed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_lines"), F.max("own").alias("is_own"))
    met = materialize(keyed.join(counts.where("n_lines > 1 and is_own").drop("is_own"), "segment"), f"{folder}/met")
    known = distinct.drop("segments").join(met.select("line").distinct(), "line")
    known = materialize(known, f"{folder}/known")

    words = materialize(_line_words(documents, known, folder), f"{folder}/words")
    few, many = met.where(F.col("n_lines") <= PAIRED_LINES), met.where(F.col("n_lines") > PAIRED_LINES)
    varied = many.join(known.where(F.col("n_words") >= 2 * WORDS_PER_EDIT).select("line", "n"), "line")
    commonest = varied.groupBy("segment").agg(F.max(F.struct("n", "line")).alias("most"))
    variants = varied.join(materialize(commonest, f"{folder}/commonest"), "segment").select("line", "most.line")
    own = few.where("own").select("segment", F.col("line").alias("a"))
    pairs = own.join(few.select("segment", F.col("line").alias("b")), "segment").select("a", "b")
    pairs = pairs.union(variants).where("a != b")
    pairs = pairs.select(F.greatest("a", "b").alias(SRC), F.least("a", "b").alias(DST)).distinct()
    near = materialize(_verified(_with_words(pairs, words)), f"{folder}/near")
    crowded = materialize(words.join(many.select("line").distinct(), "line"), f"{folder}/many")
    links = near.union(_struck_links(crowded, folder)).distinct()
    crowded = crowded.where(F.size("words") >= 2 * WORDS_PER_EDIT)
    if not crowded.isEmpty():
        roots = component_roots(materialize(links, f"{folder}/linked"))
        links = roots.union(_links_apart(crowded, roots, folder))
    links = materialize(links, scratch_path(documents.sparkSession, "line-links-found"))
    remove_own_folder(documents.sparkSession, folder)  # the links are stored, so nothing reads these tables again
    return links


def repeated_lines(documents: DataFrame, repeated_words: int = REPEATED_WORDS, copies: DataFrame | None = None) -> DataFrame:
    """Per document: doc_id, ``n_lines`` (lines with a word) and ``repeated``, the numbers of the lines to remove.

    Lines are compared by their words.  Of a class of lines that repeats at least ``repeated_words`` words
    (the words of its longest line times the documents after the first), the first
    occurrence (by doc_id and line) stays and all others are listed.  ``copies`` (doc_id,
    component_id) names documents that count as one with another: lines that stay in one of
    them stay in all.  Documents without words have no lines; rows that share a doc_id are
    one document, and rows without one are left out.
    """
    folder = scratch_path(documents.sparkSession, "lines")
    lines = materialize(_line_table(documents.where(F.col("doc_id").isNotNull())), f"{folder}/lines")
    distinct = lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "line_no")).alias("at"),
        F.max("segments").alias("segments"),
        F.max("n_words").alias("n_words"),
        F.count(F.lit(1)).alias("n"),
    )
    distinct = materialize(distinct, f"{folder}/distinct")
    classes = component_roots(line_links(documents, distinct)).select(F.col(SRC).alias("line"), F.col(DST).alias("class"))
    classes = classes.union(classes.select(F.col("class"), F.col("class")).distinct())

    def enough(occurrences: str) -> F.Column:
        return F.col("n_words").cast("long") * (F.col(occurrences) - 1) >= repeated_words

    alone = distinct.where(enough("n")).join(classes, "line", "left_anti")
    classes = materialize(classes.union(alone.select("line", F.col("line").alias("class"))), f"{folder}/classes")

    found = lines.select("doc_id", "line_no", "line", "n_words").join(classes, "line").withColumn("owner", F.col("doc_id"))
    if copies is not None:
        found = found.join(copies, "doc_id", "left").withColumn("owner", F.coalesce("component_id", "doc_id")).drop("component_id")
    by_owner = found.groupBy("class", "owner").agg(
        F.min(F.struct("doc_id", "line_no", "owner")).alias("first"), F.max("n_words").alias("n_words")
    )
    frequent = by_owner.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("first").alias("first"),
        F.max("n_words").alias("n_words"),
    )
    # Stored, so that the join can split a class that has many of the lines.
    frequent = materialize(frequent.where(enough("n_docs")).select("class", "first"), f"{folder}/frequent")
    again = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("line_no") != F.col("first.line_no"))
    removed = found.join(frequent, "class").where((F.col("owner") != F.col("first.owner")) | again)
    removed = removed.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("repeated"))
    counts = lines.groupBy("doc_id").agg(F.countDistinct("line_no").alias("n_lines"))
    ids = documents.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    return (
        ids.join(counts, "doc_id", "left")
        .join(removed, "doc_id", "left")
        .select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those of which no line with words is left are dropped.

    A document that had no words to begin with stays as it is.  Near copies count as one
    document: cut down to the lines that differ, they could no longer be told as copies.
    """
    copies = materialize(near_copies(documents), scratch_path(documents.sparkSession, "copies"))
    found = repeated_lines(documents, copies=copies).where(F.size("repeated") > 0)
    # Packed, so that columns of the documents can have any name.
    joined = documents.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("doc_id"), "left")
    joined = joined.where(F.col("repeated").isNull() | (F.size("repeated") < F.col("n_lines")))
    lines = F.split("row.text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("repeated", i + 1)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that recur across documents."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
