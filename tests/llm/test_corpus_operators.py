"""Corpus operators against plain Python versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import archives, bpe, jaccard, lines, mixing, nearest, quality, repeats, sampling, token_files, url_lists

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string, size long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    """Invented prose with near and exact copies, shared lines, NULL, empty, blank and unspaced texts."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" "] * 9 + ["\n", "  "]) for _ in range(n))

    shared = "This Notice stands in a good many of these texts today"
    texts: list[str | None] = [None, "", " \n\t", "one", "one", "One two three", "a" * 3000, "日本語 " * 40, prose(4000)]
    for i in range(40):
        base = prose(120)
        texts += [base, base.replace(" ", "  ", 1), base + " and more", f"{shared.replace('good', str(i))}\n{base[:200]}"]
    return [*texts, f"{shared}\n#### $$$$ %%%% <<|>>\n" * 6, "x\x1cy <|endoftext|> z's 12"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, "ab"[i % 2] if i % 5 else None, 0, "k", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_targets_and_repeats_itself(documents, texts):
    rows = mixing.mix_documents(documents).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 2 * r["size"]
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for found in by_source.values():
        assert found[0].source_size == sum(r["size"] for r in found)
        assert abs(sum(r.taken for r in found) - found[0].target) <= max(r["size"] for r in found)
    assert sorted(rows) == sorted(mixing.mix_documents(documents.repartition(5)).collect())


def test_targets_stop_at_their_limit_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 100, 1.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sources, 1.5, 2).collect()}
    # 315 words in all: a stops at 20, the others share 295 as 2 to 1
    assert found == pytest.approx({"a": 20.0, "b": 590 / 3, None: 295 / 3})


def test_tokens_equal_the_library_and_decode_to_the_text(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    tokenizer = bpe.TokenizerFile(documents.sparkSession, TOKENIZER)
    for r in bpe.decode_ids(bpe.encode_texts(documents, tokenizer), tokenizer).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_token_files_hold_all_ids_in_order(documents, run_dir):
    token_files.write_token_files(documents, TOKENIZER, f"{run_dir}/ids")
    rows = token_files.read_token_files(documents.sparkSession, f"{run_dir}/ids").orderBy("doc_id").collect()
    tokenizer = bpe.TokenizerFile(documents.sparkSession, TOKENIZER)
    expected = {r.doc_id: bytes(r.ids) + b"\2\0\0\0" for r in bpe.encode_texts(documents, tokenizer).collect()}
    start = 0
    for r in rows:
        assert (r.start, bytes(r.ids)) == (start, expected[r.doc_id])
        start += len(r.ids) // 4


def test_blocks_decode_from_checkpoints_and_detect_damage():
    ids = np.random.default_rng(1).zipf(1.4, 600_000).astype("<u4") % 50_000
    table = token_files.FrequencyTable.of(ids)
    slots, block = np.repeat(table.symbols, table.frequencies), token_files.encode_block(ids, table)
    lanes = len(block["lanes"]) // 8
    assert block["checkpoints"]
    for i, point in enumerate(block["checkpoints"]):
        assert (token_files.decode_block(block, len(ids), table, slots, i) == ids[point["step"] * lanes :]).all()
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_block(block | {"words": block["words"][:-1] + b"!"}, len(ids), table, slots)


@pytest.mark.parametrize("block_docs", [jaccard.BLOCK_DOCS, 16])
def test_near_copy_groups_equal_all_pairs(documents, texts, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block_docs)  # small blocks send families across several tasks
    sets = {}
    for i, t in texts.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_rows_that_share_an_id_are_one_document(spark):
    x, y, z = (" ".join(f"{name}{k}" for k in range(60)) for name in "xyz")
    rows = [(1, x), (5, x), (5, y), (7, y + " more"), (8, z), (9, z), (30, None), (None, x), (20, x[:-2]), (20, z[:-2])]
    found = jaccard.linked_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: None, 30: 30} | {i: 1 for i in (1, 5, 7, 8, 9, 20)}


def test_stages_keep_columns_of_any_name(spark, run_dir):
    text = " ".join(f"word{k}" for k in range(60))
    schema = "doc_id long, text string, source string, n_lines int, repeated string, _copies int, copies int, row int, _doc_id int"
    rows = [(i, f"{text}\nown words of text {i}", "web", 1, "r", 2, 3, 4, 5) for i in range(3)]
    docs = spark.createDataFrame(rows, schema)
    assert [tuple(r)[1:] for r in lines.without_repeated_lines(docs.orderBy("doc_id")).where("doc_id = 0").collect()] == [rows[0][1:]]
    mixed = mixing.mixed_corpus(docs).collect()
    assert mixed and set(map(tuple, mixed)) <= set(rows)


def test_repeats_equal_a_set_of_all_windows(documents, texts):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        assert bytes(found[i].kept) == bytes(x for x, g in zip(data, gone) if not g)
        assert [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))] == list(zip(found[i].starts, found[i].ends))


@pytest.mark.parametrize("paired", [lines.PAIRED_LINES, 1])
def test_recurring_lines(spark, monkeypatch, paired):
    monkeypatch.setattr(lines, "PAIRED_LINES", paired)  # with 1, every met line goes by its struck forms
    rows = [(i, f"Read our terms of use before page {i} opens up\nown text {i}\nshort {i % 2}") for i in range(12)]
    rows += [(50, "Read our terms of use before page opens up"), (51, "Read our rules of use before page 7 opens now"), (52, None)]
    found = {r.doc_id: (r.n_lines, r.repeated) for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: (3, [])} | {i: (3, [1]) for i in range(1, 12)} | {50: (1, [1]), 51: (1, []), 52: (0, [])}


@pytest.mark.parametrize("paired", [lines.PAIRED_LINES, 4])
def test_changed_words_in_lines_of_any_length(spark, monkeypatch, paired):
    monkeypatch.setattr(lines, "PAIRED_LINES", paired)  # with 4, most segments stand in too many lines to pair them
    draw, rows, expected = random.Random(6), [], set()
    for n_words in (8, 19, 39, 40, 61, 80, 99, 100, 150, 200):
        base = [n_words * 1000 + k for k in range(n_words)]
        texts = [base] * 9
        for edits in (1, 2, 3, 4, 5) * 3:
            changed = list(base)
            for k in sorted(draw.sample(range(n_words), edits), reverse=True):
                changed[k : k + 1] = draw.choice([[], [1], [2, changed[k]]])
            texts.append(changed)
        first = len(rows)
        rows += [(first + i, " ".join(map(str, text))) for i, text in enumerate(texts)]
        # Classes by all pairs: one edit for every 40 words of the shorter line, between 1 and 5.
        group = list(range(len(texts)))
        for i, j in itertools.combinations(range(len(texts)), 2):
            shorter = min(len(texts[i]), len(texts[j]))
            limit = min(5, max(1, shorter // 40))
            near = shorter >= 8 and lines.within_edits([np.array(texts[i])], [np.array(texts[j])], limit)[0]
            if texts[i] == texts[j] or near:
                group = [group[i] if g == group[j] else g for g in group]
        for i, g in enumerate(group):
            mates = [k for k, other in enumerate(group) if other == g]
            if i != mates[0] and max(len(texts[k]) for k in mates) * (len(mates) - 1) >= 50:
                expected.add(first + i)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id for r in lines.repeated_lines(docs).collect() if r.repeated}
    assert found == expected and len(expected) > 100


def test_variants_of_a_crowded_passage_link_with_each_other(spark):
    # Every line shares its first 60 words with 40 others; only lines 2 i and 2 i + 1 are two words apart.
    passage = [f"shared{k}" for k in range(60)]
    rows = []
    for i in range(20):
        own = [f"own{i}word{k}" for k in range(60)]
        changed = [*own[:20], "other", *own[21:45], "another", *own[46:]]
        rows += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + changed))]
    rows.append((99, rows[0][1]))  # the commonest line
    found = {r.doc_id for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.repeated}
    assert found == {2 * i + 1 for i in range(20)} | {99}


def test_long_lines_recur_from_the_second_document_on(spark):
    passage, shorter = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("long", 50), ("short", 49)))
    rows = [(i, f"{passage}\nown {i}\n{shorter}") for i in (4, 7)] + [(9, f"{passage}x\nown 9"), (11, f"own 11\n{passage} twice\n{passage[::-1]}")]
    found = {r.doc_id: r.repeated for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {4: [], 7: [1], 9: [1], 11: [2]}


def test_near_copies_keep_the_lines_they_share(spark):
    parts = [" ".join(f"part{p}word{k}" for k in range(60)) for p in range(4)]
    rows = [(1, "\n".join(parts)), (2, "\n".join([*parts, "one more line"])), (3, f"{parts[0]}\nother text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = lines.without_repeated_lines(docs)
    assert {tuple(r) for r in kept.collect()} == {*rows[:2], (3, "other text")}
    assert {r.doc_id for r in jaccard.one_per_group(kept).collect()} == {1, 3}


def test_banded_edit_distance():
    draw = np.random.default_rng(5)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pairs = [(draw.integers(0, 3, draw.integers(0, 7)), draw.integers(0, 3, draw.integers(0, 7))) for _ in range(2000)]
    for limit in (1, 2):
        assert lines.within_edits(*map(list, zip(*pairs)), limit).tolist() == [distance(a, b) <= limit for a, b in pairs]


def test_rule_statistics(documents, texts):
    for r in quality.rule_statistics(documents).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        seen = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        worded = [x for x in text.split("\n") if WORD.search(x)]
        symbols = sum(text.count(x) for x in "#*$%&|<>")
        expected = (len(words), sum(map(len, words)), symbols, len(worded) - len(set(worded)), len(inside))
        assert tuple(r)[1:] == expected


def test_forest_learns_junk_from_labels(spark):
    # Invented documents: every tenth is littered with symbols.
    rows = [(i, " ".join(f"word{i}x{k}" + "#%" * (i % 10 == 0) for k in range(30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 200)] + [(300, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {i for i in range(400) if i % 10}


def test_forest_uses_repeated_lines(spark):
    # Invented documents: every tenth repeats a short line, too little for the fixed rule.
    rows = [(i, "\n".join([f"line{i}x{k} of text" for k in range(30)] + ["buy now"] * (12 * (i % 10 == 0)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, 200)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i in range(400) if i % 10} and not any(r.base_failed for r in judged)


def test_each_row_is_judged_by_its_own_text(spark):
    # Invented documents: "again" repeated is junk.
    clean, junk = " ".join(f"word{k}" for k in range(40)), "again " * 40
    rows = [(None, clean), (None, junk), (1, clean), (1, junk), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [tuple(r) for r in quality.good_documents(docs, labels).collect()] == [(None, clean), (1, clean)]


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(2).normal(size=(3000, 16))
    points[100:160] = points[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for i in range(0, 3000, 100):
        distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        order = [int(k) for k in np.lexsort((np.arange(3000), distance)) if k != i][:10]
        hits += len({k for k, _ in found[i]} & set(order))
        assert all(score == pytest.approx(distance[k], abs=1e-12) for k, score in found[i])
    assert [k for k, _ in found[100]] == list(range(101, 111))
    assert hits >= 0.9 * 300 and set(found) == set(range(0, 3000, 100))


def test_repeated_vectors_are_found_once(spark):
    points = np.random.default_rng(3).normal(size=(200, 8)).tolist()
    vectors = spark.createDataFrame([(i, x) for i, x in enumerate(points)] * 2, "vec_id long, embedding array<double>")
    once = nearest.nearest_neighbours(vectors.dropDuplicates(["vec_id"]), vectors.where("vec_id = 100")).collect()
    twice = nearest.nearest_neighbours(vectors, vectors.where("vec_id = 100")).collect()
    assert len(once) == 10 and sorted(once) == sorted(twice)


@pytest.mark.parametrize("partitions", [2, 200])
def test_samples_stay_near_their_bound(spark, partitions):
    rows = spark.range(50_000, numPartitions=partitions)
    assert 5000 <= rows.where(sampling.within_sample(50_000, 5000, "id")).count() <= 8000
    assert rows.limit(300).where(sampling.within_sample(300, 5000, "id")).count() == 300


def test_archives_round_trip(spark, run_dir):
    body = "<p>é\r\n\r\nWARC/1.1</p>" * 10
    rows = [(3, "http://www.b.org/x", body), (1, "http://a.b.org/ y\n", body), (2, None, "tiny"), (4, "http://b.org", "tiny"), (5, "u", None)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{run_dir}/warc")
    merged = archives.merged_index(archives.capture_runs(spark, f"{run_dir}/warc")).collect()
    assert [r.url_key for r in merged] == sorted(archives.url_key(r.url) for r in merged)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in merged}
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 1) if i == 3 else ("response", None)
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), *kind)


def test_captures_of_a_url_are_in_order_of_time(spark, run_dir):
    draw = random.Random(5)
    rows = [(i, f"http://site{i % 3}.org/", f"text {i}", f"2024-{draw.randint(1, 12):02}-11T00:00:00Z") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at string").repartition(4)
    archives.write_archives(pages, f"{run_dir}/warc", F.col("at"))
    merged = archives.merged_index(archives.capture_runs(spark, f"{run_dir}/warc")).collect()
    assert [(r.url, r.captured_at, r.page_id) for r in merged] == sorted((url, at, i) for i, url, _, at in rows)
    drawn = spark.range(500).select(archives.drawn_time("id").alias("t")).distinct().collect()
    assert len(drawn) > 490 and all(len(r.t) == 20 and r.t.startswith("2024-") for r in drawn)


def test_loser_tree_merges_runs():
    draw = random.Random(1)
    for count in range(8):
        runs = [sorted(draw.choices(range(20), k=draw.randint(0, 9))) for _ in range(count)]
        assert [runs[r][i] for r, i in archives.LoserTree(runs)] == sorted(x for run in runs for x in run)


def test_url_lists_hold_from_listing_to_removal(spark):
    changes = [("bad.org", "add", "2024-01-10"), ("bad.org", "add", "2024-01-15"), ("bad.org", "remove", "2024-02-01"), ("ok.net/ads", "add", "2024-01-01"), (None, "add", "2024-01-01")]
    asked = [("http://www.BAD.org/x", "2024-01-09", None), ("http://www.bad.org:80/x", "2024-01-10", "bad.org"), ("http://bad.org", "2024-01-31", "bad.org"),
             ("http://bad.org", "2024-02-01", None), ("http://notbad.org", "2024-01-20", None), ("https://ok.net/ads/?q=1", "2024-03-01", "ok.net/ads"), (None, "2024-01-20", None), ("http://bad.org", None, None)]
    captures = spark.createDataFrame([(*x, "clash") for x in asked + asked[1:2]], "url string, fetched_on string, expected string, entry string")
    found = url_lists.filter_captures(captures, spark.createDataFrame(changes, "entry string, action string, changed_on string")).collect()
    assert len(found) == len(asked) + 1
    assert all(r.blocked_by == r.expected and r.blocked == (r.expected is not None) for r in found)


def test_url_lists_equal_a_day_by_day_check(spark):
    draw = random.Random(7)
    entries = ["a.org", "x.a.org", "a.org/p", "x.a.org/p/q/", "b.net", "b.net/p"]
    changes = [(draw.choice(entries), draw.choice(["add", "remove"]), f"2024-01-{draw.randint(1, 28):02}") for _ in range(40)]
    urls = [f"https://{host}{path}" for host in ("a.org", "x.a.org:8080", "b.net", "ab.net") for path in ("", "/", "/p", "/p/q/r?s=/t", "/pq", "//p#q")]
    asked = [(url, f"2024-01-{day:02}") for url in urls for day in range(1, 31)] * 2
    found = url_lists.filter_captures(
        spark.createDataFrame(asked, "url string, fetched_on string"), spark.createDataFrame(changes, "entry string, action string, changed_on string")
    )

    def covers(entry, url):
        host, _, path = url.removeprefix("https://").partition("/")
        host, steps = host.split(":")[0], [x for x in re.split("[?#]", path)[0].split("/") if x]
        name, *wanted = [x for x in entry.split("/") if x]
        return steps[: len(wanted)] == wanted and host == name if wanted else host == name or host.endswith("." + name)

    def expected(url, day):
        held = []
        for entry in entries:
            past = [(at, action) for name, action, at in changes if name == entry and at <= day]
            if past and max(past)[1] == "add" and covers(entry, url):
                held.append(entry.rstrip("/"))
        return max(held, key=lambda x: (len(x), x), default=None)

    rows = found.collect()
    assert len(rows) == len(asked) and len({r.blocked_by for r in rows}) > 4
    assert all(r.blocked_by == expected(r.url, r.fetched_on) for r in rows)


def test_empty_tables_give_empty_results(spark, nothing, run_dir):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        mixing.mix_documents(nothing), bpe.round_trip_digests(nothing, TOKENIZER), nearest.nearest_neighbours(vectors, vectors),
        lines.repeated_lines(nothing), token_files.token_file_digests(nothing, TOKENIZER), jaccard.linked_groups(nothing),
        quality.judge_quality(nothing, labels), repeats.remove_repeats(nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{run_dir}/none")
    assert archives.merged_index(archives.capture_runs(spark, f"{run_dir}/none")).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, documents, texts, run_dir):
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{run_dir}/labels.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, run_dir)
        docs.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
        assert docs.columns == documents.columns
        if name == "near_duplicates":
            # The first of each group of near copies stays.
            assert {i for i in range(9, 169, 4)} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert corpus_pipeline.token_ids(spark, docs, run_dir).where(F.col("n_tokens") > 0).count() == docs.count()
