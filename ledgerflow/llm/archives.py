"""WARC archives of web pages, and their index merged into one history per URL.

Pages become WARC 1.1 records; a page whose content an earlier page already holds becomes
a revisit record that points there.  Spark's text writer makes the files: a record's text
followed by two line ends is exactly what the format asks for, on any storage.

Reading an archive back gives a run of captures sorted by URL key and time.  The runs are
cut at common key bounds, and each task merges its stretch of all runs with a loser tree,
which costs one comparison per level for every capture.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import materialize, scratch_path

LEAST_REVISIT_BYTES = 100
RECORD_ID = "urn:capture:"
END = "\r\n"
INDEX_SCHEMA = (
    "run string, place long, url_key string, captured_at string, page_id long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, record_start long, record_bytes long"
)
_INDEX = pa.schema(
    [(n, pa.string() if t == "string" else pa.int64()) for n, t in (x.split(" ") for x in INDEX_SCHEMA.split(", "))]
)


def write_archives(pages: DataFrame, path: str, captured_at: Column | None = None) -> None:
    """Write one gzipped WARC record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8, empty for NULL.  Among equal payloads of at least 100
    bytes, the smallest page_id is the response and the others revisit it.  ``captured_at`` is
    the time in ISO form; without it every record bears the start of 1970.
    """
    captured_at = F.lit("1970-01-01T00:00:00Z") if captured_at is None else captured_at
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("html"), captured_at.alias("captured_at"),
        F.sha2(payload.cast("binary"), 256).alias("digest"), F.octet_length(payload).alias("size"),
    )
    copies = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
    copies = copies.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # A null-safe comparison has the copies shuffled anew, so that the join can split a very common payload.
    copies = copies.withColumnRenamed("digest", "copied")
    rows = rows.join(copies, F.col("digest").eqNullSafe(F.col("copied")), "left")
    revisits = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull())

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size"), F.lit(END * 2)
    )
    block = F.concat(http, F.when(revisits, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{END}WARC-Date: "), F.col("captured_at"),
        F.coalesce(F.concat(F.lit(f"{END}WARC-Target-URI: "), url), F.lit("")),
        F.lit(f"{END}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisits, F.concat(F.lit(f"{END}WARC-Profile: {profile}{END}WARC-Refers-To: <{RECORD_ID}"), F.col("first_id"), F.lit(">")))
        .otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "), F.octet_length(block),
        F.lit(END * 2), block,
    )
    # One file per task of the join: files are as large as the session's partitions.
    rows.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then the rest, in lower case, without scheme and www."""
    if not url:
        return ""
    host, slash, rest = url.lower().partition("://")[2 if "://" in url else 0].partition("/")
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + ")" + slash + rest


def records(archive: bytes) -> Iterator[tuple[dict[str, str], int, int, memoryview]]:
    """Headers (lower-case names), start, length and block of each record of an uncompressed archive."""
    view, at = memoryview(archive), 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:head_end].decode().split(END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start, size = head_end + 4, int(headers["content-length"])
        yield headers, at, start + size - at, view[start : start + size]
        at = start + size + 4


def _capture(headers: dict[str, str], start: int, size: int, block: memoryview) -> dict:
    http, _, _ = bytes(block[:4096]).partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    payload = block[len(http) + 4 :]
    if headers["warc-type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    number = lambda name: int(x) if (x := headers.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
    url = headers.get("warc-target-uri")
    return {
        "url_key": url_key(url), "captured_at": headers["warc-date"], "page_id": number("warc-record-id"), "url": url,
        "record_type": headers["warc-type"], "refers_to": number("warc-refers-to"), "payload_bytes": length,
        "payload_digest": digest, "record_start": start, "record_bytes": size,
    }


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], -1 if row["page_id"] is None else row["page_id"]


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives in ``path`` back: the captures of each file as a sorted run, payloads checked against their digests."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                archive = zlib.decompress(content.as_py(), wbits=47)
                run = sorted((_capture(*x) for x in records(archive)), key=_order)
                rows = [{"run": name, "place": i} | row for i, row in enumerate(run)]
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(index, INDEX_SCHEMA)


class LoserTree:
    """Merges sorted runs: inner nodes remember the loser of each match, so a new entry replays one path."""

    def __init__(self, runs: list[list]):
        self.runs, self.at = runs, [0] * len(runs)
        self.losers = [-1] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.runs[a]):
            return False
        return self.at[b] >= len(self.runs[b]) or (self.runs[a][self.at[a]], a) < (self.runs[b][self.at[b]], b)

    def _play(self, node: int) -> int:
        """Fill the subtree of ``node`` and return its winner; leaves are the nodes from len(runs) on."""
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        won, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return won

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, place in the run) of every entry in merged order."""
        while self.runs and self.at[self.winner] < len(self.runs[self.winner]):
            run = self.winner
            yield run, self.at[run]
            self.at[run] += 1
            node = (run + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page_id: within partitions, and from one partition to the next."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        starts: dict[str, int] = {}
        for i, name in enumerate(table["run"].to_pylist()):
            starts.setdefault(name, i)
        bounds = [*starts.values(), len(table)]
        ids = table["page_id"].fill_null(-1).to_pylist()
        keys = list(zip(table["url_key"].to_pylist(), table["captured_at"].to_pylist(), ids))
        order = [bounds[run] + at for run, at in LoserTree([keys[a:b] for a, b in zip(bounds, bounds[1:])])]
        yield from table.take(pa.array(order, pa.int64())).to_batches()

    ranged = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("run", "place")
    return ranged.mapInArrow(merge, INDEX_SCHEMA)


def drawn_time(page_id: Column | str) -> Column:
    """A capture time in 2024 drawn from the page's id, in ISO form, for pages that carry none."""
    second = F.timestamp_seconds(F.lit(1_704_067_200) + F.pmod(F.xxhash64(page_id), F.lit(366 * 86_400)))
    return F.date_format(F.to_utc_timestamp(second, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture through the merged index.

    The pages table has no capture times, so they are drawn from the page ids.
    """
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/warc", drawn_time("page_id"))
    return merged_index(materialize(capture_runs(spark, f"{folder}/warc"), f"{folder}/runs")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
