"""WARC archives of web pages, and their capture index in global order.

Pages are written as gzip-compressed WARC 1.1 files by Spark's own writer, so a
lost task leaves no half-written record. Pages with equal payloads share one
response record; the others become revisits of it. Reading an archive gives one
locally sorted run of captures per file. The runs are cut into ranges of URL keys,
and each range is merged by a loser tree, which yields every URL's captures in
order of time, and all URLs in order of their keys.

Defined results: null html is an empty payload. The record with the smallest
page_id among equal payloads is the response; where rows repeat that id, each is.
Null ids come last and revisit the others. Line breaks in a URL are escaped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.session import stored

END_OF_RECORD = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, file string, offset long")
COLUMNS = [field.split()[0] for field in INDEX.split(", ")]


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of the text's UTF-8 bytes: four groups of 40 bits."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(F.encode(text, "UTF-8")), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, captured_at: Column | None = None, least_bytes: int = 0,
               records_per_file: int = 10_000) -> None:
    """Write (page_id, url, html) as WARC files below ``path``.

    Payloads of at least ``least_bytes`` bytes are stored once.
    """
    when = captured_at if captured_at is not None else F.lit("2000-01-01T00:00:00Z")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest"), when.alias("date"))
    rows = rows.withColumn("bytes", F.octet_length("payload"))
    shared = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")) & (F.col("bytes") >= least_bytes)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Target-URI", uri), line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("Content-Type", F.lit("text/html")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id(F.col("first"))), line("WARC-Profile", F.lit(PROFILE)),
                                 line("X-Payload-Length", F.col("bytes").cast("string")))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))), F.lit("\r\n"))
    (rows.select(F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))).alias("value"))
     .write.option("lineSep", END_OF_RECORD).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked file, header fields and payload of every record."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content))
    offset = 0
    while stream.readline():
        fields = {}
        while line := stream.readline().decode("utf-8").rstrip("\r\n"):
            name, _, value = line.partition(": ")
            fields[name] = value
        payload = stream.read(int(fields["Content-Length"]))
        stream.read(len(END_OF_RECORD))
        yield offset, fields, payload
        offset = stream.tell()


def url_key(url: str) -> str:
    """Sort key of a URL: host names from the top-level domain down, then the rest."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    rest = parts.path + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + rest


def page_number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def index_run(path: str, content: bytes) -> list[tuple]:
    """Captures of one archive file, sorted. A payload that is not what its digest says is an error."""
    rows = []
    for offset, fields, payload in read_records(content):
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(fields.get("X-Payload-Length", len(payload)))
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{path}: damaged record at {offset}")
        rows.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page_number(fields["WARC-Record-ID"]), kind,
                     page_number(fields.get("WARC-Refers-To")), size, digest, path.rsplit("/", 1)[-1], offset))
    return sorted(rows, key=capture_order)


def capture_order(row: Sequence) -> tuple:
    return row[0], row[1], row[2] is None, row[2] or 0


def merge_runs(runs: Iterable[Sequence], key: Callable = capture_order) -> Iterator:
    """Merge sorted runs by a loser tree.

    Inner nodes keep the loser of the match below them, so after the winner moves
    on, only the matches on its own path to the root are played again.
    """
    sources = [iter(run) for run in runs]
    heads = [next(s, None) for s in sources]
    k = len(heads)
    if not k:
        return
    keys = [None if h is None else key(h) for h in heads]

    def beats(a: int, b: int) -> bool:
        return keys[b] is None or (keys[a] is not None and (keys[a], a) < (keys[b], b))

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while keys[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = None if heads[winner] is None else key(heads[winner])
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def sorted_runs(rows: Iterable[Sequence], key: Callable = capture_order) -> list[list]:
    """Cut rows, as they arrive from many sorted runs, where their order breaks."""
    runs: list[list] = []
    last = None
    for row in rows:
        now = key(row)
        if last is None or now < last:
            runs.append([])
        runs[-1].append(row)
        last = now
    return runs


def read_warc_index(spark: SparkSession, path: str) -> DataFrame:
    """Capture index of all archives below ``path``, in global order.

    ``range`` and ``position`` number the captures: ranges of URL keys follow each
    other, as do positions within a range.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield frame(index_run(name, content))

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = (tuple(None if v is pd.NA or v != v else v for v in row)
                 for batch in batches for row in batch.astype({"page_id": "Int64", "refers_to": "Int64"})
                 .itertuples(index=False, name=None))
        merged = frame(list(merge_runs(sorted_runs(plain))))
        yield merged.assign(position=range(len(merged)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = stored(files.mapInPandas(runs, INDEX))
    ordered = captures.repartitionByRange("url_key", "captured_at", "page_id")
    return (ordered.mapInPandas(merge, INDEX + ", position long")
            .withColumn("range", F.spark_partition_id()))
