"""Web archives: writing, making them seekable, and reading them back by index.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, writes every record as a gzip member of
its own and keeps each record's place in an index file beside the archive.
Afterwards any record is one seek and one short read away.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.exact_dedup import merge_runs
from loglens.llm.files import shared_folder
from loglens.session import discard, materialize, run_dir

PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def make_record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One record: the whole response, or a revisit that refers to ``response`` and omits the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if response is None else "revisit",
              "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
              "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if response is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE}{response}>", "WARC-Profile": SAME_PAYLOAD}
    block = http + payload if response is None else http
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """(header fields in lower case, raw header, block) of the next record, or None at the end."""
    raw = stream.readline()
    if not raw:
        return None
    if not raw.startswith(b"WARC/"):
        raise ValueError("not at the start of a WARC record")
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
        raw += line
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size or stream.read(4) != b"\r\n\r\n":
        raise ValueError("cut-off WARC record")
    return fields, raw + b"\r\n", block


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write rows (page_id, url, html, response) as one gzip stream per task; return the file names.

    A row with a ``response`` becomes a revisit of that page.  Names are new for every
    attempt of a task, so a repeated task harms nothing: only returned names count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name, n = shared_folder(folder), f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as file, gzip.GzipFile(
                fileobj=file, mode="wb", compresslevel=1, mtime=0) as out:
            for batch in batches:
                for page_id, url, html, response in zip(*batch.columns, strict=True):
                    out.write(make_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                          response.as_py(), date))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], ["name", "records"])

    return pages.select("page_id", "url", "html", "response").mapInArrow(write, "name string, records bigint")


def normalise(archives: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite archives record by record; return the index (name, offset, size, record_id).

    Any WARC file compressed with gzip will do, in one member or many.  The index is
    also written beside each archive as ``<archive>.idx``, one line per record.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, new = shared_folder(source), shared_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                to, at, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with old.open_input_stream(name, compression=None) as file, gzip.GzipFile(fileobj=file) as stream, \
                        new.open_output_stream(to, compression=None) as out:
                    while record := read_record(stream):
                        member = gzip.compress(record[1] + record[2] + b"\r\n\r\n", 5, mtime=0)
                        out.write(member)
                        rows.append((to, at, len(member), record[0].get("warc-record-id")))
                        at += len(member)
                with new.open_output_stream(f"{to}.idx", compression=None) as out:
                    out.write("".join(f"{at}\t{size}\t{key}\n" for _, at, size, key in rows).encode())
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                    ["name", "offset", "size", "record_id"])

    return archives.select("name").mapInArrow(rewrite, "name string, offset bigint, size bigint, record_id string")


def read_pages(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    The payload of a revisit is null; its size and digest are those of the page it
    refers to.  A payload that doesn't have its recorded digest fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name, file = shared_folder(folder), None, None
        for batch in batches:
            rows = []
            for at, offset, size in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if at != name:
                    name, file = at, store.open_input_file(at)
                file.seek(offset)
                with gzip.GzipFile(fileobj=pa.BufferReader(file.read(size))) as stream:
                    fields, _, block = read_record(stream)
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                full = fields["warc-type"] == "response"
                if full and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {name} at {offset}")
                number = lambda x: int(n[1]) if (n := re.search(rf"{PAGE}(-?\d+)", x)) else None
                rows.append((number(fields["warc-record-id"]), int(re.search(rb"Content-Length: (\d+)", http)[1]), digest,
                             fields["warc-type"], number(fields.get("warc-refers-to", "")),
                             fields.get("warc-target-uri"), payload if full else None))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"])

    return index.select("name", "offset", "size").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, payload binary")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Archive pages (page_id, url, html) in ``folder`` and return the index of the records.

    Of equal payloads with at least ``least_bytes`` bytes only that of the smallest
    page_id is stored; the others are revisits of it.  A null html counts as empty,
    a null url is left out, further columns are ignored and an empty table gives an
    empty index.  ``read_index`` finds the records again later.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(html.cast("binary"), 256).alias("digest"),
                         F.octet_length(html).alias("n_bytes"))
    # Only digests meet by digest, where copies gather; whole pages get their verdict by page.
    large = keyed.where(F.col("n_bytes") >= least_bytes).select("page_id", "digest", "n_bytes")
    first = merge_runs(large.where("page_id IS NOT NULL").withColumnRenamed("page_id", "id"))
    revisits = materialize(large.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("page_id").alias("copy"), F.col("digest").alias("copy_digest"), F.col("keep_id").alias("response")).distinct(),
        "archive-revisits")
    marked = keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copy_digest")), "left")
    streams = materialize(write_archives(marked, f"{folder}/streams"), "archive-names")
    # One archive per task: names are spread evenly, whatever their hashes.
    n = max(1, streams.count())
    index = materialize(normalise(streams.repartition(n), f"{folder}/streams", f"{folder}/archives"), "archive-index")
    discard(streams)
    discard(revisits)
    index.select("name").distinct().write.mode("append").text(f"{folder}/finished")
    return index


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index (name, offset, size, record_id) of the archives that ``archive_pages`` left in ``folder``.

    It comes from the files beside the archives, so it also opens them in later
    applications.  Archives of tasks that failed and were repeated are passed over.
    """
    lines = spark.read.schema("offset bigint, size bigint, record_id string").csv(
        f"{folder}/archives", sep="\t", quote="", pathGlobFilter="*.idx")
    named = lines.select(F.regexp_replace("_metadata.file_name", r"\.idx$", "").alias("name"), "offset", "size", "record_id")
    return named.join(spark.read.text(f"{folder}/finished").withColumnRenamed("value", "name"), "name", "left_semi")


def run_archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all web pages and read every record back."""
    folder = run_dir(spark, "pages")
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_pages(read_index(spark, folder), f"{folder}/archives").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ARCHIVE_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html, octet_length(encode(coalesce(html, ''))) AS n,
                  min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
           FROM pages)
SELECT page_id, n AS payload_bytes, sha256(html) AS payload_digest,
       CASE WHEN n >= 100 AND first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 100 AND first < page_id THEN first END AS refers_to
FROM p
"""
