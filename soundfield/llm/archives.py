"""Web pages as sharded WARC archives, written the same way on every run.

Pages are range-partitioned and sorted by page_id. A task writes its range as
gzip members, one per record, and begins a new file when the compressed size
reaches the limit. Each file is written under a temporary name and renamed when
complete; names depend on the range only, so a repeated task replaces its own
files with equal ones. The manifest, a table written last, lists the files that
belong to the archive, and readers open no others.

Of pages with equal payloads, the one with the largest page_id is stored as a
response and the others refer to it as revisits. Null html counts as empty, a
null url is left out, and of rows repeated with the same id one is the response.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundfield.llm.storage import read_table, store
from soundfield.session import shared_dir

FILE_BYTES = 256 << 20
SHARD_BYTES = 8 << 20
#: Cells of the id range whose sizes are counted to cut it into shards.
CELLS = 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, records long, bytes long, sha256 string"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, which tells the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    lines.append(f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Archive:
    """One file, visible under its name only when complete."""

    def __init__(self, folder: str, name: str):
        self.store, path = fs.FileSystem.from_uri(folder)
        self.store.create_dir(path, recursive=True)
        self.name, self.final, self.partial = name, f"{path}/{name}", f"{path}/_{name}.{uuid.uuid4().hex}"
        self.out, self.digest, self.records, self.size = self.store.open_output_stream(self.partial, compression=None), hashlib.sha256(), 0, 0

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.size += len(member)

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.partial, self.final)
        return self.name, self.records, self.size, self.digest.hexdigest()


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, shard, number, last, noted, done = None, None, 0, None, (None, None, None), []
        for batch in batches:
            for at, page_id, digest, response, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                if response is not None:  # a note on the pages of this id and digest, which follow
                    noted = page_id, digest, response
                    continue
                response = noted[2] if noted[:2] == (page_id, digest) else page_id
                if archive and (at != shard or archive.size >= file_bytes):
                    done.append(archive.close())
                    archive, number = None, number + 1 if at == shard else 0
                if archive is None:
                    archive, shard = _Archive(folder, f"pages-{at:06d}-{number:04d}.warc.gz"), at
                payload = (html or "").encode()
                repeated = (page_id, payload) == last
                archive.add(_record(page_id, url, payload, response if repeated or page_id != response else None, date))
                last = (page_id, payload)
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["name", "records", "bytes", "sha256"])
    return write


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` to ``folder`` (a URI all tasks can write to) and return the manifest.

    Payloads are shuffled once, to their shards. Which page a repeated payload
    refers to is found from digests alone and sent to the shard as a note.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.unhex(F.sha1(body.cast("binary"))).alias("digest"), "url", body.alias("html"))
    digests = store(pages.select("page_id", "digest", F.octet_length("html").alias("size")), "digests")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    low, high = digests.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((high or 0) - (low or 0)) // CELLS + 1
    cell = F.coalesce(F.expr(f"cast((page_id - {low or 0}L) div {width}L as int)"), F.lit(0))
    sizes = dict(digests.groupBy(cell.alias("cell")).agg(F.sum(F.col("size") + 512)).collect())
    shard, held, shards = 0, 0, []
    for number in range(CELLS + 1):
        if held >= SHARD_BYTES:
            shard, held = shard + 1, 0
        held += sizes.get(number, 0)
        shards.append(shard)
    place = F.element_at(F.lit(shards), cell + 1).alias("shard")
    notes = (digests.join(shared.where("response_id IS NOT NULL"), "digest")
             .select(place, "page_id", "digest", "response_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")))
    placed = pages.select(place, "page_id", "digest", F.lit(None).cast(notes.schema["response_id"].dataType).alias("response_id"), "url", "html")
    return store(placed.union(notes).repartition(shard + 1, "shard")
                 .sortWithinPartitions("shard", "page_id", "digest", F.desc_nulls_last("response_id"), "url")
                 .mapInArrow(_writer(folder, file_bytes, date), _MANIFEST), "manifest")


def _records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        yield headers, file.read(int(headers["Content-Length"]))


def _page(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        source, path = fs.FileSystem.from_uri(folder)
        for name in (x for batch in batches for x in batch["name"].to_pylist()):
            rows, held = [], 0
            with source.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as file:
                for headers, block in _records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and (len(payload) != length or b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"{name}: a payload differs from its digest")
                    rows.append((_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"], length, digest,
                                 _page(headers.get("WARC-Refers-To")), payload if response else None))
                    held += len(block)
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)
    return read


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files that a manifest lists, each response checked against its digest.

    The manifest is tiny, so the number of partitions is stated: files are read by as many tasks.
    """
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(
        _reader(folder), "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read them back."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex[:12]}"
    folder = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    return read_archives(write_archives(read_table(spark, root, "pages"), folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
