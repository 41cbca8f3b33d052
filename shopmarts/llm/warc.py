"""Web archives (WARC 1.1): write pages without repeating payloads, and read archives as a Spark data source.

Payloads are stored compressed inside plain records, so a reader goes from
header to header by length and decompresses only the payloads it wants.
Archives of others may be compressed as a whole (``.warc.gz``); they are read
in one stream, and unwanted payloads are neither kept nor decoded.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from shopmarts.llm.storage import new_folder, opened, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Where a job's list of finished archives is, if it wrote one; other archives beside it don't count.
FINISHED = "finished.txt"
SCHEMA = "file string, type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_length long, payload binary"

#: Column: the header it comes from.
HEADERS = {"type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None) -> str:
    """Record id of a page; a page without an id gets a random one."""
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def record(kind: str, record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One record; a revisit has the payload's digest and length but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if kind == "response":
        body = zlib.compress(payload, 1, wbits=31)
        http += b"Content-Encoding: gzip\r\nContent-Length: %d\r\n\r\n" % len(body) + body
    else:
        http += b"\r\n"
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + b"\r\n\r\n"


def write_archives(pages: DataFrame, revisit_bytes: int = 0, date: str | None = None) -> str:
    """Write one record per page (``page_id``, ``url``, ``html``) and return the folder of the archives.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it.  A null html
    is an empty payload, a null url gives no target header.  A page without an
    id is always a response; rows that repeat an id with the same payload are
    responses alike.  An empty table gives an empty folder.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.unhex(F.sha1(F.encode("html", "utf-8"))))
    # Only payloads that occur again; stored, so that the join below can split a payload that very many pages share.
    large = F.octet_length("html") >= revisit_bytes
    repeated = rows.filter(large).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    joined = rows.join(stored(repeated.select("sha1", "first_id"), "repeated_payloads"), "sha1", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, n = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc", None, 0
        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(i) for i in range(4))):
                file = file or opened(f"{folder}/{name}", "w")
                page_id, first = page_id.as_py(), first.as_py()
                again = page_id is not None and first is not None and page_id != first
                kind, refers_to = ("revisit", page_record(first)) if again else ("response", None)
                file.write(record(kind, page_record(page_id), url.as_py(), html.as_py().encode(), date, refers_to))
                n += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "records": n}])

    # A task that runs again writes another file; only those of finished tasks are listed.
    written = joined.select("page_id", "url", "html", "first_id").mapInArrow(write, "file string, records long")
    with opened(f"{folder}/{FINISHED}", "w") as listed:
        for row in stored(written, "archive_list").select("file").toLocalIterator():
            listed.write(f"{row.file}\n".encode())
    return folder


def payload_of(http: bytes, body: bytes, digest_given: str | None) -> bytes:
    """The payload of an HTTP message: chunks joined, gzip undone.

    ``digest_given`` is a bare base32 SHA-1, if any; most archives state that of
    the bytes as stored, some that of the chunks joined or of the decoded
    payload, so one of the three must fit.  A body that only claims to be
    chunked or compressed stays as it is.
    """
    forms, head = [body], http.lower()
    if re.search(rb"\ntransfer-encoding:[^\r\n]*chunked", head):
        forms.append(joined_chunks(body))
    if re.search(rb"\ncontent-encoding:[^\r\n]*gzip", head):
        try:
            forms.append(gzip.decompress(forms[-1]))
        except (OSError, EOFError, zlib.error):
            pass
    if digest_given and len(digest_given) == 32 and digest_given.upper() not in map(digest, forms):
        raise ValueError(f"payload doesn't match its digest {digest_given}")
    return forms[-1]


def joined_chunks(body: bytes) -> bytes:
    """The content of an HTTP body sent in chunks; a body that isn't stays as it is."""
    at, chunks = 0, []
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(chunks)
        chunks.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return body


def read_records(file, wanted: dict[str, frozenset], payloads: bool) -> Iterator[dict]:
    """Records of an open archive whose headers have the ``wanted`` values.

    Headers are read first; a record that isn't wanted, or a payload that
    isn't asked for, is passed over by its length.
    """
    source = io.BufferedReader(file, 1 << 18)
    if source.peek(2)[:2] == b"\x1f\x8b":
        source = gzip.GzipFile(fileobj=source)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := source.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        size = int(head.get("content-length", 0))
        row = {column: head.get(name) for column, name in HEADERS.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        if any(row[column] not in values for column, values in wanted.items()):
            source.seek(size, io.SEEK_CUR)
            continue
        row["payload_length"] = int(head["x-payload-length"]) if "x-payload-length" in head else None
        if payloads and row["type"] != "revisit":
            http, _, body = source.read(size).partition(b"\r\n\r\n") if "http" in head.get("content-type", "") else (b"", b"", source.read(size))
            row["payload"] = payload_of(http, body, row["payload_digest"])
            row["payload_length"] = len(row["payload"])
        else:
            source.seek(size, io.SEEK_CUR)
        yield row


class Archives(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


class WarcReader(DataSourceReader):
    """Reads whole archives, several small ones in a task."""

    def __init__(self, folder: str, schema: StructType, task_bytes: int):
        self.folder, self.columns, self.task_bytes = folder, schema.names, task_bytes
        self.arrow = pa.schema([(f.name, {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string())) for f in schema])
        self.wanted: dict[str, frozenset] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = frozenset([f.value] if isinstance(f, EqualTo) else f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Archives]:
        files, path = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(path))
        if any(i.base_name == FINISHED for i in found):
            with opened(f"{self.folder}/{FINISHED}") as listed:
                finished = set(listed.read().decode().split())
            found = [i for i in found if i.base_name in finished]
        groups, held = [], 0
        for info in sorted((i for i in found if i.path.endswith((".warc", ".warc.gz"))), key=lambda i: i.path):
            if not groups or held + info.size > self.task_bytes:
                groups.append([])
                held = 0
            groups[-1].append(f"{self.folder}/{info.base_name}")
            held += info.size
        return [Archives(g) for g in groups] or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for name in partition.files:
            with opened(name) as file:
                for row in read_records(file, self.wanted, "payload" in self.columns):
                    rows.append({"file": name, **row})
                    held += 500 + len(row.get("payload") or b"")
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, self.arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.arrow)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record.

    With a schema that leaves out ``payload``, no payload is decoded.  Equality
    and IN filters on header columns are applied while headers are parsed.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("taskBytes", 64 << 20)))


def read_archives(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """All records of the archives in ``folder``; ``columns`` is a part of SCHEMA."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(folder)
