"""Web archives (WARC) as a Spark data source, and archiving of pages with equal payloads stored once.

``spark.read.format("warc").load(path)`` gives one row per record. Files are the
partitions. The headers of a record are parsed first; filters on ``record_type``, ``record_id``, ``target_uri`` and
``refers_to`` are applied to them (with ``spark.sql.python.filterPushdown.enabled``), and the payload of an unwanted record is passed over without
being decoded. With the option ``payload`` set to ``false`` no payload is decoded.

Foreign archives may hold digests that are no base32 SHA-1 and HTTP lengths that are no numbers; these values are NULL.

Writing takes the columns record_type, record_id, target_uri, refers_to, payload_bytes,
payload_digest and payload (in any order; others are ignored). Every record is a gzip member of its own. Only files named
in the manifest of a finished write are read, so files of lost or repeated tasks do no harm. Every append has a manifest of its
own; an overwrite names those that it replaces. Archives of other writers in the same folder are read too.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from entitylog.llm.frames import cut
from entitylog.session import work_dir
from entitylog.sources.tables import read_table

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To"}
MANIFEST = re.compile(r"_manifest(-[0-9a-f]{32})?\.json")
OWN_FILE = re.compile(r"[0-9a-f]{32}\.warc\.gz")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000
SHARED_FROM = 1000  # payloads of at least this many bytes are stored once


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path) if ":" in path.split("/")[0] else f"file://{path}")


def _record(row: dict) -> bytes:
    """One record: its headers, then an HTTP response. A revisit has the HTTP headers only."""
    kind, payload = row["record_type"], row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (payload if kind != "revisit" else b"")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        # A line break would end the header early.
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row["target_uri"]) if row["target_uri"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": REVISIT if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool = False):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = _open(self.path)
        files.create_dir(root)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            for row in batch.to_pylist():
                out.write(gzip.compress(_record(row), 3))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = _open(self.path)
        files.create_dir(root)
        new = [m.file for m in messages if m and m.file]
        old = [*_manifests(files, root), *(path[len(root):].lstrip("/") for path in _archives(files, root))] if self.overwrite else []
        named = {"files": new, "replaces": sorted(set(old) - set(new))}
        with files.open_output_stream(f"{root}/_manifest-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(named).encode())


def _manifests(files: fs.FileSystem, root: str) -> dict[str, dict]:
    """What every finished write to a folder named, by manifest. The first format was a list of files."""
    out = {}
    for found in files.get_file_info(fs.FileSelector(root)):
        if MANIFEST.fullmatch(found.base_name):
            with files.open_input_stream(found.path) as manifest:
                named = json.loads(manifest.read())
            out[found.base_name] = named if isinstance(named, dict) else {"files": named, "replaces": []}
    return out


def _archives(files: fs.FileSystem, root: str) -> list[str]:
    """The archives of a folder that belong to a finished write which was not replaced, and those of other writers."""
    manifests = _manifests(files, root)
    replaced = {old for named in manifests.values() for old in named["replaces"]}
    finished = {file for name, named in manifests.items() if name not in replaced for file in named["files"]}
    found = {f.path[len(root):].lstrip("/"): f.path for f in files.get_file_info(fs.FileSelector(root, recursive=True)) if re.search(r"\.warc(\.gz)?$", f.path)}
    return [path for name, path in sorted(found.items()) if name in finished or (name not in replaced and not (manifests and OWN_FILE.fullmatch(name)))]


@dataclass
class WarcFile(InputPartition):
    path: str


def _sha1(digest: str) -> str | None:
    """Hex form of a digest header's base32 SHA-1; None for other digests."""
    kind, _, value = digest.partition(":")
    try:
        found = base64.b32decode(value, casefold=True)
    except ValueError:
        return None
    return found.hex() if kind.lower() == "sha1" and len(found) == 20 else None


def read_records(stream, wanted=lambda headers: True, payload: bool = True) -> Iterator[tuple]:
    """The wanted records of an open, unpacked archive as rows of ``SCHEMA``."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        left = int(head.get("content-length", 0))
        if not wanted(head):
            stream.seek(left, 1)
            continue
        size = None
        if "application/http" in head.get("content-type", ""):
            while left and (line := stream.readline()):
                left -= len(line)
                if not line.strip():
                    break
                if line.lower().startswith(b"content-length:"):
                    length = line.split(b":")[1].strip()
                    size = int(length) if length.isdigit() else None
        revisit = head.get("warc-type") == "revisit"
        body = stream.read(left) if payload and not revisit else stream.seek(left, 1) and None
        yield (*(head.get(name.lower()) for name in HEADERS.values()), size if size is not None and revisit else left,
               _sha1(head.get("warc-payload-digest", "")), body)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if column in HEADERS:
                self.tests.append((HEADERS[column].lower(), {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        files, root = _open(self.path)
        names = [root] if files.get_file_info(root).type == fs.FileType.File else _archives(files, root)
        return [WarcFile(name) for name in names]

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        files, _ = _open(self.path)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = pa.schema(list(zip(names, [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()], strict=True)))

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=types)

        with files.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            rows, size = [], 0
            for row in read_records(stream, lambda head: all(head.get(name) in values for name, values in self.tests), self.payload):
                rows.append(row)
                size += len(row[-1] or b"") + 200
                if size > BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters pushed to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_records(pages: DataFrame, shared_from: int = SHARED_FROM) -> DataFrame:
    """Pages (page_id, url, html) as records; of equal payloads only the one with the largest page_id is stored.

    NULL html is an empty payload. Payloads below ``shared_from`` bytes are always stored. Repeated rows of the page
    that is stored are stored each.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    copies = rows.where(F.col("payload_bytes") >= shared_from).groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return rows.join(cut(copies.drop("n")), "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        record_id(F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, record_id(F.col("stored"))).alias("refers_to"),
        "payload_bytes", "payload_digest",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back."""
    register(spark)
    path = work_dir(spark, "archive")
    page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    id_of = r"^<urn:page:(-?\d+)>$"
    stored = F.col("payload").isNotNull()
    return spark.read.format("warc").load(path).select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{id_of}', 1) AS long)").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{id_of}', 1) AS long)").alias("refers_to"),
    )
