"""WARC archives: writing pages as compressed records and reading archives back.

Every record is a gzip member of its own, so an archive can be read one record
at a time.  The reader inflates a member piece by piece, takes the header, then
exactly as many bytes as the content length says, and checks the payload's
digest.

Tasks write archives straight to shared storage under names of their own and
report them in a manifest that Spark commits; a task that ran twice leaves at
most a file that no manifest names.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.session import materialize, work_path
from blotter.sources.tables import table_path

MIN_REVISIT_BYTES = 100
CHUNK = 1 << 16
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("record_id long, record_type string, refers_to long, target_uri string, payload binary, "
                 "payload_bytes long, payload_digest string, verified boolean")


def shared_file(path: str):
    """(file system, path inside it) of a shared folder's file, in the form Spark names it."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3"}.get(scheme, scheme) + colon + rest)


def record_bytes(record_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{'' if record_id is None else record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{base64.b32encode(digest).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(df: DataFrame, id_col: str, url_col: str, html_col: str, folder: str,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into archives under ``folder``; returns their manifest (path, records).

    A null page is an empty payload, a null url leaves its header out.  Of equal
    payloads of at least ``MIN_REVISIT_BYTES`` bytes the smallest id's is a
    response and the others revisit it; smaller ones are all responses.  A row
    without an id never is the response others refer to.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                     F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Written first, so that a payload with very many copies can be split in the join below.
    first = materialize(rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first"),
        "responses")
    planned = rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("of"))

    def write(batches):
        import pyarrow as pa

        batch = next(batches, None)
        if batch is None:
            return
        system, path = shared_file(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        records = 0
        with system.open_output_stream(path, compression=None) as out:
            while batch is not None:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(record_bytes(*row, date))
                    records += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rpartition('/')[2]}"]), pa.array([records])],
                                         names=["path", "records"])

    return materialize(planned.mapInArrow(write, "path string, records long"), "manifest")


def members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its inflated pieces."""
    pending = stream.read(CHUNK)

    def inflate() -> Iterator[bytes]:
        nonlocal pending
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not pending:
                raise ValueError("the archive ends inside a record")
            piece = unpacker.decompress(pending, CHUNK)
            pending = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail or stream.read(CHUNK)
            if piece:
                yield piece

    while pending:
        yield inflate()
        pending = pending or stream.read(CHUNK)


def parse_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """(headers by lower-case name, block) of one record; raises ValueError if its length is wrong."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record without an end of its header")
        data += piece
    first, *lines = data[:end].decode().split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {first[:40]}")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    del data[:end + 4]
    for piece in pieces:
        data += piece
    length = int(headers["content-length"])
    if data[length:] != b"\r\n\r\n":
        raise ValueError("a record's block is not as long as its header says")
    return headers, bytes(data[:length])


def _page_number(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives in ``manifest`` (path), one row each.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are those of the full
    payload, which a revisit leaves to the record it refers to; its ``payload`` is
    null.  ``verified`` says whether a response's payload has the digest of its header.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_FIELDS))

    def read(batches):
        import pyarrow as pa

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            system, name = shared_file(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for pieces in members(stream):
                    headers, block = parse_record(pieces)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    fields = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:])
                    stated = base64.b32decode(headers["warc-payload-digest"].partition(":")[2]).hex()
                    revisit = headers["warc-type"] == "revisit"
                    digest = stated if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((_page_number(headers["warc-record-id"]), headers["warc-type"],
                                 _page_number(headers.get("warc-refers-to")), headers.get("warc-target-uri"),
                                 None if revisit else payload,
                                 int(fields[b"content-length"]) if revisit else len(payload), digest, digest == stated))
                    held += len(block)
                    if held > 1 << 22 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                         schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                                 schema=schema)

    # A task per archive: the list of paths is so small that Spark would read them all in one.
    return manifest.select("path").repartition(max(manifest.count(), 1)).mapInArrow(read, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record's payload and type."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    manifest = write_archives(pages, "page_id", "url", "html", work_path(spark, "archives"))
    return read_archives(manifest).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", "refers_to", "verified")
