"""Web archives (WARC) that can be read from any record on.

An archive compressed as one gzip stream can only be read from its start.
``make_seekable`` inflates each such file once, writes every record as a gzip
member of its own, and puts an index of their offsets beside the file.
Files are read and written through ``pyarrow.fs``, so archives can lie in any
shared store that it knows.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airq.llm.common import in_batches, lookup, rows_of, table
from airq.session import local_path, scratch_dir

CHUNK = 1 << 20
#: Bytes of neighbouring records that are read by one task at least.
BLOCK = 16 << 20
GZIP = 16 + zlib.MAX_WBITS
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTROLS = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """The bare base32 SHA-1 that WARC files name a payload by."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def page_of(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that refers to the response with an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": CONTROLS.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or record_id(key)[1:-1],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block + b"\r\n\r\n"


class Inflated:
    """The bytes of a gzip file of any number of members, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.member, self.ready, self.begun = source, zlib.decompressobj(GZIP), bytearray(), False

    def more(self) -> bool:
        """Inflate some more; false at the end of the file. A file that stops within a member is an error."""
        data = self.member.unused_data or self.member.unconsumed_tail or self.source.read(CHUNK)
        if self.member.eof and data:
            self.member = zlib.decompressobj(GZIP)
        found = self.member.decompress(data, CHUNK)
        self.ready += found
        self.begun |= bool(data)
        if self.begun and not (data or found or self.member.eof):
            raise EOFError("the archive ends within a gzip member")
        return bool(data or found)

    def until(self, mark: bytes) -> bytes:
        """All bytes up to and with ``mark``; none at the end of the file."""
        seen = 0
        while (at := self.ready.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.ready)
            if not self.more():
                if self.ready.strip():
                    raise EOFError("the archive ends within a record's header")
                return b""
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("the archive ends within a record")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken


def header_fields(header: bytes) -> dict[str, str]:
    """The named fields of a WARC header, names in lower case."""
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name.strip()}


def records_of(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields, header and block of each record of a compressed archive, whatever its gzip members."""
    inflated = Inflated(source)
    while header := inflated.until(b"\r\n\r\n"):
        header = header.lstrip(b"\r\n")
        fields = header_fields(header)
        block = inflated.take(int(fields["content-length"]))
        if inflated.take(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't end with its block")
        yield fields, header, block


def _new_file(folder: str) -> str:
    """A name of its own for each attempt of a task: what a lost one leaves is never listed."""
    return f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write each page as a WARC record, one gzip stream for each partition, and return the files' names (``archive``).

    Pages with equal HTML are stored once, by the page with the largest key;
    the others become revisits of it. Repeated rows with that key are stored
    each. A null page is an empty one; a null key is the smallest and can't be
    referred to. An empty table gives no files.
    """
    folder = local_path(folder)
    content = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("html"))
    marked = content.withColumn("mark", F.sha1("html"))
    shared = marked.groupBy("mark").agg(F.max("key").alias("response"), F.count("*").alias("pages")).where("pages > 1 and response is not null")
    joined = marked.join(lookup(shared.select("mark", "response")), "mark", "left")
    refers = F.when(~F.col("key").eqNullSafe(F.col("response")), F.col("response"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = name = None
        for row in rows_of(batches):
            if out is None:
                name, squeeze = _new_file(folder), zlib.compressobj(6, zlib.DEFLATED, GZIP)
                store, path = _open(name)
                store.create_dir(path.rsplit("/", 1)[0])
                out = store.open_output_stream(path, compression=None)
            out.write(squeeze.compress(warc_record(*row, date)))
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    joined.select("key", "url", "html", refers.alias("refers_to")).mapInArrow(write, "archive string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def make_seekable(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member for each record, and an index of offsets beside each file.

    ``archives`` names the files in its column ``archive``; how they were
    compressed doesn't matter. Each is read as a stream, once. The index,
    ``<archive>.idx``, has a line for each record: offset, compressed length,
    record id. Returns blocks of neighbouring records (``archive``,
    ``offset``, ``length``), for reading them in parallel. An archive cut off
    within a record fails; an empty one gives no blocks.
    """
    folder = local_path(folder)
    spark = archives.sparkSession

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name,) in rows_of(batches):
            made = _new_file(folder)
            store, path = _open(made)
            store.create_dir(path.rsplit("/", 1)[0])
            whole, there = _open(name)
            offset, blocks = 0, [0]
            with whole.open_input_stream(there, compression=None) as source, store.open_output_stream(path, compression=None) as out, store.open_output_stream(f"{path}.idx", compression=None) as index:
                for fields, header, block in records_of(source):
                    squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = squeeze.compress(header + block + b"\r\n\r\n") + squeeze.flush()
                    out.write(member)
                    index.write(f"{offset}\t{len(member)}\t{fields.get('warc-record-id', '')}\n".encode())
                    offset += len(member)
                    if offset - blocks[-1] >= BLOCK:
                        blocks.append(offset)
            if offset > blocks[-1]:
                blocks.append(offset)
            sizes = [b - a for a, b in zip(blocks, blocks[1:])]
            yield pa.RecordBatch.from_pydict({"archive": pa.array([made] * len(sizes), pa.string()), "offset": pa.array(blocks[:-1], pa.int64()), "length": pa.array(sizes, pa.int64())})

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    spread.mapInArrow(rewrite, "archive string, offset long, length long").write.parquet(f"{folder}/blocks")
    return spark.read.parquet(f"{folder}/blocks")


def read_archives(blocks: DataFrame) -> DataFrame:
    """The records of seekable archives: page, URI, type, what a revisit refers to, and digest, length and text of the payload.

    A revisit holds no payload; its digest and length are those that it
    states. A response whose payload doesn't match its digest is an error.
    """
    schema = pa.schema({
        "page_id": pa.int64(), "uri": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
        "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
    })

    def records(stretches: Iterator[tuple]) -> Iterator[tuple]:
        for name, offset, length in stretches:
            store, path = _open(name)
            with store.open_input_file(path) as file:
                file.seek(offset)
                stretch = file.read_buffer(length)
            for fields, _, block in records_of(pa.BufferReader(stretch)):
                http, _, payload = block.partition(b"\r\n\r\n")
                stated = fields["warc-payload-digest"].removeprefix("sha1:")
                response = fields["warc-type"] == "response"
                if response and payload_digest(payload) != stated:
                    raise ValueError(f"{fields['warc-record-id']} doesn't match its digest")
                size = len(payload) if response else int(header_fields(http)["content-length"])
                yield page_of(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], page_of(fields.get("warc-refers-to")), stated, size, payload if response else None

    spread = blocks.select("archive", "offset", "length").repartition(max(1, blocks.count()), "archive", "offset")
    return spread.mapInArrow(lambda batches: in_batches(records(rows_of(batches)), schema, 64), from_arrow_schema(schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to archives, made seekable and read back."""
    folder = scratch_dir(spark, "archives")
    whole = write_archives(table(spark, data_dir, "pages"), f"{folder}/whole")
    found = read_archives(make_seekable(whole, f"{folder}/seekable"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
