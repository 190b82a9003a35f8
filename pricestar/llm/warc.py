"""Web archives that are indexed before they are read.

Every task writes its records to an archive of its own, one gzip member per record, and reports where each
record lies. This index decides what is read: byte ranges of the wanted records are sorted, near ones are joined,
and each is fetched with one read. Archives lie in a folder that all executors reach, on any file system that
pyarrow can open; files of failed or repeated tasks are in no index and so are never read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from pricestar.session import checkpointed

#: Payloads of fewer bytes are stored again each time.
REVISIT_BYTES = 1000

#: Ranges that are so near in a file are read together, up to a total of JOINED_BYTES.
GAP_BYTES = 64 << 10
JOINED_BYTES = 8 << 20

INDEX = "page_id {id}, url string, file string, offset long, length long, payload_digest string, payload_bytes long, record_type string, refers_to {id}"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Spark also writes local URIs with a single slash."""
    return fs.FileSystem.from_uri("/" + folder.removeprefix("file:").lstrip("/") if folder.startswith("file:") else folder)


def _record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page: dict, date: str) -> bytes:
    """One WARC 1.1 record as a gzip member: an HTTP response, or a revisit, which has no content but names the response that has it."""
    block = b""
    if page["record_type"] == "response":
        payload = (page["html"] or "").encode()
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": _record_id(page["refers_to"]), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record and the payload of its HTTP response, which is empty for a revisit."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def planned(pages: DataFrame) -> DataFrame:
    """Adds digest, size and record type: of equal large payloads, that with the largest id is stored, others refer to it.

    A null page counts as an empty one. Rows with a repeated id are all written.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("content"))
    repeated = rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("content").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    return rows.join(checkpointed(repeated.select("content", "stored")), "content", "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes", F.when(refers.isNotNull(), "revisit").otherwise("response").alias("record_type"), refers.alias("refers_to"))


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Archives all pages below `folder` and returns the index, one row per record."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = planned(pages)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    member = record(page, date)
                    file.write(member)
                    index.append(page | {"file": name, "offset": offset, "length": len(member)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(index, pa.schema([(f, batch.schema.field(f).type if f in batch.schema.names else pa.string() if f == "file" else pa.int64()) for f in names]))

    schema = INDEX.format(id=rows.schema["page_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]
    return checkpointed(rows.mapInArrow(written, schema))


def joined_ranges(records: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """Start, end and members of the reads that cover byte ranges (offset, length), given in order of offset."""
    start = end = 0
    members: list[int] = []
    for k, (offset, length) in enumerate(records):
        if members and (offset - end > GAP_BYTES or offset + length - start > JOINED_BYTES):
            yield start, end, members
            members = []
        if not members:
            start = end = offset
        end = max(end, offset + length)
        members.append(k)
    if members:
        yield start, end, members


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name: the row's columns, `read_type`, which the record itself has, and `payload`, null for revisits."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema) + ", read_type string, payload binary"

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        opened: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            files = batch.column("file").to_pylist()
            spans = list(zip(batch.column("offset").to_pylist(), batch.column("length").to_pylist(), strict=True))
            edges = [0, *(k for k in range(1, len(files)) if files[k] != files[k - 1]), len(files)]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                if first == last:
                    continue
                if opened is None or opened[0] != files[first]:
                    if opened:
                        opened[1].close()
                    opened = files[first], store.open_input_file(f"{root}/{files[first]}")
                for start, end, members in joined_ranges(spans[first:last]):
                    content = opened[1].read_at(end - start, start)
                    payloads, types = [], []
                    for offset, length in (spans[first + k] for k in members):
                        fields, payload = parse_record(content[offset - start : offset - start + length])
                        types.append(fields["WARC-Type"])
                        payloads.append(payload if types[-1] == "response" else None)
                    part = batch.slice(first + members[0], len(members))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(types, pa.string()), pa.array(payloads, pa.binary())], [*part.schema.names, "read_type", "payload"])
        if opened:
            opened[1].close()

    return index.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(fetched, schema)


def archive_report(pages: DataFrame, folder: str) -> DataFrame:
    """Archives the pages, reads every record back, and reports size, digest and kind of each.

    The kind is that of the record read back, as are size and digest of a stored payload; a revisit has those in the index.
    """
    records = read(write(pages, folder), folder)
    stored = F.col("read_type") == "response"
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("read_type").alias("record_type"),
        "refers_to",
    )
