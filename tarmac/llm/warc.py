"""Web archives: writing pages as WARC records, and reading chosen records back.

Writers add records to compressed archive files and return an index row per
record: archive, offset, length, URL and digest. Readers start from index rows.
They sort them by position, join neighbouring records into one byte range, and
fetch each range with a single read.
"""

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored, with_group
from tarmac.session import new_work_dir

# Shorter payloads are written in full even if repeated.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
# Records closer than the gap are fetched together, up to the range size.
GAP_BYTES, RANGE_BYTES = 1 << 16, 8 << 20
TASK_BYTES = 16 << 20

INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
         "refers_to long, archive string, offset long, length long")
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long, payload string")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def format_record(page: dict) -> bytes:
    """One record: a response with its payload, or a revisit that names one."""
    revisit = page["record_type"] == "revisit"
    payload = b"" if revisit else page["html"].encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    url = "".join(c for c in page["url"] or "" if c not in "\r\n")
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_name(page["page_id"]),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "X-Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    if revisit:
        fields["WARC-Refers-To"] = _record_name(page["refers_to"])
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The page of a record. A payload that doesn't fit its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page = {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload_digest": digest,
            "payload_bytes": int(fields["X-Payload-Length"]), "refers_to": None, "payload": None}
    if page["record_type"] == "revisit":
        page["refers_to"] = _page_id(fields["WARC-Refers-To"])
        return page
    payload = block.partition(b"\r\n\r\n")[2]
    if hashlib.sha256(payload).hexdigest() != digest or len(payload) != page["payload_bytes"]:
        raise ValueError(f"record of page {page['page_id']} is damaged")
    return page | {"payload": payload.decode()}


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        out, archive, offset = None, "", 0
        for batch in batches:
            rows = []
            for page in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # A repeated task writes new archives; only those of the
                    # task that succeeded are in the index.
                    archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(root, archive), compression=None)
                data = gzip.compress(format_record(page), 5, mtime=0)
                out.write(data)
                del page["html"]
                rows.append(page | {"archive": archive, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(rows, schema=INDEX_ARROW)
        if out is not None:
            out.close()

    return write


INDEX_ARROW = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                         for name, kind in (field.split() for field in INDEX.split(", "))])
RECORD_ARROW = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                          for name, kind in (field.split() for field in RECORD.split(", "))])


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with digest, size, record type and the page referred to.

    Only ids and digests are grouped, spread so that one payload held by
    many pages doesn't meet in one task; the pages themselves then look up whether they
    are revisits.
    """
    keyed = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.sha2("html", 256).alias("payload_digest"), F.octet_length("html").cast("long").alias("payload_bytes"))
    shared = keyed.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).select(
        F.col("page_id").alias("doc_id"), "payload_digest")
    revisits = stored(with_group(shared, "payload_digest", F.min, "refers_to").where("doc_id > refers_to")
                      .select(F.col("doc_id").alias("page_id"), "payload_digest", "refers_to").distinct(), "revisits")
    return keyed.join(revisits, ["page_id", "payload_digest"], "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))


def write_archives(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write a record for each row of ``page_id, url, html``.

    Returns the index table and the folder of the archives, which lies in the
    shared work folder. Of pages with equal payloads of at least 100 bytes the
    one with the smallest id is a response and the others are revisits of it;
    a page without an id is always a response. Null html is an empty payload.
    Rows that repeat the smallest id and its html are all responses.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    store, root = _file_system(folder)
    store.create_dir(root, recursive=True)
    names = INDEX_ARROW.names[:6]
    index = mark_revisits(pages).select(*names, "html").mapInArrow(_write(folder), INDEX)
    return stored(index, "archive-index"), folder


def byte_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Join records, sorted by archive and offset, that are worth one read."""
    group: list[dict] = []
    for row in rows:
        if group and (row["archive"] != group[0]["archive"]
                      or row["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP_BYTES
                      or row["offset"] + row["length"] - group[0]["offset"] > RANGE_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            for group in byte_ranges(batch.to_pylist()):
                start, last = group[0]["offset"], group[-1]
                with store.open_input_file(posixpath.join(root, last["archive"])) as file:
                    data = file.read_at(last["offset"] + last["length"] - start, start)
                pages = []
                for row in group:
                    at = row["offset"] - start
                    pages.append(parse_record(gzip.decompress(data[at:at + row["length"]])))
                yield pa.RecordBatch.from_pylist(pages, schema=RECORD_ARROW)

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, in any selection.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; revisits have no payload of their own.
    """
    places = index.select("archive", "offset", "length")
    # Index rows are tiny, so the number of tasks has to follow what they point at.
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(_read(folder), RECORD))
