"""Web archives: write pages as WARC records with an index, and read selected records back.

Each task writes gzip-compressed records to an archive file of its own in shared storage and
reports one index row per record: file, offset, length, URL and digest.  The index is saved
before anything is read.  A read takes any selection of index rows, sorts them by place,
merges neighbouring byte ranges into one request each and yields the parsed records.  A task
that runs again writes a new file, and only the files of finished tasks are in the index.

Records with the same payload are stored once: the others are ``revisit`` records that name
the record holding the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_folder

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000
#: Ranges closer than this are read in one request of at most ``READ_BYTES``.
GAP_BYTES = 64 * 1024
READ_BYTES = 8 * 1024 * 1024
#: Index rows of this stretch of a file are read by one task.
STRETCH_BYTES = 16 * 1024 * 1024

_INDEX = (
    "page_id bigint, url string, file string, offset bigint, length bigint, payload_digest string, "
    "record_type string, refers_to bigint"
)
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows in the columns of a schema, with exact ids beside NULLs."""
    columns = {field.split()[0]: list(values) for field, values in zip(schema.split(", "), zip(*rows, strict=True), strict=True)}
    return pd.DataFrame({k: pd.array(v, "Int64") if k in ("page_id", "refers_to") else v for k, v in columns.items()})


def _record_id(page_id: int | None) -> str:
    """The page id as the low 64 bits of a UUID; a random UUID without one."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.UUID(int=page_id & (2**64 - 1))}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id[10:-1]).int
    return None if value >= 2**64 else value - 2**64 if value >= 2**63 else value


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += [
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """The fields of one record as in ``read_records``; raises if the payload misses its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    stored = warc["warc-type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
    refers_to = None if stored else _page_id(warc["warc-refers-to"])
    return (
        _page_id(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], refers_to,
        int(_headers(http)["content-length"]), digest, payload if stored else None,
    )


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload another page, of the largest id, stores."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(
        F.col("bytes") >= REVISIT_BYTES
    )
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes every row as a WARC record below ``folder`` and returns the saved index.

    ``pages`` holds ``page_id``, ``url`` and ``html``.  A NULL html is an empty payload, a NULL
    url leaves the record without a target; repeated rows are written once each; a row
    with a NULL ``page_id`` is stored in full under a random record id; other columns are ignored.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Ids travel as text: pandas would turn whole numbers beside NULLs into inexact floats.
    rows = (
        pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
        .join(revisits(pages), ["page_id", "digest"], "left")
        .select(F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
    )

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, offset = f"{folder}/records/{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                if out is None:
                    store, local = _open(path)
                    store.create_dir(local.rpartition("/")[0])
                    out = store.open_output_stream(local, compression=None)
                index = []
                for page_id, url, html, target in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"], strict=True):
                    payload, page_id, refers_to = (html or "").encode(), number(page_id), number(target)
                    digest = hashlib.sha1(payload).digest()
                    packer = zlib.compressobj(1, wbits=31)
                    data = packer.compress(_record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                    out.write(data)
                    index.append((page_id, url, path, offset, len(data), digest.hex(), "response" if refers_to is None else "revisit", refers_to))
                    offset += len(data)
                yield _frame(index, _INDEX)
        finally:
            if out is not None:
                out.close()

    rows.mapInPandas(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the selected index rows, with their payload (NULL for revisits)."""

    def spans(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
        """Merged ranges: file, start, and the (offset, length) of the records inside."""
        file, start, end, inside = "", 0, 0, []
        for name, offset, length in rows:
            if inside and (name != file or offset > end + GAP_BYTES or offset + length - start > READ_BYTES):
                yield file, start, inside
                inside = []
            if not inside:
                file, start = name, offset
            inside.append((offset, length))
            end = offset + length
        if inside:
            yield file, start, inside

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for batch in batches for r in zip(batch["file"], batch["offset"], batch["length"], strict=True))
        name, source = None, None
        for file, start, inside in spans(rows):
            if file != name:
                store, local = _open(file)
                name, source = file, store.open_input_file(local)
            source.seek(start)
            data = source.read(inside[-1][0] + inside[-1][1] - start)
            records = [parse_record(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in inside]
            yield _frame(records, _RECORD)

    # Index rows are small but stand for many bytes, so the bytes decide the number of tasks.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // STRETCH_BYTES
    return (
        index.select("file", "offset", "length")
        .repartition(tasks, "file", F.floor(F.col("offset") / STRETCH_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInPandas(read, _RECORD)
    )


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in a fresh shared folder and returns what the archives hold, without payloads."""
    index = write_archives(pages, new_folder(pages.sparkSession, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
