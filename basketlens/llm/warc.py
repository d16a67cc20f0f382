"""Web archives: write pages as WARC records with an index, and read selected records back.

Every record is a gzip member of its own. Writing returns an index with the
file, offset, length, URL and payload digest of each record; it is stored
before anything is read, so a lost executor can't change which files count.
Reading sorts the wanted index entries by file and offset and joins
neighbouring byte ranges into one read.

Payloads that occur more than once are stored once: the page with the
largest id holds the ``response`` and the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.exact_dedup import mark_copies
from basketlens.llm.shared_files import new_folder, new_task_file, open_for_writing, read_range

INDEX = "page_id bigint, url string, payload_digest string, record_type string, file string, offset bigint, length bigint"
RECORD = ("page_id bigint, url string, payload string, payload_bytes bigint, payload_digest string, "
          "record_type string, refers_to bigint")
# Byte ranges with a smaller gap are read together, up to a total size.
LARGEST_GAP = 64 << 10
LARGEST_READ = 8 << 20
# Archive bytes that a task reads, roughly.
TASK_BYTES = 32 << 20


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page: dict, date: str) -> tuple[bytes, str]:
    """One WARC record, uncompressed, and the digest of its payload."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = page["keep_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page["page_id"])),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields += [("WARC-Refers-To", record_id(page["keep_id"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n", digest


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as archives below ``folder`` and return their index.

    A null page counts as empty, a null URL is left out of the record. Rows
    that repeat an id and a page are ``response`` records each. Other columns
    are ignored; an empty table gives an empty index and no archive.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html",
                         F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    revisits = (mark_copies(pages.select(F.col("page_id").alias("id"), "digest")).where(~F.col("kept"))
                .select(F.col("id").alias("copy_id"), F.col("digest").alias("copy_digest"), "keep_id").distinct())
    rows = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")),
                      "left").select("page_id", "url", "html", "keep_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for batch in batches:
            entries = []
            for page in (row for start in range(0, len(batch), 64) for row in batch.slice(start, 64).to_pylist()):
                if out is None:
                    path = new_task_file(folder, ".warc.gz")
                    out = open_for_writing(path)
                record, digest = record_bytes(page, date)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                kind = "response" if page["keep_id"] is None else "revisit"
                entries.append({"page_id": page["page_id"], "url": page["url"], "payload_digest": digest,
                                "record_type": kind, "file": path, "offset": offset, "length": len(member)})
                offset += len(member)
            if entries:
                yield pa.RecordBatch.from_pylist(entries, INDEX_FIELDS)
        if out is not None:
            out.close()

    index = f"{folder}/index"
    rows.mapInArrow(write, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


INDEX_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def parse_record(record: bytes) -> dict:
    """Fields of one uncompressed record; the payload of a revisit is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line for line in http.decode().split("\r\n") if line.startswith("Content-Length: ")]

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload.decode(), "payload_bytes": int(sizes[0].split(": ")[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To")}


def join_ranges(entries: list[dict]) -> Iterator[list[dict]]:
    """Group index entries, sorted by file and offset, into byte ranges to read at once."""
    group: list[dict] = []
    for entry in entries:
        if group and (entry["file"] != group[-1]["file"]
                      or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > LARGEST_GAP
                      or entry["offset"] + entry["length"] - group[0]["offset"] > LARGEST_READ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (or any selection of its rows) names.

    Returns page id, URL, payload (null for a revisit), the size and digest of
    the full payload, the record type and the id that a revisit refers to. A
    payload that doesn't have its record's digest raises an error. URLs come
    from the index, as they were given; records hold them percent-encoded.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64())])
        for batch in batches:
            for group in join_ranges(batch.to_pylist()):
                start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
                data = memoryview(read_range(group[0]["file"], start, end - start))
                records = []
                for entry in group:
                    at = entry["offset"] - start
                    record = parse_record(zlib.decompress(data[at:at + entry["length"]], 31))
                    payload = record["payload"]
                    if payload is not None and record["payload_digest"] != base64.b32encode(
                            hashlib.sha1(payload.encode()).digest()).decode():
                        raise ValueError(f"damaged record at {entry['offset']} of {entry['file']}")
                    records.append(record | {"url": entry["url"]})
                yield pa.RecordBatch.from_pylist(records, fields)

    size = index.agg(F.sum("length")).first()[0] or 0
    return (index.select("file", "offset", "length", "url")
            .repartitionByRange(-(-size // TASK_BYTES) or 1, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, RECORD))
