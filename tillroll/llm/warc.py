"""WARC archives of web pages: write them, turn whole-file gzip into one member per
record, and read single records back by offset.

Some tools compress an archive as one gzip stream, in which no record can be reached
without inflating all before it. ``normalise`` inflates such a stream once, writes every
record as a gzip member of its own and puts an index of offsets beside the archive.

A page whose payload an earlier page has (by SHA-1) is stored as a revisit record that
refers to it. Archives lie in a folder that all executors share. A task that is run again
writes to a new file, and only files of finished tasks are read.

Edge cases: a null page has an empty payload; a null URL is left out of the record;
repeated rows are written as often as they occur, all as responses if theirs is the
smallest id; a null id is kept and comes after all others; an empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_dir
from tillroll.sources.tables import read_table

GZIP = 31
"""The zlib window setting for gzip members."""
CHUNK = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def open_shared(path: str, write: bool = False):
    """A file on any file system that pyarrow knows, for streaming."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_output_stream(name, compression=None) if write else system.open_input_file(name)


def with_earliest(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the smallest id of the pages with the same
    payload, where that is another page and the payload has ``least_bytes``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    firsts = (digests.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    # Pages join by id, so that a payload that very many pages share fills no single task.
    copies = (digests.select("page_id", "digest").join(firsts, "digest").where("page_id IS NULL OR page_id > refers_to")
              .select(F.col("page_id").alias("copy"), F.col("digest").alias("of"), "refers_to").distinct())
    return (digests.join(copies, F.col("page_id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("of")), "left")
            .select("page_id", "url", "html", "refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. Revisits keep the HTTP head, which tells the payload's length."""
    block = HTTP_HEAD.format(len(payload)).encode() + (payload if refers_to is None else b"")
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields, with names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Cut the inflated bytes of an archive into records."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            if (more := next(chunks, None)) is None:
                return False
            held.extend(more)
        return True

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's head")
        size = end + 4 + int(parse_head(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield bytes(held[:size])
        del held[:size]


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file with any number of members, read once from start to end."""
    member = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            if member.eof:
                member = zlib.decompressobj(GZIP)
            if out := member.decompress(data, CHUNK):
                yield out
            data = member.unused_data if member.eof else member.unconsumed_tail


def write_whole(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write the pages of ``with_earliest`` as archives of one gzip stream each, one archive
    per partition. Returns their ``archive`` paths; write that result before use, as every
    run of it writes new files."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, stream, path = None, None, f"{folder}/whole-{uuid4().hex}.warc.gz"
        for batch in batches:
            for page_id, url, html, refers_to in zip(*[c for c in batch.columns], strict=True):
                if target is None:
                    target, stream = open_shared(path, write=True), zlib.compressobj(3, zlib.DEFLATED, GZIP)
                target.write(stream.compress(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)))
        if target is not None:
            target.write(stream.flush())
            target.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each ``archive`` so that every record is a gzip member of its own, with an index
    file of one JSON line per record. Returns ``archive`` and ``index`` paths; write that
    result before use."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("archive").to_pylist()):
            name, offset = f"{folder}/records-{uuid4().hex}.warc.gz", 0
            with open_shared(path) as source, open_shared(name, True) as target, open_shared(name + ".index", True) as index:
                for content in split_records(inflate(source)):
                    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                    member = packer.compress(content) + packer.flush()
                    target.write(member)
                    head = parse_head(content[:content.index(b"\r\n\r\n")])
                    index.write(json.dumps({"id": head["warc-record-id"], "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset += len(member)
            yield pa.RecordBatch.from_pydict({"archive": [name], "index": [name + ".index"]})

    return archives.select("archive").mapInArrow(rewrite, "archive string, index string")


def read_record(member: bytes) -> dict:
    """The fields of one record. The digest and size of a stored payload are taken from its
    bytes; a revisit has those that its head tells."""
    content = zlib.decompress(member, GZIP)
    head, _, block = content.partition(b"\r\n\r\n")
    head, (http, _, payload) = parse_head(head), block[:-4].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := head.get(name, "")[10:-1]) else None
    revisit = head["warc-type"] == "revisit"
    return {"page_id": number("warc-record-id"), "url": head.get("warc-target-uri"),
            "payload_bytes": int(parse_head(http)["content-length"]) if revisit else len(payload),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:") if revisit
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": head["warc-type"], "refers_to": number("warc-refers-to"), "payload": None if revisit else payload}


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of normalised archives, each read by its place in the index."""
    schema = RECORDS if with_payload else RECORDS.removesuffix(", payload binary")
    columns = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, index in ((a, i) for b in batches for a, i in zip(*map(pa.Array.to_pylist, b.columns), strict=True)):
            with open_shared(archive) as source, open_shared(index) as entries:
                held, size = [], 0
                for line in entries.read().splitlines():
                    entry = json.loads(line)
                    source.seek(entry["offset"])
                    row = read_record(source.read(entry["length"]))
                    held.append({c: row[c] for c in columns})
                    size += row["payload_bytes"] if with_payload else 100
                    if size > 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(held, arrow)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, arrow)

    return archives.select("archive", "index").mapInArrow(read, schema)


def archived_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list the records as they are read back."""
    folder = run_dir(spark, "archives")
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)
    whole = write_whole(with_earliest(read_table(spark, source_dir, "pages")), folder).checkpoint()
    spread = lambda archives: archives.repartition(spark.sparkContext.defaultParallelism * 4)
    indexed = normalise(spread(whole), folder).checkpoint()
    return read_records(spread(indexed), with_payload=False).drop("url")
