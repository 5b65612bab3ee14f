"""Web archives: write pages as WARC records with an index, read them back by
byte ranges."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm.tables import new_folder, stored

INDEX = "file string, offset long, length long, url string, payload_digest string, page_id long, record_type string, refers_to long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
#: Records nearer to each other than this are read in one go, up to READ bytes.
GAP, READ = 1 << 16, 1 << 23
#: Compressed bytes of records that one task reads, about.
TASK = 1 << 25
#: Names that Spark's file systems have and Arrow's know otherwise.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def address(spark: SparkSession, folder: str) -> str:
    """The full address of ``folder`` as tasks open it. Spark's file system settings
    complete a path without a scheme, so it means the same place as in Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.toUri().getScheme() is None:
        path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    scheme, _, rest = path.toUri().toString().partition(":")
    return f"{SCHEMES.get(scheme, scheme)}://{rest.removeprefix('//')}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest. A revisit has no payload but
    names the record that holds it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", digest


def parse(data: bytes) -> tuple[int | None, str | None, str, int | None, str, bytes | None]:
    """The fields of RECORD from one record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    block = rest[: int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    return number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, number(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"][5:], payload


def repeated(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """A stored table of the keys that occur more than once, with an aggregate.

    Joins with it need no grouping of their own, so Spark broadcasts it where it
    is small and else splits a key that holds very many rows."""
    return stored(rows.groupBy(key).agg(value, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), f"repeated-{key}")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into
    ``folder``, a path or address that all executors reach (see :func:`address`),
    and return the index: file, offset, length, URL and digest of every record.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of
    ``min_bytes`` or more, the smallest page_id is written as response and the
    others as revisits of it; rows that repeat that page_id are responses too,
    and null ids lose to any other. Every task writes a file of its own name,
    so a task that runs twice leaves a spare file that no index row names.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html).alias("digest"))
    first = repeated(rows.where(F.octet_length("html") >= min_bytes), "digest", F.min("page_id").alias("first"))
    refers_to = F.when(F.col("first").eqNullSafe(F.col("page_id")), None).otherwise(F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    folder = address(pages.sparkSession, folder)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            index = []
            for page_id, url, payload, to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                plain, digest = record(page_id, url, payload, to, date)
                packer = zlib.compressobj(1, wbits=31)
                data = packer.compress(plain) + packer.flush()
                out.write(data)
                index.append((name, at, len(data), url, digest, page_id, "response" if to is None else "revisit", to))
                at += len(data)
            if index:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index), kinds)], [c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    return stored(rows.mapInArrow(work, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects, one row each (see RECORD; a
    revisit has no payload).

    Index rows are dealt out and sorted by file and offset, and neighbouring
    byte ranges are read in one go. The records' sizes set the number of tasks,
    since index rows say little about it.
    """
    folder = address(index.sparkSession, folder)
    tasks = index.agg(F.ceil(F.coalesce(F.sum("length"), F.lit(0)) / TASK)).first()[0]
    spans = index.select("file", "offset", "length").repartitionByRange(max(1, int(tasks)), "file", "offset").sortWithinPartitions("file", "offset")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        file, run = None, []
        for batch in batches:
            for name, at, size in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if run and (name != file or at - sum(run[-1]) > GAP or at + size - run[0][0] > READ):
                    yield file, run
                    run = []
                file = name
                run.append((at, size))
        if run:
            yield file, run

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
        for name, run in runs(batches):
            with system.open_input_file(f"{path}/{name}") as source:
                start = run[0][0]
                data = source.read_at(max(at + size for at, size in run) - start, start)
            found = [parse(zlib.decompress(data[at - start : at - start + size], wbits=31)) for at, size in run]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], [c.split()[0] for c in RECORD.split(", ")])

    return spans.mapInArrow(work, RECORD)


def archive_round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write all pages as archives in the shared folder, read every record back
    and return what each says: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``. A revisit has the size of the payload that it
    refers to."""
    folder = new_folder(pages.sparkSession, "warc")
    index = write_archives(pages, folder, min_bytes)
    read = stored(
        read_records(index, folder).select(
            "page_id", F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to"
        ),
        "warc-records",
    )
    sizes = repeated(read, "payload_digest", F.max("own_bytes").alias("full_bytes"))
    return read.join(sizes, "payload_digest", "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
