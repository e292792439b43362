"""Web archives (WARC 1.1): writing pages with an index, and reading selected records by byte range.

The index comes first: since every record's text is known before the write, its
archive, offset and length are sums over the records before it.  Spark's text
writer then writes the archives, one file each, with the blank lines that end a
record as line separator.  A reader takes any selection of index rows, sorts
them by file and offset, and joins neighbouring ranges into single reads.

Of pages with equal payloads, the one with the largest id is stored as a
response and the others as revisits that refer to it.  Null html is an empty
payload.  Null urls are left out of the record.  Rows with a null id are
responses only if no equal payload has an id.  Repeated rows give repeated
records.  An empty table gives no archive and an empty index.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored, table
from tessera.storage import fresh_path

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
ARCHIVE_BYTES = 32 << 20
READ_BYTES, GAP_BYTES = 4 << 20, 64 << 10

RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, as WARC digests are written."""
    digits = F.sha1(text)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(date: str) -> Column:
    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    response = F.col("refers_to").isNull()
    block = F.when(response, F.concat(F.lit(HTTP_HEAD), F.col("payload"))).otherwise(HTTP_HEAD)
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(response, "response").otherwise("revisit"),
        F.lit(f"\r\nWARC-Date: {date}"),
        header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                          F.lit(">"))),
        header("WARC-Target-URI", uri),
        header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        header("WARC-Profile", F.when(~response, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("X-Payload-Length", F.octet_length("payload").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_payload: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``path``; return the index.

    The index has ``file``, ``offset``, ``length``, ``url`` and ``digest`` per
    record.  Equal payloads of at least ``least_payload`` bytes are stored once.
    """
    spark = pages.sparkSession
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
            .withColumn("digest", base32_sha1(F.col("payload"))))
    shared = stored(rows.where(F.octet_length("payload") >= least_payload).groupBy("digest")
                    .agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_payloads")
    rows = rows.join(shared.drop("n"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("keep")), F.col("keep")))
    total = rows.agg(F.sum(F.octet_length("payload") + 600)).first()[0] or 0
    archives = int(total // ARCHIVE_BYTES) + 1
    order = ["page_id", "url", "digest"]
    records = rows.select(*order, F.pmod(F.xxhash64(*order), F.lit(archives)).alias("archive"),
                          _record(date).alias("record"))
    (records.repartition(archives, "archive").sortWithinPartitions("archive", *order)
     .select("archive", "record").write.partitionBy("archive").option("lineSep", END).text(path))
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = records.select(*order, "archive", F.octet_length("record").cast("long").alias("length")).withColumn(
        "offset", F.sum(F.col("length") + len(END)).over(before) - F.col("length") - len(END))
    names = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file")).withColumn(
        "archive", F.regexp_extract("file", r"archive=(\d+)/[^/]*$", 1).cast("long"))
    return index.join(names, "archive").select("file", "offset", "length", "url", "digest")


def _parse(record: bytes) -> tuple:
    """The page id, type, target, payload size and payload digest of one record; responses are measured anew."""
    head, _, block = record.partition(END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page, refers = (fields.get(k, "").strip("<>").removeprefix(RECORD_ID) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        payload = block[len(HTTP_HEAD):]
        size, found = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"damaged record of page {page}: digest {found}, expected {digest}")
    return int(page) if page else None, fields["WARC-Type"], int(refers) if refers else None, size, digest


def file_system(name: str) -> tuple[fs.FileSystem, str]:
    """The file system of an archive and its path there; Hadoop's names for S3 addresses are understood."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", name))


def _read_ranges(batches: Iterator[pa.RecordBatch],
                 locate: Callable[[str], tuple[fs.FileSystem, str]]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    opened, source = None, None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
        at = 0
        while at < len(rows):
            name, start, length = rows[at]
            end, to = start + length, at + 1
            while (to < len(rows) and rows[to][0] == name and rows[to][1] - end <= GAP_BYTES
                   and rows[to][1] + rows[to][2] - start <= READ_BYTES):
                end, to = rows[to][1] + rows[to][2], to + 1
            if name != opened:
                system, where = locate(name)
                opened, source = name, system.open_input_file(where)
            data = source.read_at(end - start, start)
            parsed = [_parse(data[o - start: o - start + n]) for _, o, n in rows[at:to]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parsed), types, strict=True)], names)
            at = to


def read_records(index: DataFrame,
                 locate: Callable[[str], tuple[fs.FileSystem, str]] = file_system) -> DataFrame:
    """Read the records that ``index`` selects (file, offset, length), near ranges of a file in one go.

    ``locate`` runs on the executors and turns the address of an archive into a
    PyArrow file system and a path; pass your own for stores that need other
    credentials or that PyArrow doesn't know by address.
    """
    ordered = (index.select("file", "offset", "length").repartitionByRange("file", "offset")
               .sortWithinPartitions("file", "offset"))
    return ordered.mapInArrow(lambda batches: _read_ranges(batches, locate), RECORDS)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: size, digest and type of every record."""
    path = fresh_path(spark, "archives")
    index = stored(write_archives(table(spark, base, "pages"), path), "archive_index")
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
