"""Conversion of legacy ARC archives to WARC, and reading both back.

An ARC file starts with a version block that names the fields of its record lines; each record is one
such line, then as many bytes as the line declares.  The converter reads the fields by the names of
that file's version and writes what WARC asks for beyond them: record ids (derived from the record, so
a repeated task writes the same ones), ISO timestamps, record types and payload digests.  Records whose
payload another record holds too become ``revisit`` records that refer to it.

Archives are written by Spark's text writer: the separator between two records serves as its line
separator, so the files are plain WARC (gzip-compressed as a whole) on any file system Spark can reach.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixlens.llm.common import stored

#: Fields of a record line where a file's version block does not name them.
ARC_FIELDS = {
    b"1": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"],
    b"2": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Result-code", b"Checksum", b"Location",
           b"Offset", b"Filename", b"Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Decoded bytes that one batch of records holds, unless a single record is larger.
BATCH_BYTES = 16 << 20
ARC_SCHEMA = "url string, ip string, date string, mime string, head binary, payload binary"
WARC_SCHEMA = "fields map<string,string>, head binary, payload binary"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers (with their blank line) and the payload; no headers if it is not HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def arc_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of one ARC file, without its version block."""
    names = ARC_FIELDS[b"1"]
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        values = line.rsplit(b" ", len(names) - 1)
        block = stream.read(int(values[-1]))
        if line.startswith(b"filedesc://"):
            version, _, rest = block.partition(b"\n")
            told = rest.split(b"\n")[0].split()
            names = told if len(told) > 4 else ARC_FIELDS.get(version.split()[0], names)
            continue
        found = dict(zip((n.lower() for n in names), (v.decode("utf-8", "replace") for v in values)))
        yield (found.get(b"url"), found.get(b"ip-address"), found.get(b"archive-date"), found.get(b"content-type"),
               *split_http(block))


def warc_records(stream: BinaryIO) -> Iterator[tuple]:
    """Named fields, HTTP headers and payload of the records of one WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = []
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.append((name.lower(), value.strip()))
        yield (fields, *split_http(stream.read(int(dict(fields)["content-length"]))))


def _read(spark: SparkSession, path: str, parse: Callable[[BinaryIO], Iterator[tuple]], schema: str) -> DataFrame:
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                data = io.BytesIO(content.as_py())
                packed = data.getbuffer()[:2] == b"\x1f\x8b"
                for row in parse(io.BufferedReader(gzip.GzipFile(fileobj=data)) if packed else data):
                    rows.append(row)
                    size += len(row[-1])
                    if size > BATCH_BYTES:
                        yield _batch(rows, kinds)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, schema)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files (``part-*``, plain or gzip) in a folder.

    An archive is read by one task; archives should stay well below 2 GB.
    """
    return _read(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files (``part-*``, plain or gzip) in a folder; field names in lower case."""
    return _read(spark, path, warc_records, WARC_SCHEMA)


def http_field(head: Column, name: str) -> Column:
    """The value of an HTTP header, or null."""
    found = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _iso(date: Column) -> Column:
    digits = F.when(date.rlike("^[0-9]{14}$"), date).otherwise("19700101000000")
    return F.regexp_replace(digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")


def _uuid(*parts: Column) -> Column:
    digest = F.sha1(F.concat_ws("\n", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                                                          "$1-$2-5$3-8$4-$5"), F.lit(">"))


def convert_arc(records: DataFrame, path: str, key_header: str, least_bytes: int = 1000) -> None:
    """Write ARC records as WARC files to the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the largest number in its
    HTTP header ``key_header`` is stored in full; the others become revisits that keep only their HTTP
    headers.  Records equal to it in all fields are stored in full as well.  Payloads without HTTP
    headers are ``resource`` records.  A missing or malformed date becomes 1970-01-01.
    """
    digest, key = F.sha1("payload"), http_field(F.col("head"), key_header).cast("long")
    marked = records.select(
        "*", digest.alias("digest"), F.octet_length("payload").alias("size"), key.alias("key"),
        _uuid(F.col("url"), F.col("date"), digest, F.base64("head")).alias("id"))
    shared = (marked.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max(F.struct("key", "id")).alias("whole"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    joined = marked.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("whole.id") != F.col("id"), F.lit(False))
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("id")), field("WARC-Date", _iso(F.col("date"))),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.col("size").cast("string")),
        field("WARC-Refers-To", F.when(revisit, F.col("whole.id"))),
        field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    record = F.concat(header.cast("binary"), block).cast("string").alias("value")
    joined.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def payload_index(warc: DataFrame, key_header: str) -> DataFrame:
    """One row per record read from WARC files: key, payload size and digest, type and whom it revisits.

    Size and digest of stored payloads are computed from their bytes; revisits carry those of the
    record they refer to.
    """
    revisit = F.col("fields")["warc-type"] == "revisit"
    rows = warc.select(
        http_field(F.col("head"), key_header).cast("long").alias("key"), F.col("fields")["warc-type"].alias("record_type"),
        F.when(revisit, F.col("fields")["x-payload-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("fields")["warc-record-id"].alias("id"), F.col("fields")["warc-refers-to"].alias("whole"))
    rows = stored(rows, "warc-index")
    wanted = rows.where("whole is not null").select(F.col("whole").alias("id")).distinct()
    whole = rows.join(wanted, "id").groupBy(F.col("id").alias("whole")).agg(F.max("key").alias("refers_to"))
    return rows.join(whole, "whole", "left").drop("id", "whole")
