"""Converting legacy ARC web archives to WARC, and reading both.

An ARC file opens with a record that states the format version and names the fields
of every later header line; version 1 has five and version 2 ten.  A record is one
such line and as many bytes as it declares.  WARC records are text headers and a
block, so Spark's text writer writes them, with the blank line that ends a record as
its separator; any bytes pass through unchanged.  Archives may be gzipped, whole or
by record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.session import materialize

CRLF = "\r\n"
#: Fields of the header line by format version.
ARC_FIELDS = {
    "1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    "2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"),
}
ARC_SCHEMA = ("archive string, offset bigint, url string, ip string, date string, content_type string, "
              "block binary, truncated boolean")
WARC_SCHEMA = "record_id string, type string, date string, uri string, refers_to string, digest string, block binary"
BATCH_BYTES = 8_000_000


def _arc_records(name: str, file: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one archive; lines that are no header, as after a damaged record, are skipped."""
    fields, offset = ARC_FIELDS["1"], 0
    while line := file.readline():
        at, offset = offset, offset + len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):
            parts = line.decode("utf-8", "replace").split()
        if len(parts) < 5 or not parts[-1].isdecimal():
            continue
        block = file.read(int(parts[-1]))
        offset += len(block)
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS.get(block[:1].decode("latin-1"), ARC_FIELDS["1"])
            continue
        row = dict(zip(fields, parts, strict=True))
        yield {"archive": name, "offset": at, "url": row["URL"], "ip": row["IP-address"], "date": row["Archive-date"],
               "content_type": row["Content-type"], "block": block, "truncated": len(block) < int(parts[-1])}


def _warc_records(name: str, file: io.BufferedIOBase) -> Iterator[dict]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        block = file.read(int(head.get("content-length", 0)))
        yield {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"), "date": head.get("warc-date"),
               "uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
               "digest": head.get("warc-payload-digest"), "block": block}


def _read(spark: SparkSession, folder: str, records: Callable, schema: str) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                raw = content.as_buffer()
                file = pa.BufferReader(raw)
                if raw[:2].to_pybytes() == b"\x1f\x8b":
                    file = gzip.GzipFile(fileobj=file)
                rows, held = [], 0
                for row in records(path.as_py(), io.BufferedReader(file)):
                    rows.append(row)
                    held += len(row["block"])
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kind)

    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    kind = pa.schema([(c.split()[0], types[c.split()[1]]) for c in schema.split(", ")])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(of, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the ARC files in a folder; a record cut short is marked ``truncated``."""
    return _read(spark, folder, _arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the WARC files in a folder."""
    return _read(spark, folder, _warc_records, WARC_SCHEMA)


def http_head(block: str = "block") -> Column:
    """The header of an HTTP response, with the blank line after it; all of a block that has none."""
    end = F.instr(F.decode(block, "ISO-8859-1"), CRLF * 2)
    return F.when(end > 0, F.call_function("substring", block, F.lit(1), end + 3)).otherwise(F.col(block))


def _uuid(*identity: Column) -> Column:
    """A record identifier that depends on nothing but the record."""
    digest = F.md5(F.concat_ws(" ", *identity))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *parts)


def warc_rows(records: DataFrame, newest_by: Column, least_bytes: int = 1000) -> DataFrame:
    """WARC headers for ARC records, as columns, with each record's ``block``.

    Of records with equal payloads of ``least_bytes`` or more, the one that is last by
    ``newest_by`` is the response.  The others become revisits that name it and keep
    only their HTTP header.  Records without an HTTP header have type ``resource``, and
    dates that are no time of day give a null ``date``.
    """
    head = http_head()
    size = F.length("block") - F.length("head")
    rows = (records.withColumn("head", head)
            .withColumns({
                "record_id": _uuid(F.col("archive"), F.col("offset"), F.col("url")),
                "bytes": size,
                "digest": F.sha1(F.call_function("substring", "block", F.length("head") + 1, size)),
                "warc_date": F.date_format(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                "rank": newest_by}))
    newest = materialize(
        rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
            F.max(F.struct("rank", "record_id")).alias("newest"), F.count("*").alias("copies"))
        .where("copies > 1").select(F.col("digest").alias("same"), F.col("newest.record_id").alias("response_id")),
        "repeated-payloads")
    joined = rows.join(newest, (F.col("digest") == F.col("same")) & (F.col("bytes") >= least_bytes), "left")
    revisit = F.col("response_id") != F.col("record_id")
    return joined.select(
        "record_id", F.when(revisit, "revisit").when(F.startswith("head", F.lit(b"HTTP/")), "response")
        .otherwise("resource").alias("type"),
        F.col("warc_date").alias("date"), "url", "ip", "content_type", "digest",
        F.when(revisit, F.col("response_id")).alias("refers_to"),
        F.when(revisit, F.col("head")).otherwise(F.col("block")).alias("block"))


def write_warc(rows: DataFrame, folder: str) -> None:
    """Write the rows as gzipped WARC files to a new folder."""
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise("")
    http = F.col("type") != "resource"
    head = F.concat(
        F.lit(f"WARC/1.0{CRLF}"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        field("Content-Length", F.length("block").cast("string")), F.lit(CRLF))
    record = F.concat(head.cast("binary"), "block").cast("string")
    rows.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def page_captures(records: DataFrame, folder: str) -> DataFrame:
    """Convert ARC records of numbered pages to WARC, and describe each page from the archives written.

    The crawler stored each page's number in the HTTP header ``X-Page-Id``.  The page
    of largest number is the response among equal payloads.  A revisit has no payload
    of its own: its size and digest are those of the response that it names.
    """
    head = http_head()
    number = F.regexp_extract(F.decode(head, "ISO-8859-1"), r"\r\nX-Page-Id: (\d+)", 1).try_cast("bigint")
    write_warc(warc_rows(records, newest_by=number), folder)
    payload = F.call_function("substring", "block", F.length(head) + 1, F.length("block"))
    captures = materialize(read_warc(records.sparkSession, folder).select(
        number.alias("page_id"),
        "record_id", "refers_to", "type", F.length(payload).cast("bigint").alias("bytes"), F.sha1(payload).alias("sha1")),
        "page-captures")
    responses = captures.where("type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("response_page"),
        F.col("bytes").alias("full_bytes"), F.col("sha1").alias("full_sha1"))
    return captures.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("full_sha1", "sha1").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("response_page").alias("refers_to"), "record_id")
