"""Web archives that store equal payloads once.

Page ids are grouped by payload digest. The page with the smallest id among equal
payloads is written as a response; the others become revisit records that refer to
it. Digests that occur once drop out before the pages are joined to the rest, so
payloads are only shuffled if too many digests repeat to send them to every task.
Reading an archive back joins revisit records to the responses they refer to.

Archives are written by Spark's text writer, one archive per row with the end of a
record as line separator, so they can lie in any store that Spark reaches. They are
read whole, so their size is bounded by FILE_BYTES, whatever the size of the pages.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.common import stored
from waterline.session import work_path

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
DATE = "2024-03-01T00:00:00Z"
FILE_BYTES = 64 << 20
DIGITS, LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIELDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in base 32, upper case: five hexadecimal digits make four of base 32."""
    fifth = lambda k: F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), 5 * k + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*map(fifth, range(8))), DIGITS, LETTERS)


def resolve(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` of every page with ``payload_digest`` and ``refers_to``.

    ``refers_to`` is the smallest page_id with an equal payload, NULL for that page
    itself. NULL html is an empty payload. Rows that repeat the smallest page_id are
    responses too; rows with a NULL page_id refer to the smallest id there is.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = base32_sha1(F.col("html")).alias("payload_digest")
    firsts = (pages.select("page_id", digest).groupBy(F.col("payload_digest").alias("shared"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    firsts = stored(firsts, "payloads")
    marked = pages.select("*", digest).join(firsts, F.col("payload_digest") == F.col("shared"), "left")
    return marked.select("page_id", "url", "html", "payload_digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def record(date: str = DATE) -> Column:
    """A page as a WARC record, without the two line ends that close it."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP), F.col("html")))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))), line("WARC-Refers-To", name(F.col("refers_to"))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def _archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records joined until the next would exceed FILE_BYTES; a larger record is an archive of its own."""
    held, size = [], 0
    for batch in batches:
        for value in batch.column("value"):
            if held and size + len(value.as_buffer()) > FILE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(held)], pa.binary()).cast(pa.string())], ["value"])
                held, size = [], 0
            held.append(value.as_buffer().to_pybytes())
            size += len(held[-1]) + len(END)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(held)], pa.binary()).cast(pa.string())], ["value"])


def write(pages: DataFrame, path: str) -> None:
    """Write every page into archives of bounded size below ``path``, equal payloads once."""
    archives = resolve(pages).select(record().alias("value")).mapInArrow(_archives, "value string")
    archives.write.option("lineSep", END).option("maxRecordsPerFile", 1).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record."""
    at = 0
    while at < len(archive):
        split = archive.index(END.encode(), at)
        fields = dict(line.split(": ", 1) for line in archive[at:split].decode().split("\r\n")[1:])
        start, size = split + len(END), int(fields["Content-Length"])
        yield fields, archive[start:start + size]
        at = start + size + len(END)


def _page(name: str | None) -> int | None:
    return int(name[len("<urn:page:"):-1]) if name and name.startswith("<urn:page:") else None


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for fields, block in records(archive.as_py()):
                kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
                if kind == "response":
                    payload = block[block.index(END.encode()) + len(END):]
                    size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if found != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, digest, size, _page(fields.get("WARC-Refers-To"))))
            names = [f.split()[0] for f in FIELDS.split(", ")]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``; revisits take their payload's size from the response they refer to."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("content")
    found = stored(files.mapInArrow(_read, FIELDS), "records")
    responses = found.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("original")).agg(F.max("payload_bytes").alias("size"))
    needed = responses.join(found.where("record_type = 'revisit'").select(F.col("payload_digest").alias("original")).distinct(), "original", "left_semi")
    joined = found.join(stored(needed, "originals"), F.col("payload_digest") == F.col("original"), "left")
    return joined.select("page_id", "url", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared work folder, then list the records read back."""
    path = work_path(spark, "archive")
    write(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read(spark, path).drop("url")
