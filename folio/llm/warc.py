"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Records are written and read with Spark's text source: a record ends with two
line breaks, which serve as the line separator of the writer. For reading, the
separator also holds the first header of the next record, which names the
archive's random id; no payload can contain it by accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hexadecimal digits make four base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, payload_digest, refers_to`` for every page.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id keeps the payload and the others refer to it. NULL html is
    an empty payload. Rows that repeat both id and payload are all responses.
    Only ids and digests are grouped; the digests that repeat are then joined
    to the pages, and a digest with very many pages is split by the join.
    """
    records = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    records = records.withColumn("payload_digest", payload_digest(F.col("payload")))
    originals = (records.where(F.octet_length("payload") >= min_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    other = F.col("_original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_original"))
    return (records.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when(other, F.col("_original"))).drop("_original")
            # A page without an id can refer to an original, yet NULL never is one.
            .select("page_id", "url", "payload", "payload_digest", "refers_to"))


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> str:
    """Write marked records with fresh headers to the new folder ``path``; returns the archive id.

    Line breaks in an address are percent-encoded.
    """
    archive = str(uuid.uuid4())
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(_first_lines(archive) + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name("refers_to"),
                                 F.lit("\r\nWARC-Profile: " + SAME_PAYLOAD))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    records.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)
    return archive


def _first_lines(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """``page_id, url, record_type, payload_digest, refers_to, payload`` of each record; revisits have no payload."""
    lines = spark.read.option("lineSep", END + _first_lines(archive)).text(path)
    head = F.substring_index("value", END, 1)
    field = lambda name, pattern="([^\r\n]*)": F.regexp_extract("_head", f"(?:^|\r\n){name}: {pattern}", 1)
    page = lambda name: F.expr(f"try_cast({name} AS long)")
    size = field("Content-Length").cast("int")
    skip = F.octet_length("_head") + len(END) + len(HTTP_HEAD)
    return (lines.withColumn("_head", head)
            .withColumn("_id", field("WARC-Record-ID", "<urn:page:([^>]*)>"))
            .withColumn("_to", field("WARC-Refers-To", "<urn:page:([^>]*)>"))
            .select(page("_id").alias("page_id"), field("WARC-Target-URI").alias("url"),
                    field("WARC-Type").alias("record_type"),
                    field("WARC-Payload-Digest", "sha1:(\\w*)").alias("payload_digest"),
                    page("_to").alias("refers_to"),
                    F.when(field("WARC-Type") == "response",
                           F.substring(F.col("value").cast("binary"), skip + 1, size - len(HTTP_HEAD))).alias("payload")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record with the size of its full payload; revisits take it from the response they refer to.

    Revisit headers are joined to the originals by payload digest. The
    original side has one row per digest, and the join splits a digest that
    very many revisits share.
    """
    heads = records.select("page_id", "url", "record_type", "refers_to", "payload_digest",
                           F.octet_length("payload").cast("long").alias("payload_bytes"))
    responses = heads.where("record_type = 'response'")
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes")
    originals = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.join(originals, "payload_digest", "left"))
