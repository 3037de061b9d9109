"""A content-addressed web archive: payloads once, exact record headers apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.paths import join

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing when ``value`` is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str, revisit_bytes: int = 1000) -> None:
    """Archive ``pages`` (page_id, url, html) below the new folder ``path``.

    ``payloads`` holds each distinct payload once under its SHA-256 digest;
    ``records`` holds the exact WARC and HTTP header of every page with the
    digest of its payload.  The payload is the html in UTF-8, NULL being
    empty.  Of pages with equal payloads of at least ``revisit_bytes`` bytes,
    the one with the largest page_id is the response and the others are
    revisits of it; smaller ones are all responses, and so are pages without
    page_id.  A row that repeats a page_id and its payload gets the same record.
    Writing fails if two different payloads share a digest.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    bodies = pages.select("page_id", "url", payload.alias("payload"))
    bodies = bodies.withColumns({"digest": F.unhex(F.sha2("payload", 256)), "sha1": F.sha1("payload"),
                                 "bytes": F.length("payload").cast("bigint")})
    (bodies.groupBy("digest")
     .agg(F.first("payload").alias("payload"), (F.min("sha1") == F.max("sha1")).alias("same"))
     .select("digest", F.when(F.col("same"), F.col("payload"))
             .otherwise(F.raise_error(F.lit("different payloads share a digest"))).alias("payload"))
     .write.parquet(join(path, "payloads")))

    plain = bodies.select("page_id", "url", "digest", "sha1", "bytes")
    owners = (plain.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("owner")))
    # A URL can't break out of its header line.
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    revisit = F.coalesce(F.col("page_id") != F.col("owner"), F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", _urn(F.coalesce(F.col("page_id").cast("string"), F.lit("none")))),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("WARC-Refers-To", F.when(revisit, _urn(F.col("owner")))),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", (F.lit(len(HTTP_HEADER)) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes")))
              .cast("string")),
        F.lit("\r\n"), F.lit(HTTP_HEADER))
    (plain.join(owners, "digest", "left").select(header.alias("header"), "digest")
     .write.parquet(join(path, "records")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records, put together from headers and payloads: page_id,
    record_type, refers_to, url, record (the WARC record as bytes), payload,
    payload_bytes and payload_digest (SHA-1).

    The payload is what follows the headers in the record; a revisit's is that of
    the response it refers to.  Reading fails if stored bytes don't match their
    address, or a payload the digest in its record's header.
    """
    payloads = spark.read.parquet(join(path, "payloads"))
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("digest", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.lit("a payload doesn't match its digest"))).alias("stored"))
    def field(name: str, value: str = "(.*?)") -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?md)^{name}: {value}\r?$", 1), F.lit(""))
    records = spark.read.parquet(join(path, "records")).select(
        "digest", F.encode("header", "UTF-8").alias("head"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Digest", "sha1:(.*?)").alias("stated"))
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("stored"))
    start, size = F.octet_length("head"), F.octet_length("record")
    return (records.join(payloads, "digest")
            .withColumn("record", F.concat("head", body, F.lit(RECORD_END)))
            .withColumn("payload", F.when(revisit, F.col("stored")).otherwise(
                F.substring("record", start + 1, size - start - len(RECORD_END))))
            .withColumn("sha1", F.sha1("payload"))
            .select("page_id", "record_type", "refers_to", "url", "record", "payload",
                    F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                    F.when(F.col("sha1") == F.col("stated"), F.col("sha1")).otherwise(
                        F.raise_error(F.lit("a payload doesn't match its record's header"))).alias("payload_digest")))
