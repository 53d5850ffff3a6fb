"""A content-addressed web archive.

Each record's exact header is kept in one table and each different payload
once in another, keyed by its SHA-256 digest. Records that repeat a payload
are written as revisits. Joining the tables gives back the original records,
byte for byte; payloads are checked against their digest when they are read.
"""

from __future__ import annotations

import base64
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barcast.llm.storage import stored
from barcast.sources.storage import run_dir
from barcast.sources.tables import read_table

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """Base32 of a column of hexadecimal digests."""
    def encode(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else base64.b32encode(bytes.fromhex(v)).decode() for v in values.to_pylist()], pa.string())

    encode.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, StringType())(hexadecimal)


def record_id(key: Column) -> Column:
    """A record name derived from the row's key."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(key.cast("string").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, written: datetime | None = None) -> None:
    """Archive ``(page_id, url, html)`` rows under ``path``, one record each.

    Among equal payloads of at least ``min_bytes`` bytes, the row with the
    smallest ``page_id`` becomes the response and the others revisit it;
    shorter payloads are all responses. A null page has an empty payload, a
    null url an empty target. Other columns are ignored. Ids must be unique.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.sha2(payload, 256).alias("digest"),
                        F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("size"))
    rows = stored(rows, "archive-rows")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    first = stored(first, "archive-firsts")
    revisits = (F.col("page_id") != F.col("first")) & (F.col("size") >= min_bytes)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    moment = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Date", F.lit(moment)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1_32")),
        F.when(revisits, F.concat(line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", record_id(F.col("first"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", block.cast("string")), F.lit("\r\n"), http)
    (rows.withColumn("sha1_32", base32(F.col("sha1"))).join(first, "digest")
     .select("page_id", "digest", header.alias("header"), F.when(revisits, F.col("first")).alias("refers_to"))
     .write.parquet(f"{path}/headers"))
    (pages.select("page_id", payload.alias("payload")).join(first.withColumnRenamed("first", "page_id"), "page_id")
     .select("digest", "payload").write.parquet(f"{path}/payloads"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads by digest; a payload that does not match its digest is an error."""
    rows = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    return rows.withColumn("payload", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archived records ``(page_id, record, payload)``: exact record bytes, and the full payload even of revisits."""
    joined = spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "digest")
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return joined.select("page_id", F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"), "payload")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: size and digest recomputed from the stored payload, type and reference from its header."""
    payloads = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1"))
    payloads = payloads.select("digest", "payload_bytes", base32(F.col("sha1")).alias("payload_digest"))
    kind = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1)
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder and list the records read back from it."""
    path = run_dir(spark, "web-archive")
    write_archive(read_table(spark, root, "pages"), path)
    return read_index(spark, path)
