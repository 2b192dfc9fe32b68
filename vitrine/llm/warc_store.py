"""A content-addressed web archive.

Each payload is stored once, under its SHA-256 digest, however many pages
returned it. The exact header of every WARC record is kept apart from it; a
join on the digest puts the original records together again. Reading checks
every stored payload against its digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize, work_dir

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC headers write it: each 5 hexadecimal digits give 4 characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: str) -> Column:
    """A page and its payload: a page fetched again with another payload gets a record of its own."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col("sha1"), F.lit(">"))


def _header(page_id: str, refers_to: str, captured: datetime) -> Column:
    """The header of a page's record, each line ended by CR LF, with an empty line last."""
    revisit = F.col(refers_to).isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(page_id)),
        F.lit(f"WARC-Date: {captured.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", " ")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(refers_to))),
        F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> None:
    """Archive ``pages(page_id, url, html)`` in ``folder`` as the tables ``headers`` and ``payloads``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is
    a response and the others are revisits of it; pages with smaller payloads
    are all responses. Rows that repeat an id and a payload share its record
    type, and a row without an id is a response. Other columns are ignored.
    Records are dated ``captured``, or else the time of this call.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    digests = pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size"))
    digests = materialize(digests, "page-digests")
    first = digests.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    records = digests.join(first, "digest")
    refers_to = F.when((F.col("size") >= least_bytes) & (F.col("page_id") < F.col("keeper")), F.col("keeper"))
    records.withColumn("refers_to", refers_to).select("digest", _header("page_id", "refers_to", captured or datetime.now(timezone.utc)).alias("header")).write.parquet(f"{folder}/headers")
    # pages whose payload another page stores: mostly few, so that the payloads themselves need not be shuffled;
    # an id alone does not tell, as a page fetched again can have another payload
    elsewhere = F.coalesce(F.col("page_id") < F.col("keeper"), F.col("keeper").isNotNull())
    stored_elsewhere = materialize(records.filter(elsewhere).select(F.col("page_id").alias("other"), F.col("digest").alias("other_digest")), "repeated-pages")
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    kept = pages.join(stored_elsewhere, F.col("page_id").eqNullSafe(F.col("other")) & (F.col("digest") == F.col("other_digest")), "left_anti").select("digest", "payload")
    # rows that repeat the keeper's id, or that all lack one, would each store the payload: only these are shuffled
    again = materialize(records.filter(~elsewhere).groupBy("digest").count().filter("count > 1").select("digest"), "repeated-keepers")
    if again.isEmpty():
        kept.write.parquet(f"{folder}/payloads")
    else:
        once = kept.join(again, "digest", "left_semi").dropDuplicates(["digest"])
        kept.join(again, "digest", "left_anti").union(once).write.parquet(f"{folder}/payloads")


def _checked(payloads: DataFrame) -> DataFrame:
    wrong = F.concat(F.lit("payload does not match its digest "), F.col("digest"))
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(wrong).cast("binary")))


def _field(name: str, pattern: str) -> Column:
    return F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)


def _number(name: str) -> Column:
    return F.nullif(_field(name, "<urn:page:(-?[0-9]*):[A-Z2-7]+>"), F.lit("")).cast("long")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, digest, header`` of every record."""
    return spark.read.parquet(f"{folder}/headers").select(
        _number("WARC-Record-ID").alias("page_id"), _field("WARC-Type", "([a-z]+)").alias("record_type"), _number("WARC-Refers-To").alias("refers_to"), "digest", "header"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, record, payload``: each original record as written to a WARC file, and the page's full payload."""
    payloads = _checked(spark.read.parquet(f"{folder}/payloads"))
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    return read_headers(spark, folder).join(payloads, "digest").select("page_id", record.alias("record"), "payload")


def payload_facts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    Payloads are measured where they lie, once each, so that only their sizes
    and digests are joined to the headers.
    """
    facts = _checked(spark.read.parquet(f"{folder}/payloads")).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return read_headers(spark, folder).join(facts, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_round_trip(spark, root: str) -> DataFrame:
    """Archive the pages of the table folder ``root`` and describe the records read back."""
    folder = f"{work_dir(spark, 'archive')}/pages"
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return payload_facts(spark, folder)
