"""Content-addressed web archive: payload bytes once, exact record headers apart.

An archive is a folder with two Parquet tables:

* ``payloads``: ``digest`` (SHA-256, lowercase hex) and the ``payload`` bytes, once each;
* ``headers``: one row per record, with the exact WARC/1.1 header block and the
  digest that names its payload.

A record is its header block, the payload found by joining on the digest, and the
closing blank lines.  A payload seen before is archived as a ``revisit`` record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.session import new_work_dir

#: Payloads of fewer bytes are always archived as responses; a revisit would save nothing.
REVISIT_BYTES = 100
PAGE_URN = "urn:x-page:"


def _line(name: str, value: Column) -> Column:
    """``name: value`` with its line end; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Archive one record per row of ``pages`` into the new folder ``folder``.

    A null payload counts as empty.  Of equal payloads of at least
    ``REVISIT_BYTES`` the record with the smallest key is the response and the
    others revisit it; rows that repeat that key too are responses.  Control
    characters in a URL, which would break the header, are percent-encoded as
    ``%20``; a null URL or key leaves its line or number out.  Other columns are not archived.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    bare = pages.select(
        F.col(key).alias("page"),
        F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Copies meet in each task before the shuffle, so a hot payload moves once per task.
    bare.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{folder}/payloads"
    )
    records = bare.select("page", "url", "digest", F.octet_length("payload").alias("bytes"))
    first = records.groupBy(F.col("digest").alias("of_digest")).agg(F.min("page").alias("first"), F.count("*").alias("n"))
    revisits = (F.col("bytes") >= REVISIT_BYTES) & (F.col("first") != F.col("page"))
    kind = F.when(F.coalesce(revisits, F.lit(False)), "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line(
            "WARC-Refers-To",
            F.when(kind == "revisit", F.concat(F.lit(f"<{PAGE_URN}"), F.col("first").cast("string"), F.lit(">"))),
        ),
        _line("WARC-Profile", F.when(kind == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(kind == "revisit", F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
    )
    shared = first.where("n > 1").drop("n")
    (
        records.join(shared, F.col("digest") == F.col("of_digest"), "left")
        .select("digest", header.cast("binary").alias("header"))
        .write.option("compression", "zstd")
        .parquet(f"{folder}/headers")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive, its fields parsed from the header, with its full payload.

    Columns: ``page_id`` (long), ``url``, ``record_type``, ``refers_to`` (long),
    ``payload_digest`` and ``payload_bytes`` (both of the full payload, for
    revisits too), ``header`` and ``payload``.  A stored payload that does not
    match its digest, or is missing, ends the read with an error.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    measured = payloads.select(
        F.col("digest").alias("stored"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    headers = spark.read.schema("digest string, header binary").parquet(f"{folder}/headers")
    text = F.decode("header", "UTF-8")

    def field(name: str, value: str = r"([^\r\n]*)") -> Column:
        return F.nullif(F.regexp_extract(text, rf"(?m)^{name}: {value}", 1), F.lit(""))

    good = F.col("payload_digest").eqNullSafe(F.col("digest"))
    verified = F.when(good, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload missing or damaged: "), F.col("digest")))
    )
    return headers.join(measured, F.col("digest") == F.col("stored"), "left").select(
        field("WARC-Record-ID", f"<{PAGE_URN}([^>]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", f"<{PAGE_URN}([^>]*)>").cast("long").alias("refers_to"),
        verified.alias("payload_digest"),
        "payload_bytes",
        "header",
        "payload",
    )


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original WARC records as bytes, one per row, ready to be written to ``.warc`` files."""
    end = F.lit("\r\n\r\n").cast("binary")
    body = F.when(F.col("record_type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return read_archive(spark, folder).select("page_id", F.concat("header", body, end).alias("record"))


def archived(pages: DataFrame, **columns: str) -> DataFrame:
    """Write ``pages`` to a new archive in the shared work folder and read it back."""
    folder = new_work_dir(pages.sparkSession, "web-archive")
    write_archive(pages, folder, **columns)
    return read_archive(pages.sparkSession, folder)
