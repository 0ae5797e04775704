"""Archive web pages as WARC records, deduplicating large payloads with revisit records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import ScratchStorage
from strata.llm.warc_source import read_archives

PAGE_HEADER = "X-Page-ID"
# The WARC 1.1 profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a WARC record for ``write_archives``.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with an identical payload of at least
    ``min_revisit_bytes``, the one with the largest id becomes the response and the others become revisits; null ids
    sort lowest. Duplicates are found by grouping on digests only. Rows with the same id and HTML produce duplicate
    records with the same record id. A null URL omits that header, and other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    originals = large_pages.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n_pages")
    )
    originals = ScratchStorage(pages.sparkSession, "page-records").store(
        originals.where(F.col("n_pages") > 1), "copied"
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    return pages.join(originals, "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.create_map(
            *(F.lit(PAGE_HEADER), F.col("page_id").cast("string")),
            *(F.lit("WARC-Profile"), F.when(is_revisit, _REVISIT_PROFILE)),
        ).alias("headers"),
        F.lit(200).alias("http_status"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def read_page_payloads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record type of each archived page, with the size and SHA-1 of its stored payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, the original
    page's id in ``refers_to``. Each payload is decoded once, regardless of how many revisits refer to it.
    """
    page_id = F.try_element_at("headers", F.lit(PAGE_HEADER.lower())).cast("long")
    responses = read_archives(spark, archive_dir, F.col("record_type") == "response")
    payloads = responses.select(
        F.col("record_id").alias("holder"),
        page_id.alias("holding_page"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ).distinct()
    records = read_archives(
        spark,
        archive_dir,
        F.col("record_type").isin("response", "revisit"),
        payloads=False,
    )
    payload_record_id = F.coalesce("refers_to", "record_id")
    pages = records.select(
        page_id.alias("page_id"), "record_type", payload_record_id.alias("holder")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("holding_page"))
    return pages.join(payloads, "holder", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID (version 8), so revisits can derive the original's id and task retries get the same ids."""
    hex_digest = F.sha2(F.concat_ws(":", "digest", page_id.cast("string")), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
