"""A content-addressed archive of WARC records.

An archive folder contains two Parquet tables. ``payloads`` stores deduplicated payloads keyed by
SHA-256 ``digest``, with their ``size`` and reference ``count``. ``headers`` stores each record's
raw ``header`` and payload digest; it is written last and serves as the commit marker. Joining the
two tables restores the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    sha2,
    when,
)

from fleetmart.llm.skew import find_duplicate_keys, salted_join
from fleetmart.llm.staging import materialize
from fleetmart.llm.warc import (
    DIGEST_LABEL,
    matches_content_length,
    build_page_header,
    get_warc_field,
    serialize_record,
)

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: str = UNKNOWN_DATE,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages that share a
    payload of at least ``min_revisit_bytes``, the lowest id becomes the response record and the
    others become revisit records that reference it. Smaller payloads always produce response
    records, but are still deduplicated in storage.

    Rows that tie for the lowest id are all responses. A page with a null id becomes a revisit if a
    duplicate with a non-null id exists. A missing URL defaults to ``about:blank``, and payloads are
    never truncated. Other columns are ignored, and empty input produces an empty archive.
    """
    page_id = col("page_id")
    hashed_df = _with_payload_digest(
        pages.select("page_id", "url", col("html").cast("binary").alias("payload"))
    )
    payloads = _store_payloads(hashed_df, folder, F.min(page_id).alias("first_page_id"))

    first_id = col("first_page_id")
    original_id = when(
        (col("size") >= min_revisit_bytes) & ~page_id.eqNullSafe(first_id), first_id
    )
    header = build_page_header(
        page_id, col("url"), col("digest"), col("size"), original_id, date
    )
    joined_df = salted_join(
        hashed_df.drop("payload"), payloads.drop("payload"), ["digest"], "page_id"
    )
    headers = joined_df.select(
        header.alias("header"), "digest", original_id.isNull().alias("has_payload")
    )
    materialize(headers, f"{folder}/headers")


def archive_records(records: DataFrame, folder: str) -> None:
    """Write existing records, given as binary ``header`` and ``payload`` columns, to a new archive.

    A null payload is treated as empty. A row with a null header keeps its payload, but is restored
    with a null ``record``. Duplicate rows are preserved, and payloads are never truncated. Other
    columns are ignored, and empty input produces an empty archive.
    """
    hashed_df = _with_payload_digest(records.select("header", "payload"))
    _store_payloads(hashed_df, folder)
    materialize(
        hashed_df.select("header", "digest", lit(True).alias("has_payload")),
        f"{folder}/headers",
    )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``header``, ``payload``, full ``record``, ``digest`` and ``full_size``.

    The last two describe the stored payload, which a revisit references but does not contain.
    Every payload is verified against its digest, and a missing or corrupt payload fails the read.
    """
    headers, payloads = (
        spark.read.parquet(f"{folder}/{name}") for name in ("headers", "payloads")
    )
    stored_payloads = payloads.select("digest", "count", col("payload").alias("stored"))
    error_message = concat(lit("missing or altered payload "), col("digest"))
    verified_payload = when(sha2("stored", 256) == col("digest"), col("stored"))
    payload = when(col("has_payload"), col("stored")).otherwise(lit(b""))
    return (
        salted_join(headers, stored_payloads, ["digest"], "header", "left")
        .withColumn("stored", verified_payload.otherwise(raise_error(error_message)))
        .select(
            "header",
            payload.alias("payload"),
            serialize_record(col("header"), payload).alias("record"),
            "digest",
            length("stored").cast("long").alias("full_size"),
        )
    )


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse restored page records, failing if a header's digest or length doesn't match its payload.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (both of the full payload),
    ``record_type``, ``refers_to`` (the original page of a revisit), ``url`` and ``record_bytes``.
    """
    header, digest = col("header"), col("digest")
    expected_digest = concat(lit(DIGEST_LABEL), digest)
    digest_matches = get_warc_field(header, "WARC-Payload-Digest") == expected_digest
    is_valid = digest_matches & matches_content_length(header, col("payload"))
    mismatch_error = raise_error(concat(lit("a header contradicts payload "), digest))
    return records.select(
        get_warc_field(header, "Page-ID").cast("long").alias("page_id"),
        col("full_size").alias("payload_bytes"),
        when(is_valid, digest).otherwise(mismatch_error).alias("payload_digest"),
        get_warc_field(header, "WARC-Type").alias("record_type"),
        get_warc_field(header, "Refers-To-Page-ID").cast("long").alias("refers_to"),
        get_warc_field(header, "WARC-Target-URI").alias("url"),
        length("record").cast("long").alias("record_bytes"),
    )


def _with_payload_digest(df: DataFrame) -> DataFrame:
    payload = coalesce("payload", lit(b""))
    return df.withColumns({"payload": payload, "digest": sha2(payload, 256)})


def _store_payloads(df: DataFrame, folder: str, *aggregations: Column) -> DataFrame:
    """Deduplicate payloads by their bytes and store them, failing on a digest collision."""
    distinct_df = df.groupBy("digest", "payload").agg(
        count("*").alias("count"), *aggregations
    )
    payloads = materialize(
        distinct_df.withColumn("size", length("payload")), f"{folder}/payloads"
    )
    if not find_duplicate_keys(payloads, "digest").isEmpty():
        raise ValueError("two different payloads have the same digest")
    return payloads
