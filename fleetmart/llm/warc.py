"""Spark column expressions for building and parsing WARC 1.1 records (ISO 28500).

A record is split into a ``header`` and a ``payload``. The header contains the WARC fields and, for
HTTP messages, the HTTP headers, preserved byte for byte.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END
DIGEST_LABEL = "sha256:"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def build_record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID so revisits can reference their response and reruns are deterministic."""
    name_hash = sha2(concat_ws(":", page_id.cast("string"), digest), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def build_page_header(
    page_id: Column,
    url: Column,
    digest: Column,
    size: Column,
    original_id: Column,
    date: str,
) -> Column:
    """Build a page's response record header, or a revisit header if ``original_id`` is not null.

    A missing URL defaults to ``about:blank``. Line breaks, tabs and spaces in the URL are
    percent-encoded to prevent header injection.
    """
    is_revisit = original_id.isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    target_uri = coalesce(nullif(url, lit("")), lit("about:blank"))
    for character in "\t\n\r ":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(page_id, digest),
        "WARC-Date": lit(date),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit(DIGEST_LABEL), digest),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id(original_id, digest)),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def get_warc_field(header: Column, name: str) -> Column:
    """Extract a WARC field by case-insensitive name, or return null if it is missing."""
    warc_fields = substring_index(header.cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(warc_fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def serialize_record(header: Column, payload: Column) -> Column:
    """Serialize a record to its on-disk bytes."""
    return concat(header, payload, lit(BLANK_LINE.encode()))


def matches_content_length(header: Column, payload: Column) -> Column:
    """Check that the size of the content block matches the WARC ``Content-Length`` field."""
    warc_fields = substring_index(header.cast("string"), BLANK_LINE, 1)
    block_length = (
        length(header) + length(payload) - octet_length(warc_fields) - len(BLANK_LINE)
    )
    return block_length.eqNullSafe(
        get_warc_field(header, "Content-Length").try_cast("long")
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a start line, one line per non-null field, and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(LINE_END, lit(start_line), *lines), lit(BLANK_LINE))
