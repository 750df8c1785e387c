"""Parsers for the aircraft CSV files supplied by lessors, the registry and manufacturers.

The files have CRLF line endings, one header line and no quoting. A lookup file's layout can only
be detected from its header's field count, and lines with the wrong field count must be reported
rather than padded or truncated. The files are therefore read as text and then parsed against the
declared schema. A DataFrame of lines has the columns ``file_name``, ``line_id`` (any value that
sorts in file order) and ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fleetmart.functions.columns import any_of, first_matching_label, alias_columns
from fleetmart.functions.text import ascii_capitalize, file_path, percent_decode
from fleetmart.operators.constraints import REJECT_REASON
from fleetmart.operators.joins import lookup_join
from fleetmart.session import cut_lineage
from fleetmart.sources.folders import HadoopFolder


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


# All fields are strings, because a model such as 0429 must not be parsed as a number.
LESSOR_SCHEMA = _string_schema("aircraft_registration", "model", "manufacturer")
REGISTRY_SCHEMA = _string_schema(
    "aircraft_registration", "serial_number", "model", "manufacturer"
)
MASTER_SCHEMA = _string_schema("serial_number", "model")

LINE_END = "\r\n"
LOOKUP_FILE_PATTERN = r"lookup\.csv\z"
REGISTRY_FILE_PATTERN = r"registry_lookup\.csv\z"
MASTER_FILE_PATTERN = r"(?:\A|/)aircraft_([a-z]+)_master\.csv\.csv\z"


def read_lines(spark: SparkSession, directory: str, name_pattern: str) -> DataFrame:
    """Read the lines of files under ``directory`` whose relative path matches ``name_pattern``.

    A file may also be split into consecutive Spark part files: ``file_name=<path>/part-*``.
    Line IDs depend on how the scan splits the files, so they are checkpointed to keep them stable.
    """
    depth = HadoopFolder(spark, directory).depth()
    relative_path = regexp_replace(
        file_path(), rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    partition_value = regexp_extract(relative_path, r"\Afile_name=([^/]+)/part-", 1)
    file_name = when(partition_value == "", relative_path).otherwise(
        percent_decode(partition_value)
    )
    position = {
        "path": relative_path,
        "block": "_metadata.file_block_start",
        "line": monotonically_increasing_id(),
    }
    columns = {
        "line_id": struct(*alias_columns(position)),
        "file_name": file_name,
        "line_text": "value",
    }
    lines_df = spark.read.text(directory, lineSep=LINE_END, recursiveFileLookup=True)
    return cut_lineage(
        lines_df.filter(file_name.rlike(name_pattern)).select(alias_columns(columns))
    )


def parse_lookups(
    lines_df: DataFrame, required: Sequence[str] = ("aircraft_registration",)
) -> DataFrame:
    """Parse both lookup file layouts into one schema, setting ``reject_reason`` on invalid lines.

    If a header matches neither layout, the entire file is rejected.
    """
    header_width = col("header_width")
    is_registry = header_width == len(REGISTRY_SCHEMA)
    lessor_fields = _fields(LESSOR_SCHEMA)
    fields = {
        name: when(is_registry, value).otherwise(lessor_fields.get(name))
        for name, value in _fields(REGISTRY_SCHEMA).items()
    }
    layout = first_matching_label(
        {"registry": is_registry, "lessor": header_width == len(LESSOR_SCHEMA)}
    )
    reject_rules = {
        "bad_header": layout.isNull(),
        "wrong_width": size("fields") != header_width,
        "missing_value": any_of(fields[name].isNull() for name in required),
    }
    data_df = _split_data_lines(
        lines_df.filter(col("file_name").rlike(LOOKUP_FILE_PATTERN)),
        reject_rules["bad_header"],
    )
    return _select_parsed_columns(data_df, {"layout": layout, **fields}, reject_rules)


def parse_masters(lines_df: DataFrame) -> DataFrame:
    """Parse the manufacturers' master files, setting ``reject_reason`` on invalid lines.

    The manufacturer is only available from the file name.
    """
    masters_df = lines_df.filter(col("file_name").rlike(MASTER_FILE_PATTERN))
    manufacturer = ascii_capitalize(regexp_extract("file_name", MASTER_FILE_PATTERN, 1))
    return _parse_with_schema(
        masters_df, MASTER_SCHEMA, MASTER_SCHEMA.names
    ).withColumn("manufacturer", manufacturer)


def parse_registry(lines_df: DataFrame) -> DataFrame:
    """Parse registry files with the registry schema, regardless of their header."""
    registry_df = lines_df.filter(col("file_name").rlike(REGISTRY_FILE_PATTERN))
    return _parse_with_schema(registry_df, REGISTRY_SCHEMA, ["aircraft_registration"])


def _parse_with_schema(
    lines_df: DataFrame, layout: StructType, required: Sequence[str]
) -> DataFrame:
    fields = _fields(layout)
    reject_rules = {
        "wrong_width": size("fields") != len(layout),
        "missing_value": any_of(fields[name].isNull() for name in required),
    }
    return _select_parsed_columns(_split_data_lines(lines_df), fields, reject_rules)


def _split_data_lines(
    lines_df: DataFrame, is_file_rejected: Column | bool = False
) -> DataFrame:
    """Split lines into ``fields``, dropping empty lines and each file's header.

    The header is kept for error reporting if ``is_file_rejected`` is true, or if the file has
    non-CRLF line endings and is therefore read as one long header.
    """
    split_df = lines_df.withColumn("fields", split("line_text", ","))
    headers_df = split_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by(size("fields"), "line_id").alias("header_width"),
    )
    is_data_line = ((col("line_id") != col("header_id")) | is_file_rejected) & (
        col("line_text") != ""
    )
    return lookup_join(split_df, headers_df, "file_name").filter(
        is_data_line | col("line_text").contains("\n")
    )


def _fields(layout: StructType) -> dict[str, Column]:
    """Return a trimmed column per schema field; null if it is empty or the line is too short."""
    return {
        field.name: nullif(trim(get("fields", position)), lit("")).cast(field.dataType)
        for position, field in enumerate(layout)
    }


def _select_parsed_columns(
    data_df: DataFrame, fields: dict[str, Column], reject_rules: dict[str, Column]
) -> DataFrame:
    has_bad_line_endings = (col("line_id") == col("header_id")) & col(
        "line_text"
    ).contains("\n")
    reject_reason = first_matching_label(
        {"bad_line_ends": has_bad_line_endings, **reject_rules}
    )
    columns = alias_columns(fields | {REJECT_REASON: reject_reason})
    return data_df.select("file_name", "line_id", "line_text", *columns)
