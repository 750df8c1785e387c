"""String helpers for ASCII case conversion and input file paths."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    overlay,
    replace,
    substring,
    translate,
    url_decode,
)

from fleetmart.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character if it is an ASCII letter, leaving the rest unchanged."""
    first_char = translate(
        substring(text, 1, 1), string.ascii_lowercase, string.ascii_uppercase
    )
    return overlay(text, first_char, 1)


def percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving ``+``, which means a space only in query strings."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def file_path() -> Column:
    """Return each row's source file path, percent-decoded so it can be passed to a reader."""
    return percent_decode(col("_metadata.file_path"))
