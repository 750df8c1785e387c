"""Deduplication of repeated runs of lines using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(SIGMOD 2003). A *window* is the shortest run, forwards or backwards from a line, that meets the
length threshold. Its minimum line hash is a *fingerprint*, so documents that share a window share
a fingerprint.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, starmap

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.llm.batches import Batches, slice_batches
from fleetmart.llm.documents import (
    KEY_COLUMNS,
    is_blank,
    with_document_key,
    select_keyed_texts,
)
from fleetmart.llm.skew import find_duplicate_keys, salted_join
from fleetmart.llm.staging import scratch_tables, materialize

# The most common boilerplate is a single short line, so by default runs of any length qualify.
MIN_LINES = 1
MIN_BYTES = 64
HASH_BYTES = 16

# ``nearby`` holds the hashes of the lines covered by a fingerprint's windows, ``lines`` holds their
# line numbers, and each entry of ``windows`` is an offset and length into both.
FINGERPRINT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "variant": pa.int32(),
        "fingerprint": pa.int64(),
        "nearby": pa.binary(),
        "lines": pa.list_(pa.int32()),
        "windows": pa.list_(pa.struct({"skip": pa.int32(), "size": pa.int32()})),
    }
)


def repeated_line_report(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_removed`` and ``removed_lines`` for each row.

    A line is removed if it is part of a run of at least ``min_lines`` lines or ``min_bytes`` bytes
    that also starts earlier: in a document with a lower id, or earlier in the same document. Runs
    are matched against the original input. Lines are split on line feeds, numbered from 0 and
    compared with surrounding ASCII whitespace stripped. Blank lines do not interrupt a run and are
    never removed. By default a single line is a run, so only the first occurrence of each line is
    kept; a higher ``min_lines`` preserves short repeats.

    Null and empty texts are unchanged. Rows with the same id and text get the same result; other
    rows with a duplicate or null id are ordered arbitrarily but deterministically. Texts may be of
    any length. Other columns are ignored, and empty input gives empty output.
    """
    return _deduplicate_lines(docs, min_lines, min_bytes).select(
        "row.doc_id",
        "row.text",
        F.size("removed").cast("long").alias("n_removed"),
        col("removed").alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove repeated lines from ``docs`` as in ``repeated_line_report``, preserving all columns.

    A document is dropped if removing its repeated lines leaves it blank.
    """
    is_emptied = (F.size("removed") > 0) & is_blank(col("row.text"))
    return (
        _deduplicate_lines(docs, min_lines, min_bytes)
        .where(~is_emptied)
        .select("row.*")
    )


def winnow(
    hashes: Sequence[bytes], sizes: Sequence[int], min_lines: int, min_bytes: int
) -> dict[int, list[range]]:
    """Map each fingerprint's position to the windows that select it, taking the rightmost tie."""
    num_lines = len(sizes)
    windows = set(_iter_minimal_windows(sizes, min_lines, min_bytes))
    for start, end in _iter_minimal_windows(sizes[::-1], min_lines, min_bytes):
        windows.add((num_lines - end, num_lines - start))
    windows_by_position = defaultdict(list)
    for window in starmap(range, sorted(windows)):
        windows_by_position[min(reversed(window), key=hashes.__getitem__)].append(
            window
        )
    return windows_by_position


def _iter_minimal_windows(
    sizes: Sequence[int], min_lines: int, min_bytes: int
) -> Iterator[tuple]:
    """Yield ``(start, end)`` of the shortest run from each line that meets either threshold."""
    for start in range(len(sizes)):
        for num_lines, num_bytes in enumerate(
            accumulate(sizes[start : start + min_lines]), 1
        ):
            if num_bytes >= min_bytes or num_lines == min_lines:
                yield start, start + num_lines
                break


def _deduplicate_lines(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return each ``row`` with its cleaned text, and the ``removed`` line numbers."""
    original_text = col("row.text")
    removed = col("removed")
    cleaned_text = when(removed.isNull(), original_text).otherwise(
        _remove_lines(original_text, removed)
    )
    # These lists grow with the corpus, so never broadcast them, however well they compress.
    duplicate_lines = _find_duplicate_lines(docs, min_lines, min_bytes).hint("merge")
    return (
        with_document_key(docs)
        .join(duplicate_lines, KEY_COLUMNS, "left")
        .select(
            col("row").withField("text", cleaned_text).alias("row"),
            coalesce(removed, array()).alias("removed"),
        )
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    """Return ``text`` without the lines whose numbers are in ``removed``.

    The split lines are bound to a lambda variable. As a column they would be inlined by any filter
    on the result, which would re-split the text for every line.
    """

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the sorted line numbers to be ``removed`` from each document that has duplicates.

    Positions are joined on their fingerprint and then extended in both directions to full windows.
    All positions of a fingerprint are extended at once by grouping on the covered lines, so a
    frequent line causes no pairwise explosion. Overlapping windows combine into maximal runs.
    """
    with scratch_tables(docs.sparkSession) as stage:
        fingerprint_fn = partial(_fingerprint_batches, min_lines, min_bytes)
        fingerprints = stage(
            select_keyed_texts(docs).mapInArrow(
                fingerprint_fn, from_arrow_schema(FINGERPRINT_SCHEMA)
            )
        )
        duplicate_keys = stage(find_duplicate_keys(fingerprints, "fingerprint"))
        matches = salted_join(
            fingerprints, duplicate_keys, ["fingerprint"], "key", "left_semi"
        )

        offset, size = col("skip"), col("size")
        runs = stage(
            matches.select("*", inline("windows")).select(
                substring("nearby", offset * HASH_BYTES + 1, size * HASH_BYTES).alias(
                    "run"
                ),
                F.slice("lines", offset + 1, size).alias("lines"),
                *KEY_COLUMNS,
            )
        )
        position = struct(*KEY_COLUMNS, col("lines")[0].alias("line"))
        first_occurrences = runs.groupBy("run").agg(
            F.min(position).alias("earliest"), count("*").alias("count")
        )
        repeated_runs = salted_join(
            runs, stage(first_occurrences.where("count > 1")), ["run"], "key"
        )
        return materialize(
            repeated_runs.where(position > col("earliest"))
            .select(*KEY_COLUMNS, explode("lines").alias("line"))
            .groupBy(*KEY_COLUMNS)
            .agg(sort_array(collect_set("line")).alias("removed"))
        )


def _fingerprint_batches(
    min_lines: int, min_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        keys = zip(batch["key"].to_pylist(), batch["variant"].to_pylist(), strict=True)
        rows = [
            (*key, *fingerprint)
            for key, text in zip(keys, texts, strict=True)
            for fingerprint in _fingerprint_text(text, min_lines, min_bytes)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(FINGERPRINT_SCHEMA))
        )


def _fingerprint_text(text: bytes, min_lines: int, min_bytes: int) -> Iterator[tuple]:
    lines = [line.strip() for line in text.split(b"\n")]
    line_numbers = [i for i, line in enumerate(lines) if line]
    hashes = [xxhash.xxh3_128_digest(line) for line in lines if line]
    sizes = [len(line) for line in lines if line]
    for position, windows in winnow(hashes, sizes, min_lines, min_bytes).items():
        span = slice(windows[0].start, max(window.stop for window in windows))
        yield (
            int.from_bytes(hashes[position][-8:], signed=True),
            b"".join(hashes[span]),
            line_numbers[span],
            [(window.start - span.start, len(window)) for window in windows],
        )
