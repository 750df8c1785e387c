"""Remove long repeated spans of text using a compacted De Bruijn graph.

Each n-gram of ``window`` words is an *edge* from the *node* of its first ``window - 1`` words to
the node of its last ``window - 1`` words, so a document is a walk through the graph.

1. Minimizers select the candidate *regions* that may contain a repeated edge. Equal edges have the
   same minimizer, so there are no false negatives, and most unique text never enters the graph.
2. A node is a *junction* unless all walks share the same incoming edge and the same outgoing edge.
3. Joining the junctions back to their positions splits the walks into non-branching *paths*, as in
   Minkin, Pham and Medvedev, "TwoPaCo" (Bioinformatics 2017). All occurrences of an edge lie in
   complete copies of one path, so the edge is repeated if and only if that path is.
4. The words of each path are read from its source position and compared by cryptographic digest.
   Node hash collisions can only add split points, which does not affect the result.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    monotonically_increasing_id,
    struct,
)

from fleetmart.llm.batches import (
    Batches,
    counts_to_offsets,
    enumerate_runs,
    to_list_array,
    slice_batches,
    append_columns,
)
from fleetmart.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    with_document_key,
    select_keyed_texts,
)
from fleetmart.llm.skew import find_duplicate_keys, salted_join
from fleetmart.llm.staging import Stage, scratch_tables, materialize
from fleetmart.llm.words import Words, ngram_hashes, ngram_starts, mix64
from fleetmart.session import shuffle_tasks

DEFAULT_WINDOW_WORDS = 50
SPAN_SCHEMA = f"{KEY_SCHEMA}, first long, end long"


def remove_repeated_spans(
    docs: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans``
    for each input row. A span runs from the zero-based word index ``first`` to ``end``, exclusive.

    Repeats are detected on the original input, both within and across documents, and every
    occurrence is removed, including the first. Words are split on ASCII whitespace and compared
    without normalisation. The remaining words are joined with a single space.

    Null or blank text yields an empty string. Ids are not used for matching, so rows with null or
    duplicate ids are ordinary documents, and duplicate rows count as repeats. Texts may be of any
    length. Other columns are ignored, and empty input yields empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    with scratch_tables(docs.sparkSession) as stage:
        regions = _find_candidate_regions(select_keyed_texts(docs), window, stage)
        paths = _find_path_occurrences(regions, window, stage)
        digest_cols = ["digest_high", "digest_low"]
        duplicate_digests = stage(find_duplicate_keys(paths, *digest_cols))
        spans = materialize(
            _collect_spans_per_document(
                salted_join(paths, duplicate_digests, digest_cols, "key", "left_semi")
            )
        )
    return (
        with_document_key(docs)
        .select(
            *KEY_COLUMNS, col("row.doc_id").cast("long").alias("doc_id"), "row.text"
        )
        .join(spans, KEY_COLUMNS, "left")
        .drop(*KEY_COLUMNS)
        .mapInArrow(
            _remove_spans,
            "doc_id long, text string, n_words long, n_removed long,"
            " spans array<struct<first long, end long>>",
        )
    )


def _find_candidate_regions(texts: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return the regions whose minimizers occur more than once.

    Each region has its ``text``, the index of its ``first`` word and a unique id in ``stretch``.
    """
    minimizer_runs = stage(
        texts.mapInArrow(
            partial(_compute_minimizer_runs, window), f"{SPAN_SCHEMA}, minimizer long"
        )
    )
    duplicate_minimizers = stage(find_duplicate_keys(minimizer_runs, "minimizer"))
    spans = stage(
        _collect_spans_per_document(
            salted_join(
                minimizer_runs, duplicate_minimizers, ["minimizer"], "key", "left_semi"
            )
        )
    )
    schema = f"{KEY_SCHEMA}, first long, text binary"
    regions = texts.join(spans, KEY_COLUMNS).mapInArrow(_extract_regions, schema)
    return stage(regions.withColumn("stretch", monotonically_increasing_id()))


def _find_path_occurrences(regions: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return the source position and digest of each occurrence of a non-branching path."""
    node_visits = (
        regions.select("stretch", "text")
        .repartition(shuffle_tasks(regions.sparkSession), "stretch")
        .mapInArrow(
            partial(_emit_node_visits, window),
            "stretch long, position long, node long, edges long",
        )
    )
    is_junction = (F.min("edges") != F.max("edges")).alias("branches")
    node_stats = node_visits.groupBy("node").agg(is_junction, count("*").alias("count"))
    junctions = stage(node_stats.filter("branches").drop("branches"))
    split_points = (
        salted_join(node_visits, junctions, ["node"], "stretch", "left_semi")
        .groupBy("stretch")
        .agg(collect_list("position").alias("cuts"))
    )
    schema = f"{SPAN_SCHEMA}, digest_high long, digest_low long"
    return stage(
        regions.join(split_points, "stretch", "left").mapInArrow(
            partial(_split_at_junctions, window), schema
        )
    )


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(KEY_COLUMNS).agg(
        collect_set(struct("first", "end")).alias("spans")
    )


def _compute_minimizer_runs(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive edges that share a minimizer.

    An edge's minimizer is the smallest hash among its n-grams, with n a third of ``window``.
    """
    ngram_size = max(window // 3, 1)
    ngrams_per_window = window - ngram_size + 1
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        row_idx, edge_starts = ngram_starts(words.bounds, window)
        hashes = ngram_hashes(words.hashes(), ngram_size)
        minimizers = _sliding_window_min(hashes, ngrams_per_window)[edge_starts]
        # A new occurrence of the minimizer also starts a run, so equal edges never share a run.
        is_run_start = (hashes[edge_starts + ngrams_per_window - 1] == minimizers) | (
            edge_starts == words.bounds[row_idx]
        )
        is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
        run_starts = np.flatnonzero(is_run_start)
        positions = edge_starts[run_starts] - words.bounds[row_idx[run_starts]]
        yield append_columns(
            batch.select(KEY_COLUMNS).take(row_idx[run_starts]),
            first=positions,
            end=positions + np.diff(run_starts, append=len(edge_starts)) + window - 1,
            minimizer=minimizers[run_starts].view(np.int64),
        )


def _extract_regions(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        in_span = _span_mask(words, batch["spans"])
        row_idx, starts, ends = _find_word_runs(words, in_span)
        yield append_columns(
            batch.select(KEY_COLUMNS).take(row_idx),
            first=starts,
            text=_join_words(words, in_span, counts_to_offsets(ends - starts)),
        )


def _emit_node_visits(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one row per node visit, with a hash of its incoming and outgoing ``edges``."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes()
        row_idx, node_starts = ngram_starts(words.bounds, window - 1)
        _, edge_starts = ngram_starts(words.bounds, window)
        out_edges = np.zeros(len(hashes), np.uint64)
        out_edges[edge_starts] = ngram_hashes(hashes, window)[edge_starts]
        yield append_columns(
            batch.select(["stretch"]).take(row_idx),
            position=node_starts - words.bounds[row_idx],
            node=ngram_hashes(hashes, window - 1)[node_starts].view(np.int64),
            edges=(mix64(out_edges[node_starts - 1]) + out_edges[node_starts]).view(
                np.int64
            ),
        )


def _split_at_junctions(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split each region into paths at its junctions and compute the digest of each path."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        is_split = np.zeros(len(words.starts), bool)
        is_split[_to_batch_positions(words, batch["cuts"], batch["cuts"].flatten())] = (
            True
        )
        is_split[words.bounds[:-1]] = is_split[words.bounds[1:] - window + 1] = True
        splits = np.flatnonzero(is_split)
        split_rows = np.searchsorted(words.bounds, splits, "right") - 1
        is_path = split_rows[:-1] == split_rows[1:]
        row_idx = split_rows[:-1][is_path]
        starts = splits[:-1][is_path]
        ends = splits[1:][is_path] + window - 1

        data = words.data.tobytes()
        byte_ranges = zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        digests = b"".join(
            [hashlib.sha256(data[start:stop]).digest() for start, stop in byte_ranges]
        )
        digest_parts = np.frombuffer(digests, np.int64)
        doc_offsets = batch["first"].to_numpy()[row_idx] - words.bounds[row_idx]
        yield append_columns(
            batch.select(KEY_COLUMNS).take(row_idx),
            first=starts + doc_offsets,
            end=ends + doc_offsets,
            digest_high=digest_parts[0::4],
            digest_low=digest_parts[1::4],
        )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        in_span = _span_mask(words, batch["spans"])
        retained_offsets = counts_to_offsets(~in_span)[words.bounds]
        row_idx, starts, ends = _find_word_runs(words, in_span)
        spans = pa.StructArray.from_arrays([starts, ends], ["first", "end"])
        yield append_columns(
            batch.select(["doc_id"]),
            text=_join_words(words, ~in_span, retained_offsets).view(pa.string()),
            n_words=words.counts,
            n_removed=words.counts - np.diff(retained_offsets),
            spans=to_list_array(
                spans, counts_to_offsets(np.bincount(row_idx, minlength=len(batch)))
            ),
        )


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, computed by doubling the width."""
    widths = [1 << power for power in range((width - 1).bit_length())]
    for current_width, next_width in pairwise([*widths, width]):
        values = np.minimum(
            values[: current_width - next_width], values[next_width - current_width :]
        )
    return values


def _to_batch_positions(
    words: Words, row_lists: pa.ListArray, positions: pa.Array
) -> np.ndarray:
    """Convert row-relative word ``positions``, grouped as in ``row_lists``, to batch indices."""
    row_idx, _ = enumerate_runs(row_lists.value_lengths().fill_null(0).to_numpy())
    return words.bounds[row_idx] + positions.to_numpy()


def _span_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that fall within any of their row's ``spans``."""
    start_counts, end_counts = (
        np.bincount(
            _to_batch_positions(words, spans, positions),
            minlength=len(words.starts) + 1,
        )
        for positions in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_word_runs(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and exclusive end of each maximal run of words in ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[words.bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    return row_idx, starts - words.bounds[row_idx], ends - words.bounds[row_idx]


def _join_words(words: Words, mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group the words selected by ``mask`` at ``offsets`` and join each group with spaces."""
    return pc.binary_join(to_list_array(words.strings().filter(mask), offsets), b" ")
