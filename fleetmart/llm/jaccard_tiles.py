"""Exact Jaccard comparison of two sets of documents, partitioned into tiles of bounded size.

A *comparison group* (the ``meeting`` column) has a host side and a guest side. Each side is
hash-partitioned into blocks, and each host/guest pair of blocks is a tile that one task holds in
memory. A tile returns one row per document rather than one per matching pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetmart.llm.batches import (
    Batches,
    coalesce_batches,
    group_sorted_batches,
    append_columns,
)
from fleetmart.llm.components import union_find
from fleetmart.llm.skew import salted_join
from fleetmart.llm.staging import Stage
from fleetmart.llm.superminhash import encode_shingles
from fleetmart.llm.words import Words

BLOCK_BYTES = 2 << 20
BLOCK_DOCUMENTS = 512
SHINGLES_PER_CHUNK = 4096
OUTPUT_BATCH_ROWS = 10_000


def block_fraction(text: Column) -> Column:
    """Return the fraction of a block's capacity that a text occupies."""
    return greatest(octet_length(text) / BLOCK_BYTES, lit(1 / BLOCK_DOCUMENTS))


def hold_meetings(
    seats: DataFrame, texts: DataFrame, stage: Stage, shingle_words: int, percent: int
) -> DataFrame:
    """Compare the two sides of every comparison group on their full shingle sets.

    ``seats`` is a staged table of group assignments: the group id ``meeting``, the side flag
    ``is_host``, ``doc_id`` and its ``block_fraction`` as ``load``. The result has one row per
    assignment and tile. ``root`` is the lowest id in the document's connected component within
    that tile, ``reaches_host`` is whether the component contains a host, and ``is_split`` is
    whether the group spans multiple tiles.
    """
    is_host = col("is_host")
    block_counts = stage(
        seats.groupBy("meeting").agg(
            count("*").alias("count"),
            _count_blocks(is_host).alias("host_blocks"),
            _count_blocks(~is_host).alias("guest_blocks"),
        )
    )
    own_block = pmod(
        xxhash64("doc_id"), _choose_column(is_host, "host_blocks", "guest_blocks")
    )
    opposite_blocks = sequence(
        lit(0), _choose_column(is_host, "guest_blocks", "host_blocks") - 1
    )
    tile_coords = (
        _choose_column(is_host, "own", "opposite"),
        _choose_column(is_host, "opposite", "own"),
    )
    tiles = (
        salted_join(seats, block_counts, ["meeting"], "doc_id")
        .join(texts.select("doc_id", "text"), "doc_id")
        .select("*", own_block.alias("own"), explode(opposite_blocks).alias("opposite"))
        .select(
            xxhash64("meeting", *tile_coords).alias("tile"),
            *("text", "meeting", "is_host", "doc_id"),
            (col("host_blocks") * col("guest_blocks") > 1).alias("is_split"),
        )
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, shingle_words, percent),
            "meeting long, is_host boolean, doc_id long, is_split boolean,"
            " root long, reaches_host boolean",
        )
    )


def jaccard_match_matrix(
    texts: pa.Array, shingle_words: int, percent: int
) -> np.ndarray:
    """Return a boolean matrix of the text pairs whose Jaccard similarity is at least ``percent``.

    Every text must contain at least one word. Intersection sizes are computed by multiplying the
    incidence matrix of the shared shingles by its transpose, ``SHINGLES_PER_CHUNK`` columns at a
    time.
    """
    text_idx, shingle_ids = encode_shingles(Words(pc.ascii_lower(texts)), shingle_words)
    set_sizes = np.bincount(text_idx, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    shared_idx = np.flatnonzero(is_shared[shingle_ids])
    shared_idx = shared_idx[np.argsort(shingle_ids[shared_idx], kind="stable")]
    text_idx = text_idx[shared_idx]
    column_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_idx]]

    intersections = np.zeros((len(texts), len(texts)))
    num_columns = np.count_nonzero(is_shared)
    for start in range(0, num_columns, SHINGLES_PER_CHUNK):
        chunk = slice(*np.searchsorted(column_idx, [start, start + SHINGLES_PER_CHUNK]))
        incidence = np.zeros(
            (len(texts), min(SHINGLES_PER_CHUNK, num_columns - start)), np.float32
        )
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return 100 * intersections >= percent * (
        np.add.outer(set_sizes, set_sizes) - intersections
    )


def _compare_tiles(
    shingle_words: int, percent: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def label_components(tile: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, node_idx = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)
        left, right = np.nonzero(
            jaccard_match_matrix(tile["text"], shingle_words, percent)
        )
        roots = doc_ids[
            union_find(len(doc_ids), node_idx[left], node_idx[right])[node_idx]
        ]
        host_roots = roots[tile["is_host"].to_numpy(zero_copy_only=False)]
        assignments = tile.drop_columns(["tile", "text"])
        return append_columns(
            assignments, root=roots, reaches_host=np.isin(roots, host_roots)
        )

    return coalesce_batches(
        map(label_components, group_sorted_batches(batches, "tile")), OUTPUT_BATCH_ROWS
    )


def _count_blocks(on_side: Column) -> Column:
    """Return the number of blocks needed for one side of a comparison group."""
    num_blocks = least(ceil(F.sum(when(on_side, col("load")))), count_if(on_side))
    return greatest(num_blocks, lit(1))


def _choose_column(condition: Column, true_col: str, false_col: str) -> Column:
    return when(condition, col(true_col)).otherwise(col(false_col))
