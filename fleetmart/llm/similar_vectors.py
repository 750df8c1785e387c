"""Find near-duplicate embeddings by Hamming table lookup and exact cosine reranking.

Identical vectors are first deduplicated into one weighted *point*. Large buckets are split into
blocks, and each pair of blocks forms a tile whose similarity matrix is computed by one task. A
tile emits a neighbour count and a component root per point instead of pairs, and each pair is
counted only in the first table that retrieves it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from fleetmart.llm.batches import (
    Batches,
    counts_to_offsets,
    enumerate_runs,
    coalesce_batches,
    group_sorted_batches,
    to_list_array,
    slice_batches,
    append_columns,
)
from fleetmart.llm.binary_codes import HammingIndex, fit_index, normalize_vectors
from fleetmart.llm.components import connected_components, union_find
from fleetmart.llm.skew import find_duplicate_keys, salted_join
from fleetmart.llm.staging import Stage, scratch_tables, materialize
from fleetmart.llm.words import mix64

DEFAULT_THRESHOLD = 0.98
DEFAULT_RECALL = 0.999
SAMPLE_ROWS = 4096
# Capping the dimensionality limits the index and its training sample to 32 MiB each.
MAX_INDEX_DIMENSIONS = 1024
# Key bits beyond those needed to enumerate the points, so that most buckets hold a single point.
EXTRA_KEY_BITS = 4
BLOCK_POINTS = 1024
VALUES_PER_SLICE = 1 << 18
OUTPUT_BATCH_ROWS = 10_000


def similar_vector_groups(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    recall: float = DEFAULT_RECALL,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Takes rows of ``vec_id``, ``embedding`` and ``label``, and returns ``vec_id``, ``n_links``,
    ``component_id`` and ``kept`` for each. ``component_id`` is the lowest id in the component, and
    ``kept`` is true for the vector with that id.

    Vectors with the same label and length are linked if their double-precision cosine similarity
    is at least ``threshold``. There are no false positives, and the index is sized to achieve
    ``recall`` for pairs exactly at the threshold. It is fitted on at most ``sample_rows`` distinct
    vectors, but all vectors are indexed.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null label or id; a null id also gives a null ``component_id``. Duplicate rows are linked
    to each other. Vectors may be of any length and are compared on all dimensions. Other columns
    are ignored, and empty input yields empty output.
    """
    with scratch_tables(vectors.sparkSession) as stage:
        hashed_df = _with_digest(vectors)
        points = stage(
            hashed_df.filter("digest IS NOT NULL")
            .groupBy("digest", "label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("count"))
            .withColumn("point", monotonically_increasing_id())
        )
        index = _fit_index_on_sample(points, threshold, recall, sample_rows)
        matches = stage(_search_neighbours(points, index, threshold, stage))
        roots = connected_components(matches.select("first_id", "root"), stage).toDF(
            "first_id", "root"
        )
        degrees = matches.groupBy("point").agg(F.sum("neighbours").alias("neighbours"))
        point_results = (
            points.select("digest", "point", "first_id", "count")
            .join(degrees, "point", "left")
            .join(roots, "first_id", "left")
        )
        vector_digests = hashed_df.select("vec_id", "digest")
        joined_df = salted_join(
            vector_digests, point_results, ["digest"], "vec_id", counts=points
        )
        component_id = coalesce("root", "first_id", "vec_id")
        return materialize(
            joined_df.unionByName(
                vector_digests.filter("digest IS NULL"), allowMissingColumns=True
            )
            .fillna({"neighbours": 0, "count": 1})
            .select(
                "vec_id",
                (col("neighbours") + col("count") - 1).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the label and embedding, or null if the row is invalid."""
    embedding = col("embedding")
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        # A null element makes array_contains return null, which also excludes the vector.
        & ~array_contains(embedding, float("nan"))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    digest = concat_ws(
        "-", *[F.hex(xxhash64(lit(seed), "label", embedding)) for seed in (0, 1)]
    )
    typed_df = vectors.select(
        col("vec_id").cast("long"), "label", embedding.cast("array<double>")
    )
    return typed_df.withColumn("digest", when(is_valid, digest))


def _fit_index_on_sample(
    points: DataFrame, threshold: float, recall: float, sample_rows: int
) -> HammingIndex:
    n_points, max_length = points.agg(count("*"), F.max(size("embedding"))).first()
    width = min(max_length or 1, MAX_INDEX_DIMENSIONS)

    def project_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, VALUES_PER_SLICE, "embedding"):
            yield pa.record_batch(
                {"value": _project_to_width(batch["embedding"], width).ravel()}
            )

    downsampled_df = points.filter(
        xxhash64("digest") % max(n_points // (2 * sample_rows), 1) == 0
    )
    sample_df = downsampled_df.orderBy("digest").limit(sample_rows).select("embedding")
    values = (
        sample_df.mapInArrow(project_batches, "value double")
        .toArrow()["value"]
        .to_numpy()
    )
    unit_vectors = values.reshape(-1, width) if len(values) else np.eye(1, width)
    return fit_index(
        unit_vectors, n_points.bit_length() + EXTRA_KEY_BITS, threshold, recall
    )


def _search_neighbours(
    points: DataFrame, index: HammingIndex, threshold: float, stage: Stage
) -> DataFrame:
    """Return the ``neighbours`` row count and component ``root`` of each linked point per tile."""
    blocking_key = xxhash64("label", size("embedding")).alias("kind")
    base_df = points.select("point", "first_id", "count", "embedding", blocking_key)
    schema = f"{base_df.schema.toDDL()}, keys array<long>"
    keyed_df = stage(base_df.mapInArrow(partial(_add_bucket_keys, index), schema))

    bucket_entries = keyed_df.select(
        "point", "kind", posexplode("keys").alias("table", "key")
    ).select("point", "table", xxhash64("kind", "table", "key").alias("bucket"))
    candidates = salted_join(
        bucket_entries,
        stage(find_duplicate_keys(bucket_entries, "bucket")),
        ["bucket"],
        "point",
    )
    n_blocks = ceil(col("count") / BLOCK_POINTS).alias("blocks")
    point_block = pmod(xxhash64("point"), "blocks")
    other_block = col("other")
    tiles = (
        candidates.select("point", "table", "bucket", n_blocks)
        .join(keyed_df, "point")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            xxhash64(
                "bucket",
                least(point_block, other_block),
                greatest(point_block, other_block),
            ).alias("tile"),
            (point_block <= other_block).alias("is_left"),
            (point_block >= other_block).alias("is_right"),
            *("table", "point", "first_id", "count", "embedding", "keys"),
        )
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "first_id")
        .mapInArrow(
            partial(_rerank_tiles, threshold),
            "point long, first_id long, neighbours long, root long",
        )
    )


def _add_bucket_keys(index: HammingIndex, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, VALUES_PER_SLICE, "embedding"):
        keys = index.keys(_project_to_width(batch["embedding"], len(index.centre)))
        offsets = np.arange(len(batch) + 1) * index.tables
        yield append_columns(batch, keys=to_list_array(keys.ravel(), offsets))


def _rerank_tiles(threshold: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    results = (
        _rerank_tile(tile, threshold) for tile in group_sorted_batches(batches, "tile")
    )
    return coalesce_batches(
        (result for result in results if result is not None), OUTPUT_BATCH_ROWS
    )


def _rerank_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    unit_vectors = _to_unit_matrix(tile["embedding"])
    is_left = np.array(tile["is_left"])
    is_right = np.array(tile["is_right"])
    row_idx, col_idx = np.nonzero(
        unit_vectors[is_left] @ unit_vectors[is_right].T >= threshold
    )
    left = np.flatnonzero(is_left)[row_idx]
    right = np.flatnonzero(is_right)[col_idx]
    is_new_pair = (left < right) | ~is_right[left]
    keys = tile["keys"].flatten().to_numpy().reshape(len(tile), -1)
    for prior_table_keys in keys.T[: tile["table"][0].as_py()]:
        left = left[is_new_pair]
        right = right[is_new_pair]
        if not len(left):
            return None
        is_new_pair = prior_table_keys[left] != prior_table_keys[right]
    left = left[is_new_pair]
    right = right[is_new_pair]

    weights = tile["count"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    np.add.at(neighbour_counts, left, weights[right])
    np.add.at(neighbour_counts, right, weights[left])
    roots = tile["first_id"].take(union_find(len(tile), left, right))
    result = append_columns(
        tile.select(["point", "first_id"]), neighbours=neighbour_counts, root=roots
    )
    return result.filter(neighbour_counts > 0)


def _project_to_width(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise the vectors and project them to the rows of a matrix with ``width`` columns.

    Shorter vectors are zero-padded. Longer ones wrap around with pseudo-random signs, forming a
    count sketch that approximately preserves angles.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    (row_idx, dim_idx), starts = (
        enumerate_runs(lengths),
        counts_to_offsets(lengths)[:-1],
    )
    values = values / np.maximum.reduceat(np.abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    values[(dim_idx >= width) & (mix64(dim_idx.view(np.uint64)) % 2 == 1)] *= -1
    return np.bincount(
        row_idx * width + dim_idx % width, values, len(vectors) * width
    ).reshape(-1, width)


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as L2-normalised matrix rows, zero-padded to the same length."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[enumerate_runs(lengths)] = vectors.flatten().to_numpy()
    return normalize_vectors(matrix)
