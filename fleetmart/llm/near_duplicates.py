"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Documents whose signatures match on a whole band share an LSH *bucket*. Any two similar documents
in a bucket end up in the same component, but a bucket is never expanded into pairs:

1. Identical texts are deduplicated before banding.
2. Every candidate is compared with its *leader*, the most central document of its buckets, and
   with a block of the leader's other candidates. Those connected to the leader are its *followers*
   and need no comparison with each other, so a huge group of near duplicates costs linear work.
3. A leader's followers form one *cluster* (the ``party`` column) and its remaining candidates form
   another. Clusters that share a bucket and have not been compared yet are then compared, using
   only the members in the shared buckets.

Bucket sizes are not capped, and every edge is verified on the full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fleetmart.llm.batches import Batches, to_binary_array, slice_batches
from fleetmart.llm.components import connected_components
from fleetmart.llm.documents import (
    KEY_COLUMNS,
    is_blank,
    with_document_key,
    select_texts,
)
from fleetmart.llm.jaccard_tiles import block_fraction, hold_meetings
from fleetmart.llm.skew import find_duplicate_keys, salted_join
from fleetmart.llm.staging import Stage, scratch_tables, materialize
from fleetmart.llm.superminhash import hash_shingles, compute_signatures
from fleetmart.llm.words import Words

SIGNATURE_SLOT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent``. A pair with similarity ``s`` shares no bucket with probability about
    ``(1 - s ** band_slots) ** bands``, by default one in eight million at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_slots: int = 5


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle is
    treated as a single shingle. ``component_id`` is the lowest id in the connected component, and
    only that document is marked ``kept``.

    A null or blank text has no shingles and matches nothing. Rows that share an id are treated as
    one document with all their edges. A row with a null id is kept, with a null component. Texts
    are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as stage:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        signatures = stage(
            select_texts(docs).mapInArrow(
                partial(_compute_signatures, similarity), schema
            )
        )
        valid_docs = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_docs = stage(
            valid_docs.groupBy("digest", "signature").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("count")
            )
        )
        duplicate_roots = (
            distinct_docs.filter("count > 1")
            .drop("signature")
            .withColumnRenamed("doc_id", "root")
        )
        exact_edges = salted_join(
            valid_docs, duplicate_roots, ["digest"], "doc_id"
        ).select("doc_id", "root")

        candidates = stage(
            _find_lsh_candidates(distinct_docs, select_texts(docs), similarity, stage)
        )
        roots = connected_components(
            exact_edges.union(_find_verified_edges(candidates, similarity, stage)),
            stage,
        )
        return materialize(
            signatures.join(
                roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("root", "doc_id").alias("component_id"),
                col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated to one.
    """
    duplicates = near_duplicate_groups(docs, similarity).filter("NOT kept")
    rows = with_document_key(docs).join(
        duplicates.select(col("doc_id").alias("key")), "key", "left_anti"
    )
    return rows.dropDuplicates(KEY_COLUMNS).select("row.*")


def _compute_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle count, exact-duplicate digest and the low bits of its signature."""
    num_slots = similarity.bands * similarity.band_slots
    for batch in slice_batches(batches):
        words = Words(pc.ascii_lower(batch["text"]))
        text_idx, shingles = hash_shingles(words, similarity.shingle_words)
        slots = compute_signatures(text_idx, shingles, len(batch), num_slots).astype(
            SIGNATURE_SLOT_DTYPE
        )
        texts = (
            words.data[start:end] for start, end in pairwise(words.text_bounds.tolist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.bincount(text_idx, minlength=len(batch)),
                "digest": [hashlib.sha256(data).digest() for data in texts],
                "signature": to_binary_array(
                    slots,
                    np.arange(len(batch) + 1)
                    * num_slots
                    * SIGNATURE_SLOT_DTYPE.itemsize,
                ),
            }
        )


def _find_lsh_candidates(
    distinct_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    stage: Stage,
) -> DataFrame:
    """Return documents with shared ``buckets``, and those buckets' total size as ``centrality``."""
    band_bytes = similarity.band_slots * SIGNATURE_SLOT_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    banded = distinct_docs.select(
        "doc_id", explode(array(*band_hashes)).alias("bucket")
    )
    collisions = salted_join(
        banded, stage(find_duplicate_keys(banded, "bucket")), ["bucket"], "doc_id"
    )
    members = collisions.groupBy("doc_id").agg(
        collect_set("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    with_text = (
        texts.join(members, "doc_id", "left_semi").distinct().join(members, "doc_id")
    )
    return with_text.filter(~is_blank(col("text"))).withColumn(
        "load", block_fraction(col("text"))
    )


def _find_verified_edges(
    candidates: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return verified edges that connect every pair of similar candidates sharing a bucket."""
    compare_groups = partial(
        hold_meetings,
        texts=candidates,
        stage=stage,
        shingle_words=similarity.shingle_words,
        percent=similarity.percent,
    )
    members = candidates.drop("text").withColumn("bucket", explode("buckets"))
    leader_sort_key = struct((-col("centrality")).alias("rank"), "doc_id")
    buckets = stage(
        members.groupBy("bucket").agg(
            F.min(leader_sort_key).alias("head"), count("*").alias("count")
        )
    )
    leader_results = stage(
        compare_groups(stage(_assign_leader_groups(members, buckets)))
    )
    cross_cluster_results = compare_groups(
        stage(_assign_cross_cluster_groups(leader_results, candidates, buckets))
    )
    return leader_results.union(stage(cross_cluster_results)).select("doc_id", "root")


def _assign_leader_groups(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build one comparison group per leader, keyed by its id, with the leader on the host side."""
    leader_assignments = (
        salted_join(members, buckets, ["bucket"], "doc_id")
        .groupBy("doc_id")
        .agg(F.min("head").doc_id.alias("meeting"), F.max("load").alias("load"))
    )
    candidate_row = struct(lit(False).alias("is_host"), "doc_id", "load")
    leader_row = struct(
        lit(True).alias("is_host"),
        col("meeting").alias("doc_id"),
        lit(0.0).alias("load"),
    )
    return leader_assignments.select(
        "meeting", inline(array(candidate_row, leader_row))
    ).distinct()


def _assign_cross_cluster_groups(
    leader_results: DataFrame, candidates: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build one group per cluster, comparing it with members of smaller clusters in its buckets.

    Leaders are the most central documents across many buckets, so even a large bucket has few
    clusters. Assignments are deduplicated per document before being exploded into rows, so the
    row count is not multiplied by the number of bands.
    """
    cluster = col("party")
    clusters = col("parties")
    members = (
        leader_results.filter("NOT is_host")
        .join(candidates.select("doc_id", "load", "buckets"), "doc_id")
        .select(
            *("doc_id", "load", "is_split"),
            struct(col("meeting").alias("leader"), "reaches_host").alias("party"),
            explode("buckets").alias("bucket"),
        )
    )
    clusters_by_size = sort_array(
        collect_list(struct("count", "party")), asc=False
    ).party
    cluster_sizes = members.groupBy("bucket", "party").count()
    bucket_clusters = cluster_sizes.groupBy("bucket").agg(
        clusters_by_size.alias("parties")
    )

    def needs_comparison(other: Column) -> Column:
        """True across leaders, and for one leader's non-followers if its group spanned tiles."""
        both_followers = cluster.reaches_host & other.reaches_host
        return (cluster.leader != other.leader) | (col("is_split") & ~both_followers)

    def build_assignment(host: Column, is_host: bool) -> Column:
        return struct(xxhash64(host).alias("meeting"), lit(is_host).alias("is_host"))

    rank = array_position(clusters, cluster).cast("int")
    host_clusters = F.filter(F.slice(clusters, 1, rank), needs_comparison)
    has_guests = exists(F.slice(clusters, rank, size(clusters)), needs_comparison)
    guest_rows = transform(host_clusters, lambda host: build_assignment(host, False))
    assignments = when(
        has_guests, array_append(guest_rows, build_assignment(cluster, True))
    ).otherwise(guest_rows)
    return (
        salted_join(members, bucket_clusters, ["bucket"], "doc_id", counts=buckets)
        .groupBy("doc_id", "load")
        .agg(array_distinct(flatten(collect_set(assignments))).alias("seats"))
        .select("doc_id", "load", inline("seats"))
    )
