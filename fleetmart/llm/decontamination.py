"""Detect benchmark contamination in documents, even when passages have been reordered.

A *seed* is an n-gram of ``min_match`` tokens. Documents and benchmark items are joined on shared
seeds, and each pair that could reach the coverage threshold or shares a long passage is verified
with string tiling. The benchmark can be any size: only two Bloom filters of at most 32 MiB each are
broadcast, to filter out non-matching seeds before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc_nulls_first,
    bit_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from fleetmart.llm.batches import (
    Batches,
    counts_to_offsets,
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
from fleetmart.llm.skew import salted_join
from fleetmart.llm.staging import Stage, scratch_tables, materialize
from fleetmart.llm.string_tiling import IndexedDocument, Tile
from fleetmart.llm.words import Words, ngram_hashes, ngram_starts, mix64

MIN_MATCH_TOKENS = 5
MIN_COVERAGE_PERCENT = 50
# A match of this many consecutive tokens counts as contamination regardless of item coverage.
LONG_MATCH_TOKENS = 13
# Seeds that occur in at most this many documents are never pruned from the join.
RARE_SEED_MAX_DOCUMENTS = 100
BLOOM_FILTER_WORD_LIMITS = (1 << 18, 1 << 22)

IS_TOKEN_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 prefixes of the punctuation blocks: Latin-1, General Punctuation (two prefixes) and CJK.
PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")
TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_TOKENS,
    percent: int = MIN_COVERAGE_PERCENT,
    long_match: int = LONG_MATCH_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_items`` for each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. A document matches an item if tiles of
    at least ``min_match`` tokens cover ``percent`` of the item's tokens, or if one tile has at
    least ``long_match`` tokens. Tokens are lowercased alphanumeric runs. ``coverage``, ``item_id``
    and ``tiles`` describe the matched item with the highest coverage, with ties broken by lowest
    id; for a clean document they are 0, null and null.

    Null and empty texts are clean, and items shorter than one tile never match. Each row is
    evaluated on its own full text regardless of its id, and duplicate items count once. Other
    columns are ignored. With an empty benchmark all documents are clean, and empty input produces
    empty output.
    """
    contaminated = _find_contaminated_documents(
        docs, benchmark, min_match, percent, long_match
    )
    return (
        with_document_key(docs)
        .select(*KEY_COLUMNS, "row.doc_id")
        .join(contaminated, KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *("n_items", "coverage", "item_id", "tiles"),
        )
        .fillna(0, ["n_items", "coverage"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_TOKENS,
    percent: int = MIN_COVERAGE_PERCENT,
    long_match: int = LONG_MATCH_TOKENS,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``contamination_report``, preserving all columns."""
    contaminated = _find_contaminated_documents(
        docs, benchmark, min_match, percent, long_match
    )
    return (
        with_document_key(docs)
        .join(contaminated.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, so matching ignores case and punctuation."""
    return Words(pc.utf8_lower(texts), _token_byte_mask)


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, min_match: int, percent: int, long_match: int
) -> DataFrame:
    """Return one row per contaminated document."""
    with scratch_tables(docs.sparkSession) as stage:
        items = benchmark.select("item_id", "text").distinct()
        items = stage(items.withColumn("item", monotonically_increasing_id()))
        candidate_docs, item_seeds = _prefilter_by_seeds(
            select_keyed_texts(docs), items, min_match, stage
        )
        candidate_docs = stage(candidate_docs.distinct())

        coverage_pairs = _find_candidate_pairs(
            candidate_docs, item_seeds, min_match, percent, stage
        )
        long_match_pairs = _find_long_match_pairs(
            candidate_docs, items, long_match, stage
        )
        pairs = stage(coverage_pairs.unionByName(long_match_pairs).distinct())
        tiled_pairs = _compute_tile_coverage(
            pairs, candidate_docs, items, min_match, stage
        )
        rank = (-col("covered") / col("n_tokens")).alias("rank")
        meets_coverage = 100 * col("covered") >= percent * col("n_tokens")
        has_long_match = array_max("tiles.length") >= long_match
        return materialize(
            tiled_pairs.filter(meets_coverage | has_long_match)
            .groupBy(KEY_COLUMNS)
            .agg(
                count("*").alias("n_items"),
                F.min(struct(rank, "item_id", "tiles")).alias("best"),
            )
            .select(
                *KEY_COLUMNS, "n_items", (-col("best.rank")).alias("coverage"), "best.*"
            )
            .drop("rank")
        )


def _prefilter_by_seeds(
    texts: DataFrame, items: DataFrame, seed_length: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the ``texts`` with ``seeds`` that pass the items' Bloom filter, and the item seeds."""
    item_seeds = stage(
        items.mapInArrow(
            partial(_extract_item_seeds, seed_length),
            "item long, n_tokens long, position long, seed long, bits long",
        )
    )
    prefilter = partial(
        _probe_bloom_filter, seed_length, _build_bloom_filter(item_seeds)
    )
    return (
        texts.mapInArrow(prefilter, f"{KEY_SCHEMA}, text string, seeds array<long>"),
        item_seeds,
    )


def _find_long_match_pairs(
    candidate_docs: DataFrame, items: DataFrame, long_match: int, stage: Stage
) -> DataFrame:
    """Return document-item pairs that share a ``long_match``-token n-gram, one row per n-gram.

    The join key is the hash of the full n-gram, so no match is missed and shorter boilerplate
    phrases produce no pairs.
    """
    filtered_docs, item_seeds = _prefilter_by_seeds(
        candidate_docs.drop("seeds"), items, long_match, stage
    )
    doc_seeds = stage(
        filtered_docs.select(
            *KEY_COLUMNS, explode(array_distinct("seeds")).alias("seed")
        )
    )
    seed_counts = stage(doc_seeds.groupBy("seed").count())
    probes = item_seeds.select("seed", "item").distinct()
    return salted_join(doc_seeds, probes, ["seed"], "key", counts=seed_counts).select(
        *KEY_COLUMNS, "item"
    )


def _find_candidate_pairs(
    candidate_docs: DataFrame,
    item_seeds: DataFrame,
    min_match: int,
    percent: int,
    stage: Stage,
) -> DataFrame:
    """Return document-item pairs whose shared seeds could reach the coverage threshold.

    A boilerplate phrase would produce a cross product of the items and documents containing it. To
    avoid this, each item's most frequent seeds are pruned from the join, provided they cannot reach
    the threshold on their own. Any true match must then share another seed, and the pruned
    (``spare``) tokens are assumed to be covered.
    """
    doc_seeds = candidate_docs.select(
        *KEY_COLUMNS, explode(array_distinct("seeds")).alias("seed")
    )
    seed_counts = stage(doc_seeds.groupBy("seed").count())
    matched_seeds = item_seeds.join(seed_counts, "seed").withColumn(
        "needed", ceil(percent * col("n_tokens") / 100)
    )
    covered_positions = sequence("position", col("position") + min_match - 1)
    token_frequencies = (
        matched_seeds.withColumn("token", explode(covered_positions))
        .groupBy("item", "needed", "token")
        .agg(F.max("count").alias("count"))
    )
    frequency_rank = (
        F.rank().over(Window.partitionBy("item").orderBy(desc("count"))) - 1
    )
    is_common = col("count") > RARE_SEED_MAX_DOCUMENTS
    cutoffs = (
        token_frequencies.withColumn("commoner", frequency_rank)
        .filter(col("commoner") < col("needed"))
        .groupBy("item")
        .agg(
            greatest(F.min("count"), lit(RARE_SEED_MAX_DOCUMENTS)).alias("cut"),
            least(F.max("commoner"), count_if(is_common)).alias("spare"),
            (count("*") >= F.max("needed")).alias("is_reachable"),
        )
        .filter("is_reachable")
    )
    probes = matched_seeds.join(cutoffs, "item").filter(col("count") <= col("cut"))
    probes = probes.select(
        "seed", "item", (col("needed") - col("spare")).alias("missing")
    )
    return (
        salted_join(doc_seeds, probes, ["seed"], "key", counts=seed_counts)
        .groupBy(*KEY_COLUMNS, "item", "missing")
        .count()
        .filter(min_match * col("count") >= col("missing"))
        .select(*KEY_COLUMNS, "item")
    )


def _compute_tile_coverage(
    pairs: DataFrame,
    candidate_docs: DataFrame,
    items: DataFrame,
    min_match: int,
    stage: Stage,
) -> DataFrame:
    """Compute each pair's ``tiles`` and how many of the item's ``n_tokens`` are ``covered``.

    A page that reproduces a benchmark has thousands of candidate items. To avoid copying its text
    into every pair, each document is shuffled once and sorted ahead of its candidate items, which
    are then processed as a stream.
    """
    item_counts = stage(pairs.groupBy("item").count())
    candidate_items = salted_join(pairs, items, ["item"], "key", counts=item_counts)
    paired_docs = candidate_docs.select(*KEY_COLUMNS, "text").join(
        pairs, KEY_COLUMNS, "left_semi"
    )
    schema = (
        f"{KEY_SCHEMA}, item_id {dict(items.dtypes)['item_id']}, covered long, n_tokens long,"
        " tiles array<struct<item_start int, doc_start int, length int>>"
    )
    return (
        paired_docs.unionByName(candidate_items, allowMissingColumns=True)
        .repartition(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS, asc_nulls_first("item"))
        .mapInArrow(partial(_tile_candidates, min_match), schema)
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter; each seed sets its ``bits`` in one 64-bit word."""
    num_words = int(
        np.clip(1 << (2 * item_seeds.count()).bit_length(), *BLOOM_FILTER_WORD_LIMITS)
    )
    word_index = col("seed").bitwiseAND(num_words - 1)
    indices, bits = item_seeds.groupBy(word_index).agg(bit_or("bits")).toArrow().columns
    words = np.zeros(num_words, np.int64)
    words[indices.to_numpy()] = bits.to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(words)


def _bloom_bit_masks(seeds: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << ((seeds >> shift) & 63) for shift in (40, 46, 52, 58)]
    )


def _seeds(tokens: Words, min_match: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start token index and hash of every seed."""
    text_indices, starts = ngram_starts(tokens.bounds, min_match)
    return (
        text_indices,
        starts,
        mix64(ngram_hashes(tokens.hashes(), min_match)[starts]).view(np.int64),
    )


def _extract_item_seeds(min_match: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = tokenize_texts(batch["text"])
        text_indices, starts, seeds = _seeds(tokens, min_match)
        yield append_columns(
            batch.select(["item"]).take(text_indices),
            n_tokens=tokens.counts[text_indices],
            position=starts - tokens.bounds[text_indices],
            seed=seeds,
            bits=_bloom_bit_masks(seeds),
        )


def _probe_bloom_filter(
    min_match: int, bloom: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the documents with at least one Bloom filter hit, adding the hits as ``seeds``."""
    for batch in slice_batches(batches):
        text_indices, _, seeds = _seeds(tokenize_texts(batch["text"]), min_match)
        words = bloom.value[seeds & (len(bloom.value) - 1)]
        hits = np.flatnonzero(words)
        hits = hits[_bloom_bit_masks(seeds[hits]) & ~words[hits] == 0]
        counts = np.bincount(text_indices[hits], minlength=len(batch))
        yield append_columns(
            batch, seeds=to_list_array(seeds[hits], counts_to_offsets(counts))
        ).filter(counts > 0)


def _tile_candidates(min_match: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Tile each candidate item against the preceding document row, which has a null ``item``."""
    document = None
    for batch in slice_batches(batches):
        tokens, tiles = tokenize_texts(batch["text"]), []
        is_item = batch["item"].is_valid().to_numpy(zero_copy_only=False)
        for row_index, hashes in enumerate(
            np.split(tokens.hashes(), tokens.bounds[1:-1])
        ):
            if is_item[row_index]:
                tiles.append(document.tiles(hashes))
            else:
                document = IndexedDocument(hashes, min_match)
        yield append_columns(
            batch.select([*KEY_COLUMNS, "item_id"]).filter(is_item),
            covered=pa.array(
                [sum(tile.length for tile in item_tiles) for item_tiles in tiles],
                pa.int64(),
            ),
            n_tokens=tokens.counts[is_item],
            tiles=pa.array(tiles, TILES_TYPE),
        )


def _token_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = IS_TOKEN_BYTE[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    for prefix in PUNCTUATION_PREFIXES:
        starts = lead_positions
        for offset, byte in enumerate(prefix):
            starts = starts[data[starts + offset] == byte]
        mask[np.add.outer(starts, np.arange(len(prefix) + 1))] = False
    return mask
