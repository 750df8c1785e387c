"""Tests for tokenization, Arrow batching, salted joins, connected components and scratch tables."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from fleetmart.llm.batches import group_sorted_batches, slice_batches
from fleetmart.llm.components import connected_components
from fleetmart.llm.skew import salted_join
from fleetmart.llm.staging import scratch_tables
from fleetmart.llm.words import Words, ngram_hashes
from tests.llm.corpus import sorted_rows, split_words


@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\x00\xa0abé漢", max_size=40)))
def test_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@pytest.mark.parametrize("width", [1, 2, 5, 11, 35, 400])
def test_ngram_hashes_are_consistent_and_collision_free(width):
    values = np.random.default_rng(0).integers(1, 3, 300).astype(np.uint64)
    ngrams = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = ngram_hashes(values, width).tolist()
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_slicing_preserves_rows_and_groups_span_batches():
    batch = pa.record_batch(
        {"text": ["a" * 500, None, "b", "c" * 90], "group": [1, 1, 2, 2]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], size=100))
    assert len(slices) > 2 and pa.concat_batches(slices).equals(batch)
    assert [len(group) for group in group_sorted_batches(slices, "group")] == [2, 2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, eager_salting, how):
    left_df = spark.range(200).withColumn(
        "word", when(col("id") > 5, col("id") % 70 % 9)
    )
    right_df = left_df.filter("word != 3").groupBy("word").count()
    assert sorted_rows(
        salted_join(left_df, right_df, ["word"], "id", how)
    ) == sorted_rows(left_df.join(right_df, "word", how))


def test_connected_components_handles_long_chain_and_star_with_high_id_center(spark):
    chain = random.Random(1).sample(range(600), 600)
    star = [(5000, leaf) for leaf in range(1000, 1300)]
    edges = [*zip(chain, chain[1:], strict=False), *star, (7000, 7000)]
    random.Random(2).shuffle(edges)
    with scratch_tables(spark) as stage:
        actual = sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"), stage)
        )
    assert actual == sorted_rows(
        [
            *((node, 0) for node in range(1, 600)),
            *((n, 1000) for n in (*range(1001, 1300), 5000)),
        ]
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as stage:
        staged_file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.parents[1].exists() and staged_file.parents[2].exists()
