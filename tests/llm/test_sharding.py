"""Tests for rendezvous hashing: shard balance, stability and slot assignment."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fleetmart.llm import queries
from fleetmart.llm.sharding import build_shard_manifest, assign_shard, write_shards
from tests.llm.corpus import sorted_rows, corpus


def compute_shard_assignments(spark, *weight_lists):
    shards_df = spark.range(40_000).select(
        *(assign_shard("id", weights) for weights in weight_lists)
    )
    return np.array(shards_df.collect()).T


def test_shard_sizes_are_proportional_to_weights(spark):
    (shards,) = compute_shard_assignments(spark, [1, 2, 0, 5])
    assert np.bincount(shards) / len(shards) == pytest.approx(
        [1 / 8, 2 / 8, 0, 5 / 8], abs=0.01
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    baseline, added, upweighted, removed = compute_shard_assignments(
        spark, [1] * 4, [1] * 5, [1, 3, 1, 1], [1, 1, 0, 1]
    )
    assert set(added[added != baseline]) == {4}
    assert (added != baseline).mean() == pytest.approx(1 / 5, abs=0.01)
    assert set(upweighted[upweighted != baseline]) == {1}
    assert ((removed != baseline) == (baseline == 2)).all()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shard("id", weights)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("fleetmart.llm.sharding.COPIES_AT_ONCE", 7)
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)] + [(5, "again")] * 30
    rows += [(None, None), (None, ""), (6, "long " * 200_000)]
    docs = corpus(spark, rows).withColumns(
        dict.fromkeys(["shard", "slot", "record"], lit(9))
    )
    manifest = build_shard_manifest(docs, "doc_id", [1, 1, 2]).collect()

    assert sorted_rows(row.record for row in manifest) == sorted_rows(docs)
    assert len({(row.record.doc_id, row.shard) for row in manifest}) == 301
    for shard in range(3):
        slots = sorted(row.slot for row in manifest if row.shard == shard)
        assert slots == list(range(len(slots)))
    monkeypatch.setattr("fleetmart.llm.sharding.shuffle_tasks", lambda _: 5000)
    assert sorted_rows(
        build_shard_manifest(docs.repartition(3), "doc_id", [1, 1, 2])
    ) == sorted_rows(manifest)


def test_records_with_map_columns_get_unique_slots(spark):
    rows = [
        (1, {"b": 1, "a": 2}),
        (1, {"a": 2, "b": 1}),
        (1, {"a": 3}),
        (2, {}),
        (None, None),
    ] * 2
    records_df = spark.createDataFrame(rows, "doc_id long, tags map<string, int>")
    manifest = build_shard_manifest(records_df, "doc_id", [1]).orderBy("slot").collect()

    assert [row.slot for row in manifest] == list(range(len(rows)))
    assigned_records = [tuple(row.record) for row in manifest]
    assert all(assigned_records.count(row) == rows.count(row) for row in rows)
    repartitioned_manifest = build_shard_manifest(
        records_df.repartition(3), "doc_id", [1]
    )
    assert repartitioned_manifest.orderBy("slot").collect() == manifest


def test_written_shards_contain_assigned_records(spark, documents, output):
    write_shards(documents, "doc_id", [1, 1, 1], output)
    expected = documents.withColumn("shard", assign_shard("doc_id", [1, 1, 1]))
    assert sorted_rows(spark.read.parquet(output)) == sorted_rows(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert build_shard_manifest(no_documents, "doc_id", [1]).count() == 0


def test_shards_sample_without_python_udfs(spark, sample, documents):
    result = queries.rendezvous_sharding(spark, sample)
    text_bytes_by_id = {row.doc_id: row.text.encode() for row in documents.collect()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in text_bytes_by_id.items()
    ]
    assert sorted_rows(result.select("doc_id", "size", "text_crc32")) == sorted_rows(
        expected
    )
    assert result.where(
        "grown_shard NOT IN (shard, 24) OR shard NOT BETWEEN 0 AND 23"
    ).isEmpty()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
