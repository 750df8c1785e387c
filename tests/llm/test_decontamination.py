"""Tests for greedy string tiling and benchmark decontamination against a brute-force reference."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm.decontamination import contamination_report, drop_contaminated
from fleetmart.llm.string_tiling import IndexedDocument, greedy_string_tiling
from tests.llm.corpus import sorted_rows, corpus, random_words, with_conflicting_columns

TOKEN_SEQUENCES = st.lists(st.integers(1, 3), max_size=45)
COVERAGE_ONLY_SETTINGS = {"long_match": 1000}


def naive_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(doc))):
            length = 0
            while (
                item[i + length : i + length + 1]
                == doc[j + length : j + length + 1]
                != []
            ):
                length += 1
            best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], doc[j : j + length] = [-1] * length, [-2] * length


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


@settings(deadline=None)
@given(TOKEN_SEQUENCES, TOKEN_SEQUENCES, st.integers(1, 5))
def test_greedy_tiling_matches_naive_implementation(item, doc, min_match):
    doc = doc + item[len(doc) % 7 :]
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == naive_greedy_tiling(item, doc, min_match)


@settings(deadline=None, max_examples=300)
@given(TOKEN_SEQUENCES, st.lists(st.integers(0, 4), max_size=70), st.integers(1, 5))
def test_indexed_tiling_matches_naive_implementation(item, doc, min_match):
    actual = IndexedDocument(np.array(doc, np.uint64), min_match).tiles(
        np.array(item, np.uint64)
    )
    assert actual == naive_greedy_tiling(item, doc, min_match)


def test_hash_collisions_do_not_produce_tiles():
    # The Thue-Morse sequence and its complement have the same polynomial hash modulo 2**64.
    item = np.array([i.bit_count() % 2 for i in range(2048)], np.uint64)
    assert greedy_string_tiling(item, 1 - item, 5) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_fully_tiles_benchmark_copy_and_highly_repetitive_document(spark):
    items = [" ".join(random_words(seed, 30)) for seed in range(12_000)]
    docs = corpus(spark, [(1, "\n".join(items)), (2, "0 " * 500_000), (3, items[7])])
    report = contamination_report(
        docs, make_benchmark_df(spark, enumerate([*items, "0 " * 100]))
    )
    assert sorted_rows(report.select("doc_id", "n_items", "item_id", "tiles")) == [
        (1, 12_000, 0, [(0, 0, 30)]),
        (2, 1, 12_000, [(0, 0, 100)]),
        (3, 1, 7, [(0, 0, 30)]),
    ]


@pytest.mark.parametrize(
    ("rule", "under_half"),
    [({}, (True, 2, 19 / 40, 11)), (COVERAGE_ONLY_SETTINGS, (False, 0, 0.0, None))],
)
def test_detects_reordered_and_reformatted_items_and_keeps_clean_documents(
    spark, rule, under_half
):
    item = random_words(1, 40)
    filler = random_words(2, 50_000)
    texts = {
        1: " ".join(filler + item),
        2: " ".join(item[30:] + filler[:9] + item[10:30] + item[:10]),
        3: "“" + " — ".join(word.title() for word in item) + "”…",
        4: " ".join(item[:20]),
        5: " ".join(item[:19] * 3),
        6: " ".join(reversed(item)),
        7: "too short",
        8: "",
        9: None,
    }
    rows = [
        *texts.items(),
        (None, texts[2]),
        (None, "clean"),
        (4, texts[4]),
        (4, "clean"),
    ]
    items = [(11, " ".join(item))] * 2 + [
        (12, " ".join(item)),
        (13, "too short"),
        (None, None),
    ]
    docs = corpus(spark, rows)
    benchmark = make_benchmark_df(spark, items)

    report = contamination_report(docs, benchmark, **rule).drop("tiles")
    expected_contaminated = [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
        (4, 0.5),
        (4, 0.5),
        (None, 1.0),
    ]
    assert sorted_rows(report) == sorted_rows(
        [(doc_id, True, 2, coverage, 11) for doc_id, coverage in expected_contaminated]
        + [(doc_id, False, 0, 0.0, None) for doc_id in (6, 7, 8, 9, None, 4)]
        + [(5, *under_half)]
    )
    clean_df = drop_contaminated(docs, benchmark, **rule)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df.select("doc_id")) == sorted_rows(
        report.filter("NOT contaminated").select("doc_id")
    )


def test_flags_long_match_regardless_of_item_length_or_match_frequency(
    spark, eager_salting
):
    item = random_words(1, 200)
    common_match_texts = [
        random_words(seed + 10, 4) + item[50:63] for seed in range(120)
    ]
    texts = [*common_match_texts, item[100:160], item[50:62], item[:12] + item[20:32]]
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, [(7, " ".join(item))])
    contaminated_df = contamination_report(docs, benchmark).filter("contaminated")
    assert sorted_rows(
        contaminated_df.select("doc_id", "coverage", "tiles")
    ) == sorted_rows(
        [(doc_id, 13 / 200, [(50, 4, 13)]) for doc_id in range(120)]
        + [(120, 0.3, [(100, 0, 60)])]
    )
    assert sorted_rows(drop_contaminated(docs, benchmark).select("doc_id")) == [
        (121,),
        (122,),
    ]


@pytest.mark.parametrize("rule", [{}, COVERAGE_ONLY_SETTINGS])
def test_shared_boilerplate_does_not_cause_missed_matches(spark, eager_salting, rule):
    rng = random.Random(0)
    boilerplate = random_words(0, 9)
    items = [
        boilerplate + random_words(100 + length, length)
        for length in (3, 10, 11, 14, 20, 25)
    ]
    docs = []
    for seed in range(130):
        prefix = rng.choice(items)[: 9 + rng.randrange(8)] if seed % 3 else boilerplate
        docs.append(
            prefix
            + random_words(seed + 1000, 3)
            + rng.choice(items)[-rng.randrange(1, 8) :]
        )

    def count_matching_items(doc):
        tile_lengths = (
            [tile[2] for tile in naive_greedy_tiling(item, doc, 5)] for item in items
        )
        return sum(
            2 * sum(lengths) >= len(item)
            or max(lengths, default=0) >= rule.get("long_match", 13)
            for lengths, item in zip(tile_lengths, items, strict=True)
        )

    report = contamination_report(
        corpus(spark, enumerate(map(" ".join, docs))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        **rule,
    )
    assert sorted_rows(report.select("doc_id", "n_items")) == sorted_rows(
        enumerate(map(count_matching_items, docs))
    )


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample, documents
):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    benchmark = spark.read.parquet(f"{sample}/benchmark.parquet")
    items = [normalize(row.text) for row in benchmark.collect()]
    texts = {row.doc_id: normalize(row.text) for row in documents.collect()}
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    actual = (
        contamination_report(documents, benchmark)
        .filter("contaminated")
        .select("doc_id")
    )
    assert expected and sorted_rows(actual) == sorted_rows(expected)


def test_handles_empty_inputs(spark, no_documents):
    text = " ".join(random_words(0, 20))
    assert (
        drop_contaminated(
            corpus(spark, [(1, text)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        contamination_report(
            no_documents, make_benchmark_df(spark, [(1, text)])
        ).count()
        == 0
    )
