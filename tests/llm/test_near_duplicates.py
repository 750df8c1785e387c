"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetmart.llm import queries
from fleetmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetmart.llm.superminhash import FRACTION_BITS, compute_signatures
from fleetmart.llm.words import mix64
from tests.llm.corpus import (
    assert_matches_sql,
    sorted_rows,
    corpus,
    random_words,
    split_words,
)


def brute_force_near_duplicates(rows, width):
    shingle_sets = []
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + width]) for start in starts})
        )
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if root == high else root
                for doc_id, root in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def make_near_duplicate_rows():
    """Build clusters near the similarity threshold, a chain of edits, exact duplicates and edge cases."""
    rng, texts = random.Random(0), []
    for cluster_seed in range(3):
        texts += [
            apply_random_edits(random_words(cluster_seed, 150), rng.randrange(14), rng)
            for _ in range(45)
        ]
    texts.append(random_words(9, 120))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    long_text = random_words(10, 60_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 50, rng),
        long_text[:30_000] + random_words(11, 30_000),
    ]
    texts = [" ".join(words) for words in texts] + ["the same old text"] * 20
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "a b a b",
        "a a",
        "a a a",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[0]),
        (None, None),
        (1, texts[1]),
        (2, "another text"),
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force_with_small_block_size(
    spark, monkeypatch, eager_salting, width
):
    monkeypatch.setattr("fleetmart.llm.jaccard_tiles.BLOCK_DOCUMENTS", 6)
    rows = make_near_duplicate_rows()
    actual = near_duplicate_groups(
        corpus(spark, rows), SimilarityConfig(shingle_words=width)
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_near_duplicates(rows, width))


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = random_words(0, 104)
    rows = [(3, words), (7, words[:84]), (9, words[21:]), (3, words)]
    docs = corpus(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df) == sorted_rows(
        docs.filter("doc_id != 7").distinct()
    )


def test_empty_corpus_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0


def test_sample_groups_match_reference_sql(spark, sample):
    result = queries.minhash_near_dedup(spark, sample)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, sample, "documents")


@pytest.mark.parametrize("size", [2, 40, 3000])
def test_early_termination_does_not_change_signatures(size):
    elements = mix64(np.arange(1, size + 1, dtype=np.uint64))
    singleton_signatures = compute_signatures(np.arange(size), elements, size, 64)
    assert (np.sort(singleton_signatures >> FRACTION_BITS) == np.arange(64)).all()
    assert (
        compute_signatures(np.zeros(size, int), elements, 1, 64)
        == singleton_signatures.min(axis=0)
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials, signature_size = 2000, 128
    elements = mix64(np.arange(1, num_trials * 30 + 1, dtype=np.uint64)).reshape(
        num_trials, 30
    )
    signatures_a, signatures_b = (
        compute_signatures(
            np.repeat(np.arange(num_trials), 20),
            subset.ravel(),
            num_trials,
            signature_size,
        )
        for subset in (elements[:, :20], elements[:, 10:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.003)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / signature_size
