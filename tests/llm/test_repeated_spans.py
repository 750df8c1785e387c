"""Tests for substring deduplication against a brute-force count of all n-grams."""

import random
from collections import Counter

import pytest

from fleetmart.llm import queries
from fleetmart.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    assert_matches_sql,
    sorted_rows,
    corpus,
    random_words,
    split_words,
)


def brute_force_span_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed = {i for start in starts for i in range(start, start + window)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, deduped_text, len(words), len(removed)


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (7, 3), (35, 5000)])
def test_removed_words_match_brute_force(spark, eager_salting, window, vocabulary):
    rng = random.Random(window)
    shared_words = random_words(0, 8 * window, vocabulary)
    texts = []
    for seed in range(1, 80):
        start = rng.randrange(len(shared_words))
        length = rng.randrange(2 * window)
        filler_words = random_words(seed, rng.randrange(40), vocabulary)
        words = (
            filler_words[::2]
            + shared_words[start : start + length]
            + filler_words[1::2]
        )
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    texts += [
        None,
        "",
        "\n",
        "x " * window,
        "y " * (window + 1),
        "p q " * window,
        "Case " * window,
    ]
    duplicate_text = " ".join(f"twice{i}" for i in range(window + 3))
    rows = [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, "other"),
        (None, texts[0]),
    ]

    result = remove_repeated_spans(corpus(spark, rows), window).drop("spans")
    assert sorted_rows(result) == sorted_rows(brute_force_span_dedup(rows, window))


def test_finds_spans_at_end_of_very_long_texts(spark):
    passage = random_words(1, 60)
    rows = [
        (1, random_words(2, 200_000) + passage),
        (2, passage + ["between"] + passage[5:]),
    ]
    result = remove_repeated_spans(
        corpus(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    )
    spans = {
        row.doc_id: row.spans for row in result.select("doc_id", "spans").collect()
    }
    assert spans == {1: [(200_000, 200_060)], 2: [(0, 60), (61, 116)]}


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_spans(no_documents).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    result = queries.substring_dedup(spark, sample)
    assert_matches_sql(result, queries.REPEATED_SPANS_SQL, sample, "documents")
