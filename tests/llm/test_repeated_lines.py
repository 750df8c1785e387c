"""Tests for line deduplication against a brute-force search over all runs of lines."""

import random

import pytest

from corpus_pipeline import dedup_lines
from fleetmart.llm.queries import line_dedup
from fleetmart.llm.repeated_lines import (
    drop_repeated_lines,
    repeated_line_report,
    winnow,
)
from tests.llm.corpus import sorted_rows, corpus


def brute_force_line_dedup(rows, min_lines, min_bytes):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:end], strict=True)
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_bytes
                ):
                    removed.update(line_numbers)
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, len(removed), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(3, 64), (5, 1000), (1, 1)])
def test_removed_lines_match_brute_force(spark, eager_salting, min_lines, min_bytes):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "menu",
        " menu\r",
        "home",
        "é" * 20,
        "x" * 30,
        "a long line " * 8,
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*line_pool, f"{doc_id}.{i}"]) for i in range(doc_id % 25)
            ),
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    result = repeated_line_report(corpus(spark, rows), min_lines, min_bytes)
    assert sorted_rows(result) == sorted_rows(
        brute_force_line_dedup(rows, min_lines, min_bytes)
    )


def test_keeps_only_first_occurrence_of_short_line_between_unique_lines(
    spark, eager_salting, output
):
    rows = [
        (doc_id, f"top {doc_id}\nAll rights reserved.\nend {doc_id}")
        for doc_id in range(60)
    ]
    expected = rows[:1] + [
        (doc_id, f"top {doc_id}\nend {doc_id}") for doc_id in range(1, 60)
    ]
    rows += [(60, "a\ntwice\nb"), (61, "c\ntwice\nd"), (62, "again\ne\nagain")]
    expected += [(60, "a\ntwice\nb"), (61, "c\nd"), (62, "again\ne")]
    docs = corpus(spark, rows)
    docs.write.parquet(f"{output}/documents.parquet")
    for deduped_df in (line_dedup(spark, output), dedup_lines(spark, docs, output)):
        assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("settings", "last_text"), [({}, "d"), ({"min_lines": 3}, "a\nb\nd")]
)
def test_handles_edge_case_rows(spark, settings, last_text):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, long_text),
        (2, f"new\n{long_text}\nend"),
        (3, None),
        (4, ""),
        (None, "alone"),
    ]
    rows += [
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "other"),
        (6, "a\n\nb\nc"),
        (7, "a\nb\nd"),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_repeated_lines(docs, **settings)
    assert deduped_df.columns == docs.columns
    expected = [row for row in rows if row[0] not in (2, 6, 7)] + [
        (2, "new\nend"),
        (7, last_text),
    ]
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(expected)


def test_long_text_is_not_resplit_for_each_retained_line(spark):
    lines = [f"line {i}" for i in range(60_000)]
    deduped_df = drop_repeated_lines(
        corpus(spark, [(1, "\n".join(lines[:3])), (2, "\n".join(lines))])
    )
    plan = deduped_df._jdf.queryExecution().optimizedPlan().toString()
    assert ")[lambda" not in plan and "END[lambda" not in plan
    assert [text.split("\n") for (text,) in sorted_rows(deduped_df.select("text"))] == [
        lines[:3],
        lines[3:],
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert repeated_line_report(no_documents).count() == 0


def test_winnowing_covers_every_window_with_few_fingerprints():
    hashes = [random.Random(seed).randbytes(16) for seed in range(1000)]
    fingerprints = winnow(hashes, [1] * 1000, 9, 100)
    assert sorted(
        window.start for windows in fingerprints.values() for window in windows
    ) == [*range(992)]
    for position, windows in fingerprints.items():
        assert all(
            hashes[position] == min(hashes[i] for i in window) for window in windows
        )
    assert len(fingerprints) < 250
