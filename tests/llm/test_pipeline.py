"""Stage-level and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from fleetmart.llm.queries import read_table
from fleetmart.llm.sentence_pieces import decode_documents
from fleetmart.llm.staging import materialize
from tests.llm.corpus import sorted_rows, corpus, random_words, with_conflicting_columns


def test_each_stage_removes_expected_injected_documents(spark, sample, documents):
    trusted_df = documents.join(
        read_table(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    words = (
        trusted_df.filter("n_chars > 6000").orderBy("doc_id").first().text.split()[::-1]
    )
    first, second, third = (" ".join(words[i : i + 200]) for i in (0, 200, 400))
    benchmark_text = " ".join(
        read_table(spark, sample, "benchmark").first().text.split()
    )
    injected_texts = {
        2001: first,
        2002: "BUY!! NOW!! " * 100,
        2003: first,
        2004: f"{first}\n{second}",
        2005: f"{first} indeed.",
        2006: f"{third} {benchmark_text}",
        2007: None,
        2008: "",
    }
    docs = with_conflicting_columns(documents).unionByName(
        corpus(spark, [*injected_texts.items(), (2001, first)]),
        allowMissingColumns=True,
    )

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids = set(injected_texts)
    removed_by_stage = []
    for _, stage in cleaning_stages:
        cleaned_df = materialize(stage(spark, docs, sample))
        assert cleaned_df.dtypes == docs.dtypes
        docs = cleaned_df
        ids = {row.doc_id for row in cleaned_df.select("doc_id").collect()}
        removed_by_stage.append(remaining_ids - ids)
        remaining_ids &= ids

    assert removed_by_stage == [{2002, 2007, 2008}, {2003}, {2005}, {2006}]
    assert sorted_rows(
        docs.filter("doc_id > 2000").select("doc_id", "text", "n_chars")
    ) == [
        (2001, first, len(first)),
        (2004, second, len(second)),
    ]
    assert docs.count() > 0.7 * documents.count()
    assert sorted_rows(decode_documents(encode(spark, docs, sample))) == sorted_rows(
        docs.select("doc_id", "text")
    )


@pytest.mark.parametrize(
    ("name", "copies_left"),
    [("line_dedup", 2), ("minhash_near_dedup", 1), ("benchmark_decontamination", 2)],
)
def test_intermediate_stages_preserve_edge_case_rows(spark, sample, name, copies_left):
    long_text = " ".join(random_words(0, 50_000))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, ""),
        (None, "no id"),
        (None, None),
        (4, long_text),
    ]
    duplicates = [(5, " ".join(random_words(1, 30)))]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, edge_cases + duplicates * 2), sample
    )
    assert sorted_rows(result) == sorted_rows(
        corpus(spark, edge_cases + duplicates * copies_left)
    )


def test_empty_tables_pass_through_all_stages(spark, sample, output):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample, table).filter("false").write.parquet(
            f"{output}/{table}.parquet"
        )
    result = corpus_pipeline.run(spark, output)
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "round_trip"]
        and result.count() == 0
    )
