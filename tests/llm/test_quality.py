"""Tests for the quality classifier, including evaluation on held-out documents."""

import pytest
from pyspark.sql.functions import avg, col, crc32, when

from fleetmart.llm import queries
from fleetmart.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_documents,
)
from tests.llm.corpus import sorted_rows, corpus, with_conflicting_columns


@pytest.fixture(scope="module")
def labels(spark, sample):
    return queries.read_table(spark, sample, "labels")


@pytest.fixture(scope="module")
def model(documents, labels):
    return queries.quality_model(documents, labels)


def test_classifies_held_out_documents_of_both_classes(spark, sample, labels):
    scored_df = (
        queries.quality_classifier(spark, sample)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    acceptance_rates = dict(scored_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_estimates_class_prior_without_negative_labels(model, labels):
    assert model.prior == pytest.approx(labels.agg(avg("quality")).first()[0], abs=0.05)


def test_training_ignores_held_out_labels_negative_labels_and_edge_case_rows(
    spark, documents, labels, model
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    quality = when(is_held_out, 1 - col("quality")).when(col("quality") == 1, 1)
    modified_labels = labels.withColumn("quality", quality)
    docs = with_conflicting_columns(documents.select("doc_id", "text")).repartition(3)
    docs = docs.union(corpus(spark, [(None, None), (-1, ""), (-1, " ")]))
    refitted_model = queries.quality_model(docs, modified_labels.union(modified_labels))
    assert refitted_model.weights == pytest.approx(model.weights)


def test_scores_edge_case_rows_on_full_text(spark, documents, labels, model):
    good_text = (
        documents.join(labels.filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, ""),
        (4, good_text + " $$$" * 200_000),
    ]
    docs = corpus(spark, rows)
    scores = {row.doc_id: row.score for row in score_documents(docs, model).collect()}
    assert scores[1] == pytest.approx(scores[None]) and scores[2] == scores[3] == 0
    assert sorted_rows(drop_low_quality(docs, model)) == sorted_rows(
        corpus(spark, rows[:3])
    )


def test_saved_model_round_trips_unless_features_changed(
    spark, model, output, monkeypatch
):
    model.save(spark, output)
    assert QualityModel.load(spark, output) == model
    with pytest.raises(FileExistsError):
        model.save(spark, output)
    monkeypatch.setattr("fleetmart.llm.quality.FEATURES", ("length",))
    with pytest.raises(ValueError, match="other features"):
        QualityModel.load(spark, output)


def test_model_without_trusted_documents_accepts_any_text_with_words(
    spark, no_documents
):
    fallback_model = fit_quality_model(no_documents, no_documents)
    scored_df = score_documents(
        corpus(spark, [(1, "any text"), (2, None)]), fallback_model
    )
    assert sorted_rows(scored_df) == [(1, 1.0, 1), (2, 0.0, 0)]
    assert score_documents(no_documents, fallback_model).count() == 0


def test_keeps_all_documents_of_fully_trusted_corpus(spark):
    docs = corpus(
        spark, [(1, "A plain sentence."), (2, "And one more, for good measure.")]
    )
    assert drop_low_quality(docs, fit_quality_model(docs, docs)).count() == 2
