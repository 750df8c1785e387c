"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize crawled documents.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage accepts arbitrary rows. Texts are never truncated, extra columns are passed through
regardless of their names, and empty input produces empty output. Null and blank texts fail the
quality filter, pass the next three stages and encode to no token ids. A row with a null id is never
a near duplicate. Rows with the same id and text are treated identically until near-deduplication
keeps one of them. Among identical texts, the lowest id is kept.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetmart.llm.decontamination import drop_contaminated
from fleetmart.llm.near_duplicates import drop_near_duplicates
from fleetmart.llm.quality import drop_low_quality
from fleetmart.llm.queries import quality_model, read_table
from fleetmart.llm.repeated_lines import drop_repeated_lines
from fleetmart.llm.sentence_pieces import encode_documents
from fleetmart.llm.staging import scratch_tables, materialize
from fleetmart.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the trusted documents."""
    return drop_low_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, however short, and drop documents left empty."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain half of a benchmark item or 13 consecutive tokens from one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that it round-trips."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Token ids are written to the new directory ``output``, which defaults to a path under the
    cluster's shared directory.
    """
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    run(build_session(), **vars(parser.parse_args()))
