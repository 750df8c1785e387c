"""Queries that run each operator on a full table with production settings.

``folder`` holds the tables as ``<name>.parquet``: ``documents``, ``labels`` (``doc_id``,
``quality``), ``benchmark``, ``embeddings`` and ``pages``. The ``*_SQL`` constants are DuckDB
reference queries, written for clarity rather than scale, that the tests compare results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from fleetmart.llm.decontamination import contamination_report
from fleetmart.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from fleetmart.llm.quality import QualityModel, fit_quality_model, score_documents
from fleetmart.llm.repeated_lines import repeated_line_report
from fleetmart.llm.repeated_spans import remove_repeated_spans
from fleetmart.llm.segments import get_vocabulary_path
from fleetmart.llm.sentence_pieces import encode_documents
from fleetmart.llm.sharding import build_shard_manifest, assign_shard
from fleetmart.llm.similar_vectors import similar_vector_groups
from fleetmart.llm.token_files import read_token_files, write_token_files
from fleetmart.llm.web_archive import archive_pages, parse_page_records, restore_records
from fleetmart.session import new_scratch_path

NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
REPEATED_SPAN_WORDS = 35
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 80%."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 1], ' ')
                                    FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return repeated_line_report(read_table(spark, folder, "documents"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing half of a benchmark item in any order, or 13 consecutive tokens."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def sentencepiece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return encode_documents(read_table(spark, folder, "documents"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors that have the same label and a cosine similarity of at least 0.98."""
    return similar_vector_groups(read_table(spark, folder, "embeddings"))


def rendezvous_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its shard after adding one more."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return build_shard_manifest(records, "doc_id", [1] * NUM_SHARDS).select(
        "record.*",
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("record.doc_id", [1] * (NUM_SHARDS + 1)).alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans, reporting the removals and a digest of the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, folder, "documents"), REPEATED_SPAN_WORDS
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "spans")


REPEATED_SPANS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(
        docs, quality_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split with quality 1 as the positive label. Other labels are ignored."""
    return fit_quality_model(
        docs.filter(~_is_held_out()), labels.filter(col("quality") == 1)
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_path, get_vocabulary_path(BYTE_PAIR_VOCABULARY), END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(spark, output_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, then restore and parse the records."""
    output_path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, folder, "pages"), output_path)
    return parse_page_records(restore_records(spark, output_path))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 100 AND page_id <> first_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
