"""Read and write token ids as compressed binary files that can be decoded in parallel.

A folder contains ``data/*.rans`` files (see ``token_format``) and an ``index`` Parquet table with
one row per block: its ``file``, byte ``offset``, ``n_tokens`` and ``start``, the position of its
first token in the corpus. The index is written last and serves as the commit marker.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from fleetmart.llm.batches import (
    Batches,
    counts_to_offsets,
    to_binary_array,
    to_list_array,
    slice_batches,
)
from fleetmart.llm.byte_pairs import BytePairEncoder
from fleetmart.llm.documents import select_texts
from fleetmart.llm.rans import FrequencyTable
from fleetmart.llm.segments import SLICE_BYTES, BroadcastModel
from fleetmart.llm.staging import scratch_tables, materialize
from fleetmart.llm.storage import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from fleetmart.llm.token_format import (
    DOCUMENT_DTYPE,
    Block,
    encode_block,
    encode_file_header,
    read_block,
    read_frequency_table,
)
from fleetmart.session import shuffle_tasks
from fleetmart.sources.folders import HadoopFolder

BLOCKS_PER_FILE = 8


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A block holds whole documents totaling about ``block_bytes`` of text, or more if a document is
    very long. The blocks in a file share a frequency table built from that file's tokens, so the
    texts are shuffled and tokenized only once.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered deterministically. Other columns are ignored, and empty input produces
    an empty index. Raises ``FileExistsError`` if the folder is already committed.
    """
    spark = docs.sparkSession
    if HadoopFolder(spark, folder).exists("index"):
        raise FileExistsError(folder)
    tokenizer = BroadcastModel(spark, BytePairEncoder, tokenizer_path)
    write_partition = partial(
        _write,
        tokenizer,
        end_id,
        block_bytes,
        resolve_folder_uri(spark, f"{folder}/data"),
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_tables(spark) as stage:
        schema = "task long, file string, offset long, n_tokens long, start long"
        blocks = stage(sorted_docs.mapInArrow(write_partition, schema))
        # The unpartitioned window is safe because its input has only one row per task.
        task_offset = F.sum("size").over(Window.orderBy("task")) - col("size")
        task_sizes = blocks.groupBy("task").agg(F.sum("n_tokens").alias("size"))
        with_offsets = blocks.join(
            task_sizes.select("task", task_offset.alias("earlier")), "task"
        )
        global_start = (col("earlier") + col("start")).alias("start")
        materialize(
            with_offsets.select("file", "offset", "n_tokens", global_start),
            f"{folder}/index",
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` position in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set.
    Tasks seek directly to their blocks. A checksum mismatch in any block fails the read.
    """
    index = spark.read.parquet(f"{folder}/index")
    blocks = index.repartitionByRange(
        shuffle_tasks(spark), "start"
    ).sortWithinPartitions("start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return blocks.mapInArrow(
        partial(_read_blocks, resolve_folder_uri(spark, f"{folder}/data"), packed),
        schema,
    )


def _write(
    tokenizer: BroadcastModel, end_id: int, block_bytes: int, uri: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    blocks = (
        _tokenize_block(batch, tokenizer.loaded(), end_id)
        for batch in slice_batches(batches, block_bytes)
    )
    partition_id = TaskContext.get().partitionId()
    start = 0
    for file_number in count():
        if not (file_blocks := list(islice(blocks, BLOCKS_PER_FILE))):
            return
        table = _build_frequency_table(file_blocks)
        file_name = generate_file_name(file_number, "rans")
        index_rows = []
        with create_file(uri, file_name) as stream:
            stream.write(encode_file_header(table))
            for block in file_blocks:
                location = {
                    "task": partition_id,
                    "file": file_name,
                    "offset": stream.tell(),
                }
                index_rows.append(
                    location | {"n_tokens": len(block.ids), "start": start}
                )
                stream.write(encode_block(block, table))
                start += len(block.ids)
        file_blocks.clear()
        yield pa.RecordBatch.from_pylist(index_rows)


def _tokenize_block(
    batch: pa.RecordBatch, encoder: BytePairEncoder, end_id: int
) -> Block:
    encoded = encoder.encode(batch["text"])
    offsets = encoded.offsets.to_numpy()
    documents = np.empty(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets) + 1
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    return Block(documents, ids.astype(np.min_scalar_type(ids.max())))


def _build_frequency_table(blocks: Iterable[Block]) -> FrequencyTable:
    n_symbols = max(int(block.ids.max()) for block in blocks) + 1
    return FrequencyTable.from_counts(
        sum(np.bincount(block.ids, minlength=n_symbols) for block in blocks)
    )


def _read_blocks(uri: str, packed: bool, batches: Batches) -> Iterator[pa.RecordBatch]:
    index_rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, file_rows in groupby(index_rows, itemgetter("file")):
        with open_file(uri, file_name) as stream:
            table = read_frequency_table(stream)
            for row in file_rows:
                stream.seek(row["offset"])
                yield _block_to_record_batch(
                    read_block(stream, table), row["start"], packed
                )


def _block_to_record_batch(block: Block, start: int, packed: bool) -> pa.RecordBatch:
    documents = block.documents
    offsets = counts_to_offsets(block.documents["n_tokens"])
    ids = np.asarray(block.ids, "<i4")
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                to_binary_array(ids, ids.itemsize * offsets)
                if packed
                else to_list_array(ids, offsets)
            ),
        }
    )
