"""Read and write standard WARC files to exchange records with crawlers and other archives."""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from fleetmart.llm.batches import Batches
from fleetmart.llm.staging import materialize
from fleetmart.llm.storage import (
    create_file,
    resolve_folder_uri,
    generate_file_name,
    open_file,
)
from fleetmart.llm.warc import BLANK_LINE, LINE_END
from fleetmart.session import shuffle_tasks
from fleetmart.sources.folders import HadoopFolder

TARGET_FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
MANIFEST_FOLDER = "manifest"
CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write each ``record`` as a gzip member of a ``.warc.gz`` file; null records are skipped.

    Returns the manifest (``file``, ``n_records``), which is also stored in the folder.
    """
    write_partition = partial(
        _write, resolve_folder_uri(records.sparkSession, folder), file_bytes
    )
    manifest = (
        records.select("record")
        .dropna()
        .mapInArrow(write_partition, "file string, n_records long")
    )
    return materialize(manifest, f"{folder}/{MANIFEST_FOLDER}")


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ``header`` and ``payload`` of every record. A corrupt file fails the read.

    Reads the files listed in the folder's manifest, or all ``.warc`` and ``.warc.gz`` files if there
    is no manifest. Files are streamed, so each task holds only a small batch of records in memory.
    """
    if HadoopFolder(spark, folder).exists(MANIFEST_FOLDER):
        files = spark.read.parquet(f"{folder}/{MANIFEST_FOLDER}").select("file")
    else:
        listing = spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        )
        files = listing.select(substring_index("path", "/", -1).alias("file"))
    read_partition = partial(_read_record_batches, resolve_folder_uri(spark, folder))
    return files.repartition(shuffle_tasks(spark), "file").mapInArrow(
        read_partition, "header binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream."""
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"not a WARC record: {header.partition(LINE_END.encode())[0][:40]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError("a WARC record is cut short or longer than it says")
        if HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header, separator, block = block.partition(blank_line)
            header += http_header + separator
        yield header, block


def _write(uri: str, file_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    gzip_members = (
        gzip.compress(record, compresslevel=6, mtime=0) for record in records
    )
    file_numbers = count()
    while member := next(gzip_members, None):
        file_name = generate_file_name(next(file_numbers), "warc.gz")
        n_records = 1
        with create_file(uri, file_name) as stream:
            stream.write(member)
            while stream.tell() < file_bytes and (member := next(gzip_members, None)):
                stream.write(member)
                n_records += 1
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})


def _read_record_batches(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file_name in (name for batch in batches for name in batch["file"].to_pylist()):
        with open_file(uri, file_name) as raw_stream:
            stream = (
                gzip.open(raw_stream)
                if file_name.endswith(".gz")
                else io.BufferedReader(raw_stream)
            )
            for header, payload in parse_records(stream):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
