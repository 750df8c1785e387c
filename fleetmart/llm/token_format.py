"""Binary format of token files. All numbers are little-endian.

A file consists of ``MAGIC``, one frequency table frame and any number of block frames. Each frame
contains the body length as ``u64``, the CRC-32 of the body as ``u32``, and the body, so a file can
be read sequentially without an index.

* Table: all symbols as ``u32``, followed by their frequencies as ``u32``.
* Block: the document count, lane count and CRC-32 of the uncompressed ids, all ``u32``; one
  ``DOCUMENT_DTYPE`` entry per document; each lane's state as ``u64``; and the encoded words as
  ``u32``.

The lane states checkpoint the rANS coder, so a block can be decoded with only its file's table.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from fleetmart.llm.rans import CorruptDataError, FrequencyTable, decode, encode

MAGIC = b"RANSIDS1"
FRAME_HEADER_FORMAT = "<QI"
BLOCK_HEADER_FORMAT = "<III"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class Block(NamedTuple):
    """Metadata for a group of whole ``documents``, and their concatenated token ``ids``."""

    documents: np.ndarray
    ids: np.ndarray


def encode_file_header(table: FrequencyTable) -> bytes:
    """Serialize the file header: the magic bytes and the frequency table frame."""
    table_values = np.concatenate([table.symbols, table.frequencies]).astype("<u4")
    return MAGIC + _encode_frame(table_values.tobytes())


def encode_block(block: Block, table: FrequencyTable) -> bytes:
    """Compress a block and serialize it as a frame."""
    states, words = encode(block.ids, table)
    header = struct.pack(
        BLOCK_HEADER_FORMAT, len(block.documents), len(states), _checksum(block.ids)
    )
    arrays = (block.documents, states.astype("<u8"), words.astype("<u4"))
    return _encode_frame(b"".join([header, *(array.tobytes() for array in arrays)]))


def read_frequency_table(stream: BinaryIO) -> FrequencyTable:
    """Validate the magic bytes and read the frequency table from the file header."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise CorruptDataError("not a token file")
    return FrequencyTable(*np.split(np.frombuffer(_read_frame(stream), "<u4"), 2))


def read_block(stream: BinaryIO, table: FrequencyTable) -> Block:
    """Read, decode and verify the block at the current stream position."""
    body = _read_frame(stream)
    n_documents, n_lanes, checksum = struct.unpack_from(BLOCK_HEADER_FORMAT, body)
    header_size = struct.calcsize(BLOCK_HEADER_FORMAT)
    documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents, header_size)
    states = np.frombuffer(body, "<u8", n_lanes, header_size + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=header_size + documents.nbytes + states.nbytes
    )
    ids = decode(states, words, int(documents["n_tokens"].sum()), table)
    if _checksum(ids) != checksum:
        raise CorruptDataError("a block decodes to other ids than were written")
    return Block(documents, ids)


def read_file(stream: BinaryIO) -> Iterator[Block]:
    """Yield every block in a file. Intended for non-Spark readers such as a training loop."""
    table = read_frequency_table(stream)
    while _remaining_bytes(stream):
        yield read_block(stream, table)


def _encode_frame(body: bytes) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, len(body), zlib.crc32(body)) + body


def _read_frame(stream: BinaryIO) -> bytes:
    length, checksum = struct.unpack(
        FRAME_HEADER_FORMAT, _read_exactly(stream, struct.calcsize(FRAME_HEADER_FORMAT))
    )
    body = _read_exactly(stream, length)
    if zlib.crc32(body) != checksum:
        raise CorruptDataError("a frame fails its checksum")
    return body


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if length > _remaining_bytes(stream):
        raise CorruptDataError("the file ends inside a frame")
    return stream.read(length)


def _remaining_bytes(stream: BinaryIO) -> int:
    position = stream.tell()
    return stream.seek(0, 2) - stream.seek(position)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))
