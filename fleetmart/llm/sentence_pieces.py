"""Encode and decode documents with a SentencePiece model."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fleetmart.llm.batches import (
    Batches,
    counts_to_offsets,
    to_byte_buffer,
    to_list_array,
    slice_batches,
    append_columns,
)
from fleetmart.llm.documents import select_texts
from fleetmart.llm.segments import (
    SLICE_BYTES,
    SegmentCache,
    BroadcastModel,
    get_vocabulary_path,
)
from fleetmart.llm.viterbi import MergeLattice, UnigramLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Token ids come from a streaming Viterbi search over the full text and include no BOS or EOS
    token. They are decoded in the same pass, and ``round_trip`` is true if the result equals the
    input. It is false if normalisation changes the text or the text contains ``SPACE_MARK``.

    Null and empty texts yield no tokens. Document ids are passed through, even if null or
    duplicated. Other columns are ignored, and empty input yields empty output. Needs no shuffle.
    """
    model = BroadcastModel(
        docs.sparkSession, PieceCodec, model_path or get_vocabulary_path(DEFAULT_MODEL)
    )
    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return select_texts(docs).mapInArrow(partial(_encode, model), schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the token ``ids`` of each row, returning ``doc_id`` and ``text``.

    Null ids and control tokens such as EOS are skipped. Out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    path = model_path or get_vocabulary_path(DEFAULT_MODEL)
    model = BroadcastModel(encoded.sparkSession, PieceCodec, path)
    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return ids_df.mapInArrow(
        partial(_decode_batches, model), "doc_id long, text string"
    )


class PieceCodec:
    """Encodes and decodes batches of texts with a serialised unigram or BPE model."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        piece_types = model.SentencePiece
        lattice_classes = {
            trainer_spec.UNIGRAM: UnigramLattice,
            trainer_spec.BPE: MergeLattice,
        }
        has_special_pieces = any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        )
        if (
            trainer_spec.model_type not in lattice_classes
            or has_special_pieces
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError("only plain unigram and byte-pair models are supported")

        scores = {}
        self._ids = {}
        self._byte_ids = {}
        surfaces = []
        for token_id, entry in enumerate(model.pieces):
            piece = entry.piece.replace(SPACE_MARK, " ")
            surface = b""
            if entry.type == piece_types.NORMAL:
                scores[piece], self._ids[piece], surface = (
                    entry.score,
                    token_id,
                    piece.encode(),
                )
            elif entry.type == piece_types.BYTE:
                surface = bytes([int(piece.strip("<>"), 16)])
                self._byte_ids[surface[0]] = token_id
            elif entry.type == piece_types.UNKNOWN:
                self._unknown_id = token_id
                surface = trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces)
        self._lattice = lattice_classes[trainer_spec.model_type](scores)
        self._is_cut = _find_safe_boundaries(scores)
        self._segments = SegmentCache(self._encode_segment)
        self._prefix = " " if normalizer_spec.add_dummy_prefix else ""
        needs_normaliser = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normaliser = (
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normaliser
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._normalise(text) if text else "" for text in texts.to_pylist()
        ]
        data, offsets = to_byte_buffer(pa.array(normalised, pa.string()))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return self._segments.encode(data, offsets, self._is_cut[byte_pairs])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        is_out_of_vocab = pc.or_(
            pc.less(flat_ids, 0), pc.greater_equal(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(
            pc.if_else(is_out_of_vocab, self._unknown_id, flat_ids)
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            to_list_array(surfaces.fill_null(b""), offsets), b""
        ).to_pylist()
        decoded = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in texts
        ]
        return pa.array(decoded, pa.string())

    def _normalise(self, text: str) -> str:
        text = (
            self._normaliser.normalize(text)
            if self._normaliser
            else self._prefix + text
        )
        return text.replace(SPACE_MARK, " ")

    def _encode_segment(self, segment: str) -> list[int]:
        """Encode a segment. Unknown characters use byte fallback if available, else the UNK id."""
        ids = []
        for piece in self._lattice.pieces(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self._unknown_id)
        return ids


def _find_safe_boundaries(pieces: dict[str, float]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can safely be split.

    A split is safe at a character boundary if no piece contains the pair, because all lattice
    paths converge there.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split.ravel()


def _encode(model: BroadcastModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        codec = model.loaded()
        ids = codec.encode(batch["text"])
        yield append_columns(
            batch.select(["doc_id"]),
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=pc.equal(codec.decode(ids), batch["text"].fill_null("")),
        )


def _decode_batches(
    model: BroadcastModel, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="ids"):
        yield append_columns(
            batch.select(["doc_id"]), text=model.loaded().decode(batch["ids"])
        )
