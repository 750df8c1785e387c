"""Segment-level caching to avoid tokenizing the same text repeatedly.

A tokenizer has boundaries that no token can cross, such as the start of a word. The segments
between them are highly repetitive, so their token ids are cached and documents are reassembled
with Arrow.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetmart.llm.batches import to_binary_array, to_list_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())
SLICE_BYTES = 4 << 20
CACHE_CAPACITY_BYTES = 32 << 20
SEGMENTS_PER_BATCH = 4096
MAX_VOCABULARY_BYTES = 128 << 20


def get_vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastModel:
    """A broadcast vocabulary file that is lazily loaded once per Python worker.

    Workers retain broadcast values between tasks, so the model's cache is reused as well.
    """

    def __init__(
        self, spark: SparkSession, loader: Callable[[bytes], object], path: str
    ):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        self._load = loader
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def loaded(self):
        """Return the model, loading it on first use. Call this from within a task."""
        state = self._shared.value
        if "model" not in state:
            state["model"] = self._load(state["file"])
        return state["model"]


class SegmentCache:
    """An LRU cache of ``encode`` results per segment, limited to ``capacity`` bytes."""

    def __init__(
        self,
        encode: Callable[[str], Sequence[int]],
        capacity: int = CACHE_CAPACITY_BYTES,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._idle = np.zeros(0, np.int32)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, can_split: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``data``.

        ``can_split[i]`` is true if a segment boundary is allowed after byte ``i``.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(can_split) + 1] = can_split
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(segment_offsets, text_offsets)],
        )

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        query_idx = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_idx >= 0)
        cache_idx = np.full(len(distinct_segments), -1)
        cache_idx[query_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))

        self._idle += 1
        self._idle[hits] = 0
        self._remember(distinct_segments.take(misses))
        ids = self._ids.take(cache_idx)
        while self._segments.nbytes + self._ids.nbytes > self._capacity:
            self._forget_idler_half()
        return ids

    def _remember(self, segments: pa.Array) -> None:
        texts = segments.view(pa.string())
        chunks = (
            texts.slice(offset, SEGMENTS_PER_BATCH)
            for offset in range(0, len(texts), SEGMENTS_PER_BATCH)
        )
        ids = [
            pa.array(
                map(self._encode, chunk.to_pylist()), TOKEN_IDS_TYPE, size=len(chunk)
            )
            for chunk in chunks
        ]
        self._segments = pa.concat_arrays([self._segments, segments])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._idle = np.concatenate([self._idle, np.zeros(len(segments), np.int32)])

    def _forget_idler_half(self) -> None:
        retained_idx = np.sort(
            np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
        )
        self._segments, self._ids = self._segments.take(retained_idx), self._ids.take(
            retained_idx
        )
        self._idle = self._idle[retained_idx]
