"""Cached tokenization that encodes each distinct text segment only once.

Most tokenizers never produce a token that spans a visible character and the whitespace after it,
or a letter and a following comma or period. A text can be split at those boundaries, and its token
ids are the concatenation of its segments' ids.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelift.llm.arrays import get_byte_buffers, to_list_array

MEMORY_BYTES = 48 << 20
SLICE_BYTES = 7 << 20

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last byte of every multibyte UTF-8 whitespace character.
_IS_MULTIBYTE_SPACE_MARKER = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))
# Covers the whitespace and punctuation edge cases that tokenizers handle differently.
_PROBE_TEXT = "So, e.g., a.com... Of the  end.\n\nIt's 12 345,\r\n\t(x) -\n y\u00a0 é \u0301z \nend  "


class SegmentEncoder(ABC):
    """Encodes texts segment by segment, caching up to `MEMORY_BYTES` of results.

    Falls back to encoding whole texts if splitting would change the token ids. This is checked on
    a probe text that includes `added_tokens`, since those may contain split points themselves.
    """

    def __init__(self, added_tokens: Iterable[str]):
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        probe = pa.array([" ".join([*added_tokens, _PROBE_TEXT])])
        segmented_ids = self.encode_segments(split_segments(probe)[0])
        self._may_cut = segmented_ids.flatten() == self.encode_segments(probe).flatten()

    @abstractmethod
    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each string."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if not self._may_cut:
            return self.encode_segments(texts)
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_segments = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(new_segments)
        )
        all_ids = pa.concat_arrays([self._ids, self.encode_segments(new_segments)])
        all_segments = pa.concat_arrays([self._segments, new_segments])
        # Frequent segments appear early, so a full cache evicts its newest entries down to 75%.
        utilization = (all_segments.nbytes + all_ids.nbytes) / MEMORY_BYTES
        n_retained = (
            len(all_ids) if utilization <= 1 else int(0.75 * len(all_ids) / utilization)
        )
        self._segments, self._ids = all_segments[:n_retained], all_ids[:n_retained]
        return all_ids.take(cache_indices)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments, returned with each text's offset into it."""
    data, offsets = get_byte_buffers(texts)
    candidates = np.flatnonzero(data[1:] <= 0x20) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        candidates[
            _is_space(data, candidates) & _follows_non_whitespace(data, candidates)
        ]
    ] = True
    punct_positions = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_boundary[punct_positions[_IS_LETTER.take(data[punct_positions - 1])]] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(boundaries) - 1, *buffers), np.searchsorted(
        boundaries, offsets
    )


def are_joinable(segments: pa.Array) -> np.ndarray:
    """Return a mask of the segments that would split at the same boundaries if concatenated."""
    data, offsets = get_byte_buffers(segments)
    is_joinable = np.diff(offsets) > 0
    starts = offsets[:-1][is_joinable]
    ends = offsets[1:][is_joinable]
    is_joinable[is_joinable] = _is_space(data, starts) & _follows_non_whitespace(
        data, ends
    )
    return is_joinable


def _is_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _IS_SPACE.take(data[positions])


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    prev_bytes = data[positions - 1]
    return (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~_IS_MULTIBYTE_SPACE_MARKER.take(data[positions - 2])
    )
