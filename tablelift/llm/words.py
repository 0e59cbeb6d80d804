"""Word tokenization for batches of texts: split on ASCII whitespace and lowercase A-Z."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelift.llm.arrays import byte_lengths, lengths_to_offsets, row_indices


@dataclass(frozen=True)
class DistinctWords:
    """Dictionary-encoded words, so per-word work runs once rather than once per occurrence."""

    distinct: pa.Array
    index: np.ndarray  # Index into `distinct` for each occurrence.
    offsets: np.ndarray  # Start offset into `index` for each text.

    @classmethod
    def of(cls, texts: pa.Array) -> DistinctWords:
        """Tokenize `texts`, which must not contain nulls."""
        return cls.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> DistinctWords:
        """Build from pre-tokenized texts, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = byte_lengths(words) > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word index, count) arrays, ordered by text."""
        pairs, counts = np.unique(
            row_indices(self.lengths) << 32 | self.index, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
