"""Lattices of all segmentations of words into the pieces of a subword vocabulary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tablelift.llm.arrays import (
    bounded_slices,
    byte_lengths,
    get_byte_buffers,
    lengths_to_offsets,
    row_indices,
)

_LATTICE_BYTES = 1 << 16
_ZIPF_OFFSET = 10


def piece_probabilities(sentencepiece_model: bytes) -> dict[bytes, float]:
    """Map each UTF-8 encoded piece of a SentencePiece vocabulary to its probability.

    Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integer ranks, which
    are converted to probabilities using Zipf's law. Word-initial pieces start with a space. Every
    single byte is added as a fallback piece, with the probability of the rarest piece, so that any
    word can be segmented.
    """
    model = SentencePieceProcessor(model_proto=sentencepiece_model)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        weights = 1 / (_ZIPF_OFFSET + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        weights = np.exp(scores)
    pieces = defaultdict(float, {bytes([byte]): weights.min() for byte in range(256)})
    for piece, weight in zip(model.id_to_piece(ids), weights):
        pieces[piece.replace("▁", " ").encode()] += weight
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


class PieceTrie:
    """A byte trie that finds all piece occurrences in a batch of words, by piece index."""

    def __init__(self, pieces: Sequence[bytes]):
        # Transitions are keyed by node * 256 + byte. Transition k leads to node k + 1; the root is 0.
        transitions: dict[int, int] = {}
        final_transitions = []
        for piece in pieces:
            transition = -1
            for byte in piece:
                transition = transitions.setdefault(
                    (transition + 1) * 256 + byte, len(transitions)
                )
            final_transitions.append(transition)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_after = np.full(len(transitions), -1)
        self._piece_after[final_transitions] = np.arange(len(pieces))

    def log_marginals(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        chunks = [
            lattice.forward(log_probabilities)[lattice.last]
            for _, lattice in self._lattices(words)
        ]
        return np.concatenate([np.empty(0), *chunks])

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting words by `counts`."""
        expected = np.zeros(len(log_probabilities))
        for rows, lattice in self._lattices(words):
            edge_counts = (
                lattice.posteriors(log_probabilities) * counts[rows][lattice.word]
            )
            expected += np.bincount(lattice.piece, edge_counts, len(expected))
        return expected

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
        for rows in bounded_slices(byte_lengths(prefixed_words), _LATTICE_BYTES):
            yield rows, self._lattice(*get_byte_buffers(prefixed_words[rows]))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> _Lattice:
        byte_to_word = row_indices(np.diff(offsets))
        remaining_bytes = offsets[1:][byte_to_word] - np.arange(len(data))
        start = np.arange(len(data))
        transition = np.full(len(data), -1)
        length = 0
        edges = []
        while len(start):
            transition = self._steps.get_indexer(
                (transition + 1) * 256 + data[start + length]
            )
            length += 1
            matched = np.flatnonzero(transition >= 0)
            start = start[matched]
            transition = transition[matched]
            piece = self._piece_after[transition]
            complete = np.flatnonzero(piece >= 0)
            edges.append((start[complete], start[complete] + length, piece[complete]))
            extendable = np.flatnonzero(remaining_bytes[start] > length)
            start = start[extendable]
            transition = transition[extendable]
        start, end, piece = map(np.concatenate, zip(*edges))
        # A word of n bytes has n + 1 nodes, so each word's node ids are shifted by its index.
        word = byte_to_word[start]
        shift = np.arange(len(offsets) - 1)
        first = offsets[:-1] + shift
        last = offsets[1:] + shift
        return _Lattice(first, last, word, start + word, end + word, piece)


@dataclass(frozen=True)
class _Lattice:
    """A batch of word lattices: each word's first and last node, and an edge per piece occurrence."""

    first: np.ndarray
    last: np.ndarray
    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, summed over all paths from its word's start."""
        return self._sweep(
            self.first, self.source, self.target, log_probabilities[self.piece]
        )

    def posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability, using the forward-backward algorithm."""
        weights = log_probabilities[self.piece]
        log_alpha = self.forward(log_probabilities)
        log_beta = self._sweep(self.last, self.target, self.source, weights)
        log_marginal = log_alpha[self.last][self.word]
        return np.exp(
            log_alpha[self.source] + weights + log_beta[self.target] - log_marginal
        )

    def _sweep(
        self,
        origin: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path log probabilities from `origin`, advancing all words one byte per step.

        No two edges in the same step share a target, so the vectorised update is safe.
        """
        distance = np.abs(source - origin[self.word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        source = source[order]
        target = target[order]
        weights = weights[order]
        node_scores = np.full(self.last[-1] + 1, -np.inf)
        node_scores[origin] = 0
        for begin, end in pairwise(lengths_to_offsets(np.bincount(distance)).tolist()):
            step_targets = target[begin:end]
            incoming_scores = node_scores[source[begin:end]] + weights[begin:end]
            node_scores[step_targets] = np.logaddexp(
                node_scores[step_targets], incoming_scores
            )
        return node_scores
