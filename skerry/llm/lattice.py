"""Subword segmentation lattices, vectorized over batches of words."""

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import isqrt

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from skerry.llm.batches import sizes_to_offsets

# Precedes each word in a lattice. It never occurs in a word or piece, so no edge crosses a word boundary.
WORD_START_MARKER = b"\n"
END, NO_PIECE = 0, -1
LONG_WORD_BYTES = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with their probabilities. A space marks a word start, and piece 0 is end-of-text."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model.

        Unigram model scores are log-probabilities. BPE model scores are integers that only rank pieces by frequency, so
        they are converted to probabilities using Zipf's law. Every single byte and the end-of-text piece get at least
        the minimum probability, so that any text can be segmented.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (1 + ranks) if (scores == np.floor(scores)).all() else np.exp(scores)
        )
        weight_by_piece = Counter(
            dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], weights.min())
        )
        for piece, weight in zip(model.id_to_piece(ids), weights, strict=True):
            weight_by_piece[piece.replace("▁", " ").encode()] += weight
        pieces = [piece for piece in weight_by_piece if WORD_START_MARKER not in piece]
        piece_weights = np.array([weight_by_piece[piece] for piece in pieces])
        return cls(pieces, piece_weights / piece_weights.sum())


class PieceTrie:
    """A trie of vocabulary pieces with vectorized transition lookups."""

    def __init__(self, pieces: list[bytes]):
        transitions = {-1: 0}
        self.depth = max(map(len, pieces))
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions), NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def match(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose entry ``[p, n]`` is the id of the piece of ``n + 1`` bytes that ends at ``p``.

        ``data`` must end with ``WORD_START_MARKER``.
        """
        edges = np.full((len(data), self.depth), NO_PIECE, np.int32)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        max_length = 1
        for n in range(self.depth):
            nodes = self._steps.get_indexer(nodes * 256 + data[positions])
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            edges[positions, n] = self._piece_at[nodes]
            positions, max_length = positions + 1, (
                n + 1 if len(positions) else max_length
            )
        return edges[:, :max_length]


def _forward_in_blocks(weights: np.ndarray) -> np.ndarray:
    """Compute ``_forward`` for a single very long word in O(sqrt(length)) vectorized steps.

    First compute all blocks' transfer matrices at once, each mapping the positions before a block to its last
    positions. Chaining these gives every block its initial state, from which a second pass computes the result.
    """
    size, max_piece_length = weights.shape
    block_size = isqrt(size)
    blocks = np.pad(weights, ((0, -size % block_size), (0, 0))).reshape(
        -1, block_size, 1, max_piece_length
    )

    def advance(state: np.ndarray, step: int) -> np.ndarray:
        next_alpha = np.logaddexp.reduce(state + blocks[:, step], axis=2, keepdims=True)
        return np.concatenate([next_alpha, state[..., :-1]], axis=2)

    identity = np.where(np.eye(max_piece_length), 0, -np.inf)
    transfers = reduce(
        advance, range(block_size), np.tile(identity, (len(blocks), 1, 1))
    )
    initial_states = [identity[0]]
    for transfer in transfers[:-1]:
        initial_states.append(
            np.logaddexp.reduce(initial_states[-1][:, None] + transfer)
        )
    states = accumulate(
        range(block_size), advance, initial=np.array(initial_states)[:, None]
    )
    return np.column_stack([state[:, 0, 0].copy() for state in states][1:]).ravel()[
        :size
    ]


def _forward(
    weights: np.ndarray, word_offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm, returning each word prefix's log-probability summed over all its segmentations.

    ``weights[p, n]`` is the log-probability of the piece of ``n + 1`` bytes that ends at ``p``. Each iteration advances
    all unfinished words by one byte.
    """
    alpha = np.zeros(len(weights))
    piece_lengths = np.arange(1, weights.shape[1] + 1)
    is_long = sizes > LONG_WORD_BYTES
    for start, size in zip(word_offsets[is_long] + 1, sizes[is_long], strict=True):
        alpha[start : start + size] = _forward_in_blocks(weights[start : start + size])
    positions = word_offsets[~is_long] + 1
    ends = (word_offsets + sizes)[~is_long]
    while len(positions):
        path_scores = alpha[positions[:, None] - piece_lengths] + weights[positions]
        max_scores = path_scores.max(axis=1, keepdims=True)
        alpha[positions] = max_scores[:, 0] + np.log(
            np.exp(path_scores - max_scores).sum(axis=1)
        )
        positions, ends = positions[positions < ends] + 1, ends[positions < ends]
    return alpha


class Lattice:
    """The concatenated segmentation lattices of a batch of words. An empty word represents end-of-text."""

    def __init__(self, words: list[bytes], trie: PieceTrie):
        self._edges = trie.match(
            np.frombuffer(
                (WORD_START_MARKER + b" ").join([b"", *words]) + WORD_START_MARKER,
                np.uint8,
            )
        )
        self._sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._origins = sizes_to_offsets(self._sizes + 1)[:-1]
        self._lasts, self._is_end = self._origins + self._sizes, self._sizes == 1

    def _weights(self, probabilities: np.ndarray) -> np.ndarray:
        return np.append(np.log(probabilities), -np.inf)[self._edges]

    def log10_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each word, marginalized over all its segmentations."""
        alpha = _forward(self._weights(probabilities), self._origins, self._sizes)
        return np.where(
            self._is_end, np.log10(probabilities[END]), alpha[self._lasts] / np.log(10)
        )

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by ``word_counts``, using the forward-backward algorithm.

        The backward pass runs the forward recursion on the reversed lattice.
        """
        weights = self._weights(probabilities)
        reversed_weights = np.column_stack(
            [np.roll(column, -n) for n, column in enumerate(weights.T)]
        )[::-1]
        alpha = _forward(weights, self._origins, self._sizes)
        beta = _forward(reversed_weights, len(weights) - 2 - self._lasts, self._sizes)[
            ::-1
        ]
        positions, length_indices = np.nonzero(self._edges != NO_PIECE)
        word_indices = np.repeat(np.arange(len(word_counts)), self._sizes + 1)[
            positions
        ]
        path_scores = (
            alpha[positions - length_indices - 1]
            + weights[positions, length_indices]
            + beta[positions + 1]
        )
        edge_counts = (
            np.exp(path_scores - alpha[self._lasts][word_indices])
            * np.where(self._is_end, 0, word_counts)[word_indices]
        )
        piece_counts = np.bincount(
            self._edges[positions, length_indices], edge_counts, len(probabilities)
        )
        piece_counts[END] = word_counts[self._is_end].sum()
        return piece_counts
