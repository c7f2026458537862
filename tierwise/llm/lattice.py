"""Marginalise over all segmentations of words into subword pieces from a fixed vocabulary.

Under a unigram model a segmentation's probability is the product of its pieces' probabilities, and
a word's is the sum over its segmentations (Kudo, 2018). The forward algorithm computes that sum,
and forward-backward computes each piece's expected count. Both are vectorised across words.
"""

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.words import concat_ranges

# Longer words are scored in consecutive chunks, which bounds the number of steps per pass.
CHUNK_BYTES = 1024

# A batch of edges: (source states, destination states, piece ids).
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vocabulary:
    """A trie of byte-level pieces, built from a rank file of ``<base64 piece> <rank>`` lines."""

    def __init__(self, rank_file: bytes):
        self.pieces = [
            base64.b64decode(line.split()[0]) for line in rank_file.splitlines()
        ]
        if len({piece for piece in self.pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "The vocabulary must hold every single byte, to segment any text"
            )
        proper_prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece))}
        )
        # Node 0 means no match and node 1 is the root. Internal nodes are numbered before leaves.
        all_prefixes = dict.fromkeys([*proper_prefixes, *self.pieces])
        nodes = {prefix: node for node, prefix in enumerate(all_prefixes, start=1)}
        self.children = np.zeros((len(proper_prefixes) + 1, 256), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    States are byte boundaries, and each edge is a vocabulary piece that spans two of them.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        word_bytes = pc.binary_length(prefixed_words).to_numpy().astype(np.int64)
        chunk_counts = -(-word_bytes // CHUNK_BYTES)
        self._vocabulary = vocabulary
        self._bytes = np.frombuffer(prefixed_words.buffers()[2], np.uint8)
        self._word_starts = np.cumsum(chunk_counts) - chunk_counts
        self._word_of = np.repeat(np.arange(len(words)), chunk_counts)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
        )
        self._lengths = np.minimum(
            word_bytes[self._word_of] - chunk_offsets, CHUNK_BYTES
        )
        self._last = np.cumsum(self._lengths + 1) - 1
        self._first = self._last - self._lengths
        self._states = int((self._lengths + 1).sum())

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return (word, model) log-likelihoods, given (piece, model) log-probabilities."""
        forward = self._forward(self._edges(), log_probs)
        return np.add.reduceat(forward[self._last], self._word_starts, dtype=float)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighted by ``word_counts``."""
        edges = list(self._edges())
        forward = self._forward(edges, log_probs)
        # Backward pass: distribute each state's expected count over its incoming edges.
        state_counts = np.zeros(self._states)
        piece_counts = np.zeros(len(log_probs))
        state_counts[self._last] = word_counts[self._word_of]
        for src, dst, piece_ids in reversed(edges):
            edge_counts = state_counts[dst] * np.exp(
                forward[src] + log_probs[piece_ids] - forward[dst]
            )
            state_counts[src] += edge_counts
            np.add.at(piece_counts, piece_ids, edge_counts)
        return piece_counts

    def _forward(self, edges: Iterable[_Edges], log_probs: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self._states, *log_probs.shape[1:]), -np.inf, log_probs.dtype
        )
        forward[self._first] = 0
        for src, dst, piece_ids in edges:
            incoming = forward.take(src, axis=0) + log_probs.take(piece_ids, axis=0)
            current = forward.take(dst, axis=0)
            # Equivalent to np.logaddexp, but built from functions that use SIMD instructions.
            forward[dst] = np.maximum(incoming, current) + np.log1p(
                np.exp(-abs(incoming - current))
            )
        return forward

    def _edges(self) -> Iterator[_Edges]:
        """Yield edges batched by start and length, in start order. No state repeats in a batch."""
        children = self._vocabulary.children
        piece_at = self._vocabulary.piece_at
        for start in range(self._lengths.max(initial=0)):
            chunk_ids = np.flatnonzero(self._lengths > start)
            src = self._first[chunk_ids] + start
            max_lengths = self._lengths[chunk_ids] - start
            offsets = src - chunk_ids
            nodes = np.ones(len(src), np.int32)
            length = 0
            while len(src):
                nodes = children[nodes, self._bytes[offsets + length]]
                length += 1
                piece_ids = piece_at[nodes]
                matches = np.flatnonzero(piece_ids >= 0)
                yield src[matches], src[matches] + length, piece_ids[matches]
                active = np.flatnonzero(
                    (nodes > 0) & (nodes < len(children)) & (max_lengths > length)
                )
                src = src[active]
                max_lengths = max_lengths[active]
                offsets = offsets[active]
                nodes = nodes[active]
