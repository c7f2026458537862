"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction; a unit vector matches it if their dot product exceeds the cap height.
Similar vectors tend to match the same filters, while unrelated ones rarely do. The directions of a
product code are all concatenations of one codeword from each of a few small codebooks, after a
random rotation. A vector's matching filters can thus be enumerated from its codebook scores alone.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_CODEBOOK_SIZE = 1024
MIN_BLOCK_WIDTH = 24
# Directions within a code are correlated, so many sparse codes outperform a few dense ones.
FILTERS_PER_CODE = 0.5
# Expected number of unrelated vectors that match a given filter.
FALSE_POSITIVES_PER_FILTER = 1 / 32
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """A set of ``codes`` independent product codes, each of ``book_words ** blocks`` directions."""

    blocks: int
    block_width: int
    book_words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, dimension: int, cosine: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build filters that find a pair at similarity ``cosine`` with probability ``recall``.

        Caps narrow as ``num_vectors`` grows, keeping random collisions per vector roughly constant.
        The number of codes is derived from one code's hit rate on random pairs at that similarity.
        """
        cap_fraction = FALSE_POSITIVES_PER_FILTER / max(num_vectors, 1)
        num_directions = FILTERS_PER_CODE / cap_fraction
        blocks = max(2, math.ceil(math.log(num_directions, MAX_CODEBOOK_SIZE)))
        block_width = max(MIN_BLOCK_WIDTH, math.ceil(dimension / blocks))
        padded_dim = blocks * block_width
        codebook_size = math.ceil(num_directions ** (1 / blocks))
        single_code = cls(
            blocks,
            block_width,
            codebook_size,
            _cap_height(padded_dim, cap_fraction),
            1,
            seed,
        )

        left_matches, right_matches = (
            set(zip(*(column.tolist() for column in single_code.decode(side, 0))))
            for side in _sample_pairs_at_cosine(cosine, padded_dim, seed)
        )
        hits = len({pair for pair, _ in left_matches & right_matches})
        miss_rate = (_TRIAL_PAIRS - hits + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_code, codes=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def codes_for(self, cosines: np.ndarray, tuned_for: float) -> np.ndarray:
        """Return the number of codes needed at each cosine to match the recall at ``tuned_for``."""
        steepness = self.height * math.sqrt(
            self.blocks * self.block_width / (1 - self.height**2)
        )

        def relative_collision_prob(cosine: float) -> float:
            """Return the unnormalised match probability if the other vector is on the cap edge."""
            return math.erfc(steepness * math.sqrt((1 - cosine) / (1 + cosine) / 2))

        relative_probs = np.fromiter(map(relative_collision_prob, cosines), float)
        return np.rint(
            self.codes * relative_collision_prob(tuned_for) / relative_probs
        ).astype(int)

    def book_scores(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Return partial dot products with the directions, indexed by (block, vector, codeword)."""
        rng = np.random.default_rng([self.seed, code])
        padded_dim = self.blocks * self.block_width
        rotated = np.pad(
            unit_vectors, ((0, 0), (0, padded_dim - unit_vectors.shape[1]))
        )
        # Two rounds of random sign flips and a Hartley transform avoid building a rotation matrix.
        for signs in rng.choice([-1.0, 1.0], (2, padded_dim)):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        codebooks = rng.standard_normal(
            (self.blocks, self.block_width, self.book_words)
        )
        codebooks /= np.linalg.norm(codebooks, axis=1, keepdims=True) * math.sqrt(
            self.blocks
        )
        return (
            rotated.reshape(len(unit_vectors), self.blocks, self.block_width).swapaxes(
                0, 1
            )
            @ codebooks
        )

    def decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and direction ids of all matches between vectors and filters.

        A codeword prefix is pruned unless the best codewords of the remaining codebooks would let
        it reach the cap height, so every surviving prefix yields at least one filter.
        """
        scores = self.book_scores(unit_vectors, code)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        prefix_scores = np.zeros(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.int64)
        for block in range(self.blocks):
            required_scores = (
                self.height - prefix_scores - max_scores[block + 1 :, rows].sum(axis=0)
            )
            prefix_indices, codewords = np.nonzero(
                scores[block, rows] >= required_scores[:, None]
            )
            rows = rows[prefix_indices]
            prefix_scores = (
                prefix_scores[prefix_indices] + scores[block, rows, codewords]
            )
            directions = directions[prefix_indices] * self.book_words + codewords
        return rows, directions


def _cap_height(dimension: int, fraction: float) -> float:
    """Return the dot product threshold of a cap that covers ``fraction`` of the unit sphere."""
    angles = np.linspace(0, math.pi, 100_001)
    area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return math.cos(angles[np.searchsorted(area, fraction * area[-1])])


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
