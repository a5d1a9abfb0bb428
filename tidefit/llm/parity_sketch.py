"""Shingle sets and their parity sketches, computed locally within a task.

Each shingle hash flips one bit of a sketch. Shared shingles flip the same bits in both sketches, so the
Hamming distance between two sketches is at most the size of their sets' symmetric difference. Similar sets
differ in at most d shingles, so if their sketches are split into more than d blocks, at least one block matches.

Narrow blocks would also collide by chance for a fraction of all document pairs. The sketch used for joining
is therefore sparse, with one bit per 64-bit hash value, and each block is keyed by the XOR of its set bit
indices. To compute Hamming distances, it is XOR-folded to a few bits per shingle, which never increases them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tidefit.llm.batches import GOLDEN_GAMMA, WHITE_SPACE, mix64, split_words

# Band b covers set sizes in (2**(b - 1), 2**b]. The band is encoded in the low bits of each block key.
BANDS = 32
_FOLDED_BITS_PER_SHINGLE = 4


class Member(NamedTuple):
    """A candidate shingle set. Members with the same ``side`` or ``component`` are not compared."""

    node: int
    component: int
    side: int
    shingles: np.ndarray


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) used to match two texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be above 0 and up to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text shorter than the shingle size has a single shingle. A text with no words has none.
        """
        words = split_words(texts, WHITE_SPACE)
        word_hashes = words.hashes()
        shingle_hashes = _hash_shingles(word_hashes, self.words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start <= self.words:
                yield _hash_shingles(word_hashes[start:stop], max(stop - start, 1))
            else:
                shingles = np.sort(shingle_hashes[start : stop - self.words + 1])
                yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def sketch(self, texts: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its ``block_keys``."""
        shingle_sets = list(self.shingle_sets(texts))
        keys = [self.block_keys(shingles) for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, keys)]), np.concatenate(keys).view(np.int64)
            ),
        )

    def spare_blocks(self, band: int) -> int:
        """Return how many blocks a set emits beyond the pigeonhole minimum, so frequent keys can be pruned later."""
        return 8 + self._most_differences(2**band) // 8

    def block_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's join keys. Similar sets share more than ``spare_blocks`` keys in the larger set's band.

        Keys are generated for every band that could contain a similar set of equal or greater size. In each
        band, only the blocks with the most shingles are selected. Matching blocks have the same size, so both
        sets select the largest blocks they have in common.
        """
        size, keys = len(shingles), []
        if not size:
            return shingles
        prefix_xor = np.concatenate(
            [[np.uint64(0)], np.bitwise_xor.accumulate(shingles)]
        )
        for band in range(
            _get_size_band(size),
            _get_size_band(size + self._most_differences(size)) + 1,
        ):
            min_overlap = 1 + self.spare_blocks(band)
            n_blocks = self._most_differences(2**band) + 3 * min_overlap
            block_sizes = np.bincount(
                ((shingles >> 32) * n_blocks >> 32).view(np.int64), minlength=n_blocks
            )
            selected_blocks = np.argsort(-block_sizes, kind="stable")[
                : self._most_differences(size) + min_overlap
            ]
            block_ends = np.cumsum(block_sizes)[selected_blocks]
            parities = (
                prefix_xor[block_ends]
                ^ prefix_xor[block_ends - block_sizes[selected_blocks]]
            )
            keys.append(
                (parities + selected_blocks.view(np.uint64) * GOLDEN_GAMMA) * BANDS
                + band
            )
        return np.concatenate(keys)

    def links(
        self, members: Sequence[Member], spanning_only: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(node, node, similarity)`` for each similar pair, or just a spanning forest if ``spanning_only``.

        Pairs are prefiltered by the Hamming distance of their sketches before computing the exact intersection.
        """
        nodes, components, sides, sets = zip(*members)
        components = np.array(components)
        sides = np.array(sides)
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = _build_parity_bitmaps(
            sets, bits=64 * (1 + _FOLDED_BITS_PER_SHINGLE * int(sizes.max()) // 64)
        )
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(
                (components[:i] != components[i]) & (sides[:i] != sides[i])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            for j in candidates[
                (100 + self.percent) * distances
                <= (100 - self.percent) * (sizes[candidates] + sizes[i])
            ]:
                if components[j] == components[i]:
                    continue
                intersection_size = len(
                    np.intersect1d(sets[j], sets[i], assume_unique=True)
                )
                union_size = len(sets[j]) + len(sets[i]) - intersection_size
                if 100 * intersection_size >= self.percent * union_size:
                    yield nodes[j], nodes[i], intersection_size / union_size
                    if spanning_only:
                        components[components == components[i]] = components[j]

    def _most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return size * (100 - self.percent) // self.percent


def _get_size_band(size: int) -> int:
    return (size - 1).bit_length()


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``shingle_size`` word hashes."""
    n_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingle_hashes = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        shingle_hashes = (
            shingle_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
        )
    return mix64(shingle_hashes)


def _build_parity_bitmaps(shingle_sets: Sequence[np.ndarray], bits: int) -> np.ndarray:
    flip_counts = (
        np.bincount((shingles % bits).view(np.int64), minlength=bits)
        for shingles in shingle_sets
    )
    return np.array(
        [
            np.packbits((counts & 1).astype(bool)).view(np.uint64)
            for counts in flip_counts
        ]
    )
