"""Minimal perfect hash functions built from cascading bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys fall through to the next,
smaller level. A key's *slot* is the rank of its bit (the number of set bits before it), so n keys map to slots 0 to
n - 1 using about 3.3 bits per key, without storing the keys. Each key is a row of two unsigned 64-bit words.
"""

from collections.abc import Sequence

import numpy as np

from tallyvault.llm.words import mix64, sizes_to_offsets

# Keys per 64-bit word in each level. At this load factor, about 60% of the keys are collision-free.
KEYS_PER_WORD = 32


def _bit_position(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + level) ^ keys[:, 1])
    return (hashes >> 1).view(np.int64) % (64 * n_words)


def build_levels(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build a hash function for one or more distinct `keys`; return per-level word counts and concatenated words."""
    levels = []
    while len(keys):
        n_words = -(-len(keys) // KEYS_PER_WORD)
        bit_positions = _bit_position(keys, len(levels), n_words)
        has_single_key = np.bincount(bit_positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
        keys = keys[~has_single_key[bit_positions]]
    return [len(level) for level in levels], np.concatenate(levels)


class PerfectHashSet:
    """A collection of perfect hash functions with consecutive slot ranges, evaluated together."""

    def __init__(self, level_words: Sequence[Sequence[int]], words: np.ndarray):
        self._sizes = np.zeros(
            (len(level_words), max(map(len, level_words), default=0)), np.int64
        )
        for row, sizes in zip(self._sizes, level_words):
            row[: len(sizes)] = sizes
        self._firsts = sizes_to_offsets(self._sizes)[:-1].reshape(self._sizes.shape)
        self._words = words
        self._ranks = sizes_to_offsets(np.bitwise_count(words))

    def slots(self, function_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot under its function in `function_ids`. Unknown keys get -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offsets, sizes) in enumerate(zip(self._firsts.T, self._sizes.T)):
            pending = pending[sizes[function_ids[pending]] > 0]
            pending_function_ids = function_ids[pending]
            bit_positions = _bit_position(
                keys[pending], level, sizes[pending_function_ids]
            )
            word_indices = offsets[pending_function_ids] + (bit_positions >> 6)
            prefix_bits = self._words[word_indices] << (63 - (bit_positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
