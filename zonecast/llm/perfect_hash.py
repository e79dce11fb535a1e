"""A minimal perfect hash function that maps ``n`` known keys to slots 0 to ``n - 1`` without storing them.

Keys are hashed into a bit array. Collision-free keys set their bit, and the rest move to the next, smaller
array. A key's slot is the number of set bits before its own (Limasset et al., "Fast and scalable minimal
perfect hashing for massive key sets", 2017). This takes about 3.3 bits and 1.6 probes per key.
"""

from __future__ import annotations

import numpy as np

from zonecast.llm.workers import mix64

BITS_PER_KEY = 2
# Each level places about 60% of its keys, so any keys left after this many levels are duplicates.
MAX_LEVELS = 64


def _bit_positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (
        mix64(mix64(keys[:, 0] + salt) ^ keys[:, 1]) % np.uint64(64 * words)
    ).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash over keys that are rows of two unsigned 64-bit hashes.

    ``words`` holds the concatenated bit arrays of all levels, and ``level_words`` the length of each.
    """

    def __init__(self, level_words: list[int], words: np.ndarray) -> None:
        self.level_words = level_words
        self.words = words
        self._set_before = np.cumulative_sum(
            np.bitwise_count(words), dtype=np.int64, include_initial=True
        )

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        level_words, bit_arrays = [], [np.empty(0, "<u8")]
        while len(keys):
            if len(level_words) == MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct keys")
            num_words = -(-BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(level_words), num_words)
            collision_free = np.bincount(positions, minlength=64 * num_words) == 1
            level_words.append(num_words)
            bit_arrays.append(
                np.packbits(collision_free, bitorder="little").view("<u8")
            )
            keys = keys[~collision_free[positions]]
        return cls(level_words, np.concatenate(bit_arrays))

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        values = np.frombuffer(content, "<u8")
        header_length = 1 + int(values[0])
        return cls(values[1:header_length].tolist(), values[header_length:])

    def to_bytes(self) -> bytes:
        """Serialise the level count, level lengths and bit arrays as little-endian 64-bit words."""
        return (
            np.array([len(self.level_words), *self.level_words], "<u8").tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words):
            if not len(pending):
                break
            word, bit = np.divmod(
                64 * word_offset + _bit_positions(keys[pending], level, num_words), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask > 0
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(self.words[word] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return slots
