"""A minimal perfect hash function for 32-byte digests (BBHash, Limasset et al. 2017).

Each level hashes keys into a bit array. Keys without a collision set their bit, and colliding keys move to the next
level. A key's slot is the rank of its bit, i.e. the number of set bits before it. This uses about four bits per key.
"""

from dataclasses import dataclass

import numpy as np

from patronage.llm.arrays import splitmix64

BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over keys given as rows of four unsigned 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys, axis=0)) != len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = [np.empty(0, bool)]
        while len(keys):
            size = max(BITS_PER_KEY_AND_LEVEL * len(keys), 8)
            positions = _bit_positions(keys, len(levels) - 1, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels[1:]],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. The n keys passed to ``build`` map to 0..n-1; others map to any of those or to -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _bit_positions(keys[pending], level, size)
            hit = bits[positions]
            slots[pending[hit]] = ranks[positions[hit]]
            pending, offset = pending[~hit], offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        state = splitmix64(state) ^ word
    return (splitmix64(state) % np.uint64(size)).astype(np.int64)
