"""A static approximate membership filter for 64-bit keys, using about 18 bits per key.

Follows Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). Each key
hashes to three slots in adjacent segments, whose values XOR to its fingerprint. There are no false
negatives, and the false positive rate is 1 in 65,536.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """A binary fuse filter, defined by its hash seed, segment length and 16-bit slots."""

    seed: int
    segment_length: int
    slots: bytes

    def might_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is false for keys that are definitely not in the set."""
        slots = np.frombuffer(self.slots, "<u2")
        fingerprints, slot_indices = _hash_to_slots(
            keys, self.seed, self.segment_length, len(slots)
        )
        return np.bitwise_xor.reduce(slots[slot_indices], axis=1) == fingerprints


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``, which may contain duplicates."""
    keys = np.unique(keys)
    # Segment length and space overhead follow the paper's values for three slots per key.
    size = max(len(keys), 2)
    segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
    capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    slots = np.zeros(
        max(3, math.ceil(capacity / segment_length)) * segment_length, "<u2"
    )

    for seed in itertools.count():
        fingerprints, slot_indices = _hash_to_slots(
            keys, seed, segment_length, len(slots)
        )
        layers = _peel(slot_indices, len(slots))
        if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
            break
    for key_indices, free_slots in reversed(layers):
        other_slots_xor = np.bitwise_xor.reduce(
            slots[slot_indices[key_indices]], axis=1
        )
        slots[free_slots] = fingerprints[key_indices] ^ other_slots_xor
    return FuseFilter(seed, segment_length, slots.tobytes())


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_to_slots(
    keys: np.ndarray, seed: int, segment_length: int, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's fingerprint and its three slot indices."""
    hashed = _splitmix64(_splitmix64(keys.astype(np.uint64)) + np.uint64(seed))
    first_segment = (hashed >> np.uint64(16)) % np.uint64(
        slot_count // segment_length - 2
    )
    steps = np.arange(3, dtype=np.uint64)
    offsets = (_splitmix64(hashed)[:, None] >> (steps * np.uint64(21))) % np.uint64(
        segment_length
    )
    slot_indices = (first_segment[:, None] + steps) * np.uint64(
        segment_length
    ) + offsets
    return hashed.astype(np.uint16), slot_indices.astype(np.int64)


def _peel(
    slot_indices: np.ndarray, slot_count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel keys into layers, giving each a slot no other key in the same or a later layer uses."""
    degrees = np.bincount(slot_indices.ravel(), minlength=slot_count)
    key_index_xor = np.zeros(slot_count, np.int64)
    np.bitwise_xor.at(
        key_index_xor, slot_indices.ravel(), np.arange(len(slot_indices)).repeat(3)
    )
    layers = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_xor[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slot_indices[key_indices].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.bitwise_xor.at(key_index_xor, affected_slots, key_indices.repeat(3))
        singleton_slots = affected_slots[degrees[affected_slots] == 1]
    return layers
