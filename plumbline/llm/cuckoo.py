"""A cuckoo filter (Fan et al., 2014): an approximate set of 64-bit hashes that supports deletion.

It has no false negatives and a false positive rate of about 1 in 10,000.
"""

import numpy as np

from plumbline.llm.words import mix64

_BUCKET_SLOTS = 4
_MAX_MOVES = 500
_EMPTY = 0


class CuckooFilter:
    """Stores each item's 16-bit fingerprint in one of two buckets. The bucket count is a power of 2."""

    def __init__(self, data: bytes):
        self._slots = np.frombuffer(data, "<u2").reshape(-1, _BUCKET_SLOTS).copy()

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct `hashes` with a load factor of at most 0.5."""
        n_buckets = 1 << (2 * len(hashes) // _BUCKET_SLOTS).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SLOTS * n_buckets))).insert(
            hashes
        ):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, *buckets = self._places(hashes)
        return (self._slots[np.array(buckets)] == fingerprints[:, None]).any(
            axis=(0, 2)
        )

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes that are not already in the filter and return whether they all fit.

        On failure, the filter must be discarded. In each iteration, one pending fingerprint per
        bucket takes a free slot or evicts another. All fingerprints left pending then move to
        their alternate bucket.
        """
        pending, buckets, _ = self._places(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_MOVES):
            if not len(pending):
                break
            target_buckets, insert_indices = np.unique(buckets, return_index=True)
            is_free = self._slots[target_buckets] == _EMPTY
            eviction_slots = rng.integers(_BUCKET_SLOTS, size=len(target_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            evicted = self._slots[target_buckets, slots]
            self._slots[target_buckets, slots], pending[insert_indices] = (
                pending[insert_indices],
                evicted,
            )
            pending, buckets = pending[pending != _EMPTY], buckets[pending != _EMPTY]
            buckets = self._other(buckets, pending)
        return not len(pending)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete `hashes`, all of which must be in the filter."""
        for fingerprint, *buckets in zip(*self._places(hashes)):
            bucket_idx, slot = np.argwhere(self._slots[buckets] == fingerprint)[0]
            self._slots[buckets[bucket_idx], slot] = _EMPTY

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes.astype(np.uint16), 1)
        buckets = hashes >> 16 & len(self._slots) - 1
        return fingerprints, buckets, self._other(buckets, fingerprints)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64))) & len(self._slots) - 1
