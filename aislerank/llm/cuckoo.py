"""A vectorized cuckoo filter that operates on arrays of keys."""

from __future__ import annotations

import numpy as np

from aislerank.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
EMPTY_SLOT = 0
MAX_EVICTIONS = 500

# Maximum load factor of a new filter, which leaves room for later insertions.
INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """An approximate set of 64-bit hashes, each a 16-bit fingerprint in one of two buckets.

    It has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom filter
    it supports deleting a key, provided that the key was inserted.
    """

    def __init__(self, data: bytes):
        self.buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter containing `keys`, doubling its size until they fit."""
        num_buckets = (
            2 ** int(len(keys) / SLOTS_PER_BUCKET / INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (new_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))).insert(
            keys
        ):
            num_buckets *= 2
        return new_filter

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, bucket_ids = self._locate(keys)
        candidates = np.hstack(
            [
                self.buckets[bucket_ids],
                self.buckets[self._alternates(fingerprints, bucket_ids)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if they do not fit; the filter must then be rebuilt."""
        fingerprints, bucket_ids = self._locate(keys)
        for attempt in range(MAX_EVICTIONS):
            for _ in range(2):
                is_pending = self._overwrite(
                    bucket_ids, np.full_like(fingerprints, EMPTY_SLOT), fingerprints
                )
                fingerprints = fingerprints[is_pending]
                bucket_ids = self._alternates(fingerprints, bucket_ids[is_pending])
            if not len(fingerprints):
                return True
            full_ids, first = np.unique(bucket_ids, return_index=True)
            slots = mix64((full_ids + attempt).view(np.uint64)) % SLOTS_PER_BUCKET
            fingerprints[first], self.buckets[full_ids, slots] = (
                self.buckets[full_ids, slots],
                fingerprints[first],
            )
            bucket_ids = self._alternates(fingerprints, bucket_ids)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys."""
        fingerprints, bucket_ids = self._locate(keys)
        for _ in range(2):
            is_pending = self._overwrite(
                bucket_ids, fingerprints, np.full_like(fingerprints, EMPTY_SLOT)
            )
            fingerprints = fingerprints[is_pending]
            bucket_ids = self._alternates(fingerprints, bucket_ids[is_pending])
        if len(fingerprints):
            raise KeyError(f"{len(fingerprints)} of the keys were never inserted")

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys.view(np.uint64) >> 48, 1).astype(np.uint16)
        return fingerprints, keys % len(self.buckets)

    def _alternates(
        self, fingerprints: np.ndarray, bucket_ids: np.ndarray
    ) -> np.ndarray:
        return bucket_ids ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64) % len(self.buckets)
        )

    def _overwrite(
        self, bucket_ids: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one `old` value with `new` in each given bucket; return a mask of the misses.

        Entries that target the same bucket are applied one at a time.
        """
        is_pending = np.ones(len(bucket_ids), bool)
        active = np.arange(len(bucket_ids))
        while len(active):
            matches = self.buckets[bucket_ids[active]] == old[active, None]
            has_match = matches.any(axis=1)
            active = active[has_match]
            slots = matches[has_match].argmax(axis=1)
            target_ids, first = np.unique(bucket_ids[active], return_index=True)
            self.buckets[target_ids, slots[first]] = new[active[first]]
            is_pending[active[first]] = False
            active = np.delete(active, first)
        return is_pending
