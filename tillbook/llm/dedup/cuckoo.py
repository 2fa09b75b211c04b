"""Cuckoo filters (Fan et al., 2014): compact approximate sets of 16-byte keys that support deletion.

Each key is stored as a 16-bit fingerprint in one of two four-slot buckets. There are no false
negatives, and the false positive rate is at most 1 in 8,000.
"""

import random
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tillbook.llm.common.ragged import unpack_binary_array, lengths_to_offsets

KEY_BYTES = 16

_SLOT_DTYPE = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_KICKS = 500
# Separate byte ranges of a key determine its shard, fingerprint and primary bucket.
_KEY_DTYPE = np.dtype([("shard", ">u4"), ("fingerprint", "<u4"), ("bucket", "<i8")])


def _unpack_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fields = unpack_binary_array(keys)[0].view(_KEY_DTYPE)
    return (
        fields["shard"],
        fields["fingerprint"].astype(np.int64) % 0xFFFF + 1,
        fields["bucket"],
    )


def _alternate_bucket(
    bucket: np.ndarray | int, fingerprint: np.ndarray | int
) -> np.ndarray | int:
    """Return a fingerprint's other bucket. The mapping is symmetric, so relocation needs no key."""
    return bucket ^ (fingerprint * 0x9E3779B1 >> 8)


class CuckooFilter:
    """A mutable cuckoo filter. The number of buckets is a power of two."""

    def __init__(self, data: bytes):
        self._buckets = (
            np.frombuffer(data, _SLOT_DTYPE).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def holding(cls, keys: pa.Array) -> "CuckooFilter":
        """Build a filter from distinct keys, with spare capacity for later inserts."""
        num_buckets = 1 << (len(keys) // (_SLOTS_PER_BUCKET - 1)).bit_length()
        while True:
            cuckoo_filter = cls(
                bytes(num_buckets * _SLOTS_PER_BUCKET * _SLOT_DTYPE.itemsize)
            )
            if cuckoo_filter.insert(keys):
                return cuckoo_filter
            num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one ``old`` entry with ``new`` in either candidate bucket. Return True if found."""
        for bucket_idx in (
            bucket & self._mask,
            _alternate_bucket(bucket, fingerprint) & self._mask,
        ):
            slots = self._buckets[bucket_idx].tolist()
            if old in slots:
                self._buckets[bucket_idx, slots.index(old)] = new
                return True
        return False

    def insert(self, keys: pa.Array) -> bool:
        """Insert keys, which must be new. Return False if the filter is full and must be rebuilt."""
        _, fingerprints, buckets = _unpack_keys(keys)
        rng = random.Random(0)
        for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist()):
            for _ in range(_MAX_KICKS):
                if self._replace(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
                    break
                slot = bucket & self._mask, rng.randrange(_SLOTS_PER_BUCKET)
                fingerprint, self._buckets[slot] = int(self._buckets[slot]), fingerprint
                bucket = _alternate_bucket(bucket, fingerprint)
            else:
                return False
        return True

    def delete(self, keys: pa.Array) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a colliding entry."""
        _, fingerprints, buckets = _unpack_keys(keys)
        for fingerprint, bucket in zip(fingerprints.tolist(), buckets.tolist()):
            if not self._replace(bucket, fingerprint, fingerprint, _EMPTY_SLOT):
                raise KeyError("The filter does not hold a key that is to be deleted")


class ShardedFilters:
    """Per-shard filters packed into one array for vectorized lookups. Missing shards are empty."""

    def __init__(self, contents: Mapping[int, bytes], shards: int):
        empty_bucket = bytes(_SLOTS_PER_BUCKET * _SLOT_DTYPE.itemsize)
        shard_data = [contents.get(shard, empty_bucket) for shard in range(shards)]
        bucket_counts = np.array(
            [len(data) // len(empty_bucket) for data in shard_data]
        )
        self._starts = lengths_to_offsets(bucket_counts)
        self._masks = bucket_counts - 1
        self._buckets = np.frombuffer(b"".join(shard_data), _SLOT_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        shard, fingerprint, bucket = _unpack_keys(keys)
        shard = shard % len(self._masks)
        found = np.zeros(len(keys), bool)
        for candidate in (bucket, _alternate_bucket(bucket, fingerprint)):
            slots = self._buckets[
                self._starts[shard] + (candidate & self._masks[shard])
            ]
            found |= (slots == fingerprint[:, None]).any(axis=1)
        return found
