"""A cuckoo filter over 64-bit hashes that works on whole arrays at a time."""

from __future__ import annotations

import numpy as np

from aspectlens.llm.shingles import mixed

_SLOTS = 4


class CuckooFilter:
    """Set membership in about three bytes a key, with deletion.

    A key that was added is always found. A key that was not is found with a chance of
    less than one in eight thousand. Remove only keys that were added, once per addition.
    Keys that find no free slot go to an overflow list, so none is ever lost.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(0, int(np.ceil(np.log2(max(1, capacity) / (_SLOTS * 0.8)))))
        self.slots = np.zeros((buckets, _SLOTS), dtype=np.uint16)
        self.overflow = np.empty((0, 2), dtype=np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mixed(np.asarray(keys).astype(np.int64).view(np.uint64))
        mark = np.maximum((spread >> np.uint64(48)).astype(np.uint16), 1)
        return (spread & np.uint64(len(self.slots) - 1)).astype(np.int64), mark

    def add(self, keys: np.ndarray) -> None:
        bucket, mark = self._places(keys)
        draw = np.random.default_rng(len(bucket))
        for _ in range(200):
            if not len(bucket):
                return
            first = np.zeros(len(bucket), dtype=bool)
            first[np.unique(bucket, return_index=True)[1]] = True
            free = self.slots[bucket] == 0
            column = np.where(free.any(axis=1), free.argmax(axis=1), draw.integers(0, _SLOTS, len(bucket)))
            at, to = bucket[first], column[first]
            moved = self.slots[at, to]
            self.slots[at, to] = mark[first]
            bucket = np.concatenate([self._other(at, moved)[moved > 0], self._other(bucket, mark)[~first]])
            mark = np.concatenate([moved[moved > 0], mark[~first]])
        self.overflow = np.concatenate([self.overflow, np.stack([bucket, mark.astype(np.int64)], axis=1)])

    def _in_overflow(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        held = self.overflow[:, 0] << 16 | self.overflow[:, 1]
        return np.isin(bucket << 16 | mark, held)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key]))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = self._places(keys)
        other = self._other(bucket, mark)
        found = ((self.slots[bucket] == mark[:, None]) | (self.slots[other] == mark[:, None])).any(axis=1)
        if len(self.overflow):
            found |= self._in_overflow(bucket, mark) | self._in_overflow(other, mark)
        return found

    def remove(self, keys: np.ndarray) -> None:
        buckets, marks = self._places(keys)
        for bucket, other, mark in zip(buckets, self._other(buckets, marks), marks):
            for place in (bucket, other):
                at = np.flatnonzero(self.slots[place] == mark)
                spare = np.flatnonzero((self.overflow == (place, mark)).all(axis=1))
                if len(at):
                    self.slots[place, at[0]] = 0
                    break
                if len(spare):
                    self.overflow = np.delete(self.overflow, spare[0], axis=0)
                    break

    def to_bytes(self) -> bytes:
        return np.int64(len(self.slots)).tobytes() + self.slots.tobytes() + self.overflow.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets = int(np.frombuffer(data, np.int64, 1)[0])
        end = 8 + buckets * _SLOTS * 2
        made = cls(0)
        made.slots = np.frombuffer(data[8:end], np.uint16).reshape(buckets, _SLOTS).copy()
        made.overflow = np.frombuffer(data[end:], np.int64).reshape(-1, 2).copy()
        return made
