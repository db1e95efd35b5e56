"""Counts of a whole corpus for texts that no single machine can hold the counts of.

Texts are dealt into blocks of a few megabytes. Each block sends the keys it
holds, as sorted integers, to the shelves where the keys of the whole corpus
are added up, and the sums come back in the order in which the keys were sent.
Shelves share the range of the keys evenly, so sorted keys are sorted by shelf.
"""

from __future__ import annotations

import numpy as np


def pack(numbers: np.ndarray) -> bytes:
    """First bytes first, then second bytes and so on: small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(size, -1).T.tobytes(), kind)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as packed steps from one to the next."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def shelf_of(keys: np.ndarray, shelves: int) -> np.ndarray:
    """Where each key is added up. Keys must use all 64 bits evenly."""
    return ((keys >> np.uint64(32)) * np.uint64(shelves)) >> np.uint64(32)


def spans(keys: np.ndarray, shelves: int) -> list[tuple[int, int, int]]:
    """``(shelf, first, end)`` of the sorted keys that go to each shelf. Shelves that get none are left out."""
    found, first = np.unique(shelf_of(keys, shelves), return_index=True)
    return list(zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)]))
