"""An open-addressing hash table over NumPy arrays: many keys are looked up or added at once."""

from __future__ import annotations

import numpy as np

from tessera.llm.bytetext import mix

_FREE = -1


class HashTable:
    """Maps 64-bit keys to non-negative 32-bit values; missing keys give -1."""

    def __init__(self, expected: int = 1024):
        self._resize(max(1024, 2 * expected))
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def _resize(self, slots: int) -> None:
        size = 1 << (int(slots) - 1).bit_length()
        self._mask = np.uint64(size - 1)
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, _FREE, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of ``keys``; -1 where a key is absent."""
        slots = (mix(keys) & self._mask).astype(np.int64)
        found = self._values[slots]
        missed = np.flatnonzero((found != _FREE) & (self._keys[slots] != keys))
        while len(missed):
            slots[missed] = (slots[missed] + 1) & int(self._mask)
            at = slots[missed]
            found[missed] = self._values[at]
            missed = missed[(found[missed] != _FREE) & (self._keys[at] != keys[missed])]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are not in the table yet."""
        if 2 * (self._count + len(keys)) > len(self._keys):
            used = self._values != _FREE
            old_keys, old_values = self._keys[used], self._values[used]
            self._resize(4 * (self._count + len(keys)))
            self._count = 0
            self.add(old_keys, old_values)
        left = np.arange(len(keys))
        slots = (mix(keys) & self._mask).astype(np.int64)
        while len(left):
            free = self._values[slots] == _FREE
            # Of the keys that want the same free slot, the first one gets it.
            taken, first = np.unique(slots[free], return_index=True)
            winners = np.flatnonzero(free)[first]
            self._keys[taken] = keys[left[winners]]
            self._values[taken] = values[left[winners]]
            waiting = np.ones(len(left), bool)
            waiting[winners] = False
            left, slots = left[waiting], (slots[waiting] + 1) & int(self._mask)
        self._count += len(keys)
