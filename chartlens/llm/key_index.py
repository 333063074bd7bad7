"""Index file from document keys to places, of which a lookup reads a few records only.

A minimal perfect hash sends each key to its own slot. A slot holds a
fingerprint of the key and says where the places of its documents begin. All
parts of the file are records of fixed size, so each is read by its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bits of a hash level for each key that is still without a slot.
BITS_PER_KEY = 2
#: Up to this many keys are looked up record by record; for more, the whole file is read once.
FEW_KEYS = 16

#: 64 bits of the hash levels, and how many bits are set before them.
BLOCK = np.dtype([("before", "<i8"), ("bits", "<u8")])
SLOT = np.dtype([("fingerprint", "<u4"), ("copies", "<u4"), ("row", "<i8")])
ROW = np.dtype([("shard", "<i4"), ("first", "<i8"), ("n_tokens", "<i8"), ("start", "<i8")])


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """A different 64-bit hash of the keys for each level (the splitmix64 finalizer)."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Records:
    """Records of an open file, by number: read one by one, or from one read of them all."""

    def __init__(self, source: pa.NativeFile, kind: np.dtype, offset: int, count: int, few: bool):
        self.source, self.kind, self.offset = source, kind, offset
        self.all = None if few else np.frombuffer(source.read_at(count * kind.itemsize, offset), kind)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        if self.all is not None:
            return self.all[at]
        size = self.kind.itemsize
        return np.frombuffer(b"".join(self.source.read_at(size, self.offset + i * size) for i in at.tolist()), self.kind)


class PerfectHash:
    """Sends n distinct keys to the numbers 0 to n - 1.

    At each level a key takes the bit its hash names unless another key wants
    it too; those go on to the next level. A key's number is the count of set
    bits before its own.
    """

    def __init__(self, blocks: np.ndarray | Records, bounds: np.ndarray):
        self.blocks, self.bounds = blocks, bounds

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit integers."""
        levels, bounds = [np.zeros(0, dtype=bool)], [0]
        while len(keys):
            size = BITS_PER_KEY * len(keys)
            at = (_mix(keys, len(bounds)) % np.uint64(size)).astype(np.int64)
            levels.append(np.bincount(at, minlength=size) == 1)
            bounds.append(bounds[-1] + size)
            keys = keys[~levels[-1][at]]
        levels.append(np.zeros(-bounds[-1] % 64, dtype=bool))
        blocks = np.zeros(-(-bounds[-1] // 64), BLOCK)
        blocks["bits"] = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        counts = np.bitwise_count(blocks["bits"]).astype(np.int64)
        blocks["before"] = np.cumsum(counts) - counts
        return cls(blocks, np.array(bounds))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys that are not in the set."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True), 1):
            at = start + (_mix(keys[left], level) % np.uint64(end - start)).astype(np.int64)
            block, bit = self.blocks[at // 64], np.uint64(1) << (at % 64).astype(np.uint64)
            hit = (block["bits"] & bit) != 0
            found[left[hit]] = (block["before"] + np.bitwise_count(block["bits"] & (bit - np.uint64(1))))[hit]
            left = left[~hit]
            if not len(left):
                break
        return found


def index_bytes(keys: np.ndarray, rows: np.ndarray) -> bytes:
    """An index file over ``rows`` (records of ``ROW``), whose unsigned 64-bit ``keys`` are sorted and may repeat."""
    distinct, at, copies = np.unique(keys, return_index=True, return_counts=True)
    hashed = PerfectHash.build(distinct)
    numbers = hashed.find(distinct)
    slots = np.zeros(len(distinct), SLOT)
    slots["fingerprint"][numbers], slots["copies"][numbers], slots["row"][numbers] = _mix(distinct, 0).astype(np.uint32), copies, at
    head = np.array([len(hashed.bounds), len(distinct), len(rows), *hashed.bounds], "<i8")
    return b"".join(part.tobytes() for part in (head, hashed.blocks, slots, rows))


def look_up(source: pa.NativeFile, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` from an index file: numbers of the keys found, once for each of their places, and the places."""
    few = len(keys) <= FEW_KEYS
    n_bounds, n_keys, n_rows = np.frombuffer(source.read_at(24, 0), "<i8").tolist()
    bounds = np.frombuffer(source.read_at(8 * n_bounds, 24), "<i8")
    parts, offset = [], 24 + 8 * n_bounds
    for kind, count in ((BLOCK, -(-int(bounds[-1]) // 64)), (SLOT, n_keys), (ROW, n_rows)):
        parts.append(Records(source, kind, offset, count, few))
        offset += count * kind.itemsize
    blocks, slots, rows = parts
    numbers = PerfectHash(blocks, bounds).find(keys)
    which = np.flatnonzero(numbers >= 0)
    slot = slots[numbers[which]]
    known = slot["fingerprint"] == _mix(keys[which], 0).astype(np.uint32)
    which, slot = which[known], slot[known]
    copies = slot["copies"].astype(np.int64)
    at = np.repeat(slot["row"] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    return np.repeat(which, copies), rows[at]
