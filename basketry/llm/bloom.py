"""A Bloom filter built with Spark and probed with NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

_BITS_PER_KEY = 64
_MIN_ADDRESS_BITS, _MAX_ADDRESS_BITS = 20, 28
# Each probe shifts the hash left by this many bits, then uses the high bits as its address.
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter(NamedTuple):
    """A Bloom filter for 64-bit hashes, at most 32 MB. Overfilling it adds false positives, never false negatives."""

    cells: np.ndarray
    address_bits: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter, in ascending order."""
        candidates = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            address = (
                (hashes << np.uint64(shift)) >> np.uint64(64 - self.address_bits)
            ).view(np.int64)
            hits = np.flatnonzero((self.cells[address >> 6] >> (address & 63)) & 1)
            candidates = candidates[hits]
            hashes = hashes[hits]
        return candidates


def build_bloom_filter(hashes: DataFrame, key_count: int) -> BloomFilter:
    """Build a Bloom filter on the `hash` column, sized for about `key_count` keys. Only its cells are collected."""
    address_bits = min(
        max((key_count * _BITS_PER_KEY).bit_length(), _MIN_ADDRESS_BITS),
        _MAX_ADDRESS_BITS,
    )
    probes = [
        shiftrightunsigned(shiftleft("hash", shift), 64 - address_bits)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_cells = (
        hashes.select(explode(array(*probes)).alias("address"))
        .groupBy(shiftright("address", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(address & 63))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(1 << (address_bits - 6), np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells, address_bits)
