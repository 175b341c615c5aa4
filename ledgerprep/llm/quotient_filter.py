"""The counting quotient filter of Pandey, Bender, Johnson and Patro (2017), built in bulk."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ledgerprep.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

_LOAD_FACTOR = 0.95
_MIN_REMAINDER_BITS = 2
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints of up to 62 bits.

    A fingerprint's high bits, the quotient, index its home slot. Only the remainder is stored, in
    sorted runs that start at the home slot or the next free slot after it. A count above one is
    encoded as digits after its remainder, in slots marked as counters. The filter can therefore be
    read back in order, and filters of any size merge losslessly.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, bits: int, counts: np.ndarray | None = None
    ) -> "CountingQuotientFilter":
        """Build a filter from one or more fingerprints, each inserted once or ``counts`` times."""
        counts = np.ones_like(fingerprints) if counts is None else counts
        # The stable sort detects presorted runs and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = run_starts(fingerprints[order])
        fingerprints = fingerprints[order][group_starts]
        extra_counts = np.add.reduceat(counts[order], group_starts) - 1

        capacity = int(
            (len(extra_counts) + np.count_nonzero(extra_counts)) / _LOAD_FACTOR
        )
        bits = max(bits, _MIN_REMAINDER_BITS)
        remainder_bits = max(bits - capacity.bit_length(), _MIN_REMAINDER_BITS)
        quotients = fingerprints >> remainder_bits
        mask = (1 << remainder_bits) - 1
        num_digits = sum(
            (extra_counts >> shift) > 0 for shift in range(0, 63, remainder_bits)
        )
        packed_offsets = sizes_to_offsets(1 + num_digits)[:-1]
        positions = np.maximum.accumulate(quotients - packed_offsets) + packed_offsets

        size = positions[-1] + num_digits[-1] + 1
        (occupied, ends_run, is_counter), slots = np.zeros((3, size), bool), np.zeros(
            size, "<i8"
        )
        occupied[quotients] = True
        ends_run[(positions + num_digits)[run_starts(quotients) - 1]] = True
        slots[positions] = fingerprints & mask
        counters = concat_ranges(positions + 1, num_digits)
        entries = parent_indices(num_digits)
        is_counter[counters] = True
        slots[counters] = (
            extra_counts[entries]
            >> remainder_bits * (counters - positions[entries] - 1)
            & mask
        )
        return cls(
            bits - remainder_bits, remainder_bits, occupied, ends_run, is_counter, slots
        )

    @classmethod
    def merged(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge one or more filters with the same fingerprint width, summing their counts."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        return cls.of(
            fingerprints, filters[0].quotient_bits + filters[0].remainder_bits, counts
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(quotients, np.concatenate([[0], stops[:-1]]))
        used_slots = concat_ranges(starts, stops - starts)
        home_slots = np.repeat(quotients, stops - starts)
        is_digit = self.is_counter[used_slots]
        positions = used_slots[~is_digit]
        entries = np.cumsum(~is_digit)[is_digit] - 1
        counts = np.ones(len(positions), np.int64)
        counters = used_slots[is_digit]
        shifts = self.remainder_bits * (counters - positions[entries] - 1)
        np.add.at(counts, entries, self.slots[counters] << shifts)
        return (
            home_slots[~is_digit] << self.remainder_bits | self.slots[positions],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize with three metadata bits per slot and each remainder padded to whole bytes."""
        header = self.quotient_bits, self.remainder_bits, len(self.slots)
        flags = np.packbits([self.occupied, self.ends_run, self.is_counter])
        slot_bytes = self.slots.view(np.uint8).reshape(-1, 8)[
            :, : -(-self.remainder_bits // 8)
        ]
        return (
            struct.pack(_HEADER_FORMAT, *header)
            + flags.tobytes()
            + slot_bytes.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        flags, slot_bytes = np.split(body, [-(-3 * size // 8)])
        slots = np.zeros((size, 8), np.uint8)
        slots[:, : len(slot_bytes) // size] = slot_bytes.reshape(size, -1)
        flags = np.unpackbits(flags, count=3 * size).astype(bool).reshape(3, size)
        return cls(quotient_bits, remainder_bits, *flags, slots.view("<i8").ravel())
