"""Near-duplicate matching among the few hundred documents of a tile, within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerprep.llm import hyperminhash
from ledgerprep.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    slice_by_bytes,
)
from ledgerprep.llm.shingles import TokenizedTexts

TILE_KEYS = ("anchor", "first_block", "second_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if the Jaccard similarity of their shingles reaches ``threshold``.

    A pair is a candidate if it matches in any of ``bands`` LSH bands of ``band_registers`` registers.
    At similarity ``s`` the false negative rate is ``(1 - s ** band_registers) ** bands``, which with
    the defaults is 1e-7 at 0.8 and 7e-11 at 0.85. A lower threshold needs shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive and threshold in (0, 1]")
        if not 0 < self.bands * self.band_registers <= hyperminhash.NUM_BUCKETS:
            raise ValueError(
                f"the bands must fit into {hyperminhash.NUM_BUCKETS} registers"
            )

    def is_reached(self, shared, total):
        """Check ``shared / total >= threshold`` in integer arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * ratio.denominator >= total * ratio.numerator


class _TextRepresentations:
    """Band hashes, sketches and exact shingle sets of texts that have at least one word."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        tokenized = TokenizedTexts(texts)
        self._similarity = config
        self._registers = hyperminhash.sketch(
            tokenized.hashed_shingles(config.shingle_words)
        )
        self._sets = tokenized.exact_shingles(config.shingle_words)
        self._sizes = self._sets.sizes
        self._marks = np.zeros(self._sets.values.max(initial=0) + 1, bool)
        band_width = config.band_registers
        self._bands = np.zeros((len(texts), config.bands), np.uint64)
        for register in range(band_width):
            register_values = self._registers[
                :, register : config.bands * band_width : band_width
            ]
            self._bands = mix64(self._bands + register_values)

    def near_copies(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the band, estimated Jaccard and exact Jaccard checks."""
        for predicate in (self._share_a_band, self._seem_similar, self._are_similar):
            if len(candidates):
                candidates = candidates[predicate(row, candidates)]
        return candidates

    def _share_a_band(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return (self._bands[candidates] == self._bands[row]).any(axis=1)

    def _seem_similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(
            self._registers[row],
            self._sizes[row],
            self._registers[candidates],
            self._sizes[candidates],
        )
        return hyperminhash.may_reach_threshold(self._similarity.threshold, *estimates)

    def _are_similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        values = self._sets.values
        offsets = self._sets.offsets
        sizes = self._sizes[candidates]
        row_shingles = values[offsets[row] : offsets[row + 1]]
        self._marks[row_shingles] = True
        is_shared = self._marks[values[concat_ranges(offsets[candidates], sizes)]]
        self._marks[row_shingles] = False
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._similarity.is_reached(
            n_shared, len(row_shingles) + sizes - n_shared
        )


def find_tile_edges(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges (``a``, ``b``) between components that contain near duplicates within a tile.

    Rows have ``text``, ``component`` and ``block`` columns, and must be sorted by tile and block. A
    tile compares its first block with its second, which may be the same. Pairs that are already
    connected are skipped, so a tile yields fewer edges than it has rows.
    """
    for tiles in _rebatch_by_tile(batches):
        texts = _TextRepresentations(tiles["text"].combine_chunks(), config)
        components = tiles["component"].to_numpy().copy()
        anchors, first_blocks, second_blocks, blocks = (
            tiles[name].to_numpy() for name in (*TILE_KEYS, "block")
        )
        edges = []
        for start, stop in pairwise(
            [*run_starts(anchors, first_blocks, second_blocks), len(tiles)]
        ):
            rows = np.arange(start, stop)
            labels = components[start:stop]
            second_rows = rows[blocks[rows] == second_blocks[start]]
            for row in rows[blocks[rows] == first_blocks[start]]:
                candidates = second_rows[
                    (second_rows > row) & (components[second_rows] != components[row])
                ]
                if len(matches := texts.near_copies(row, candidates)):
                    merged_labels = np.union1d(components[matches], components[row])
                    labels[np.isin(labels, merged_labels)] = merged_labels[0]
                    edges += [(merged_labels[0], label) for label in merged_labels[1:]]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into tables of about one slice each, aligned to tile boundaries."""
    pending_batches = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            table = pa.Table.from_batches([*pending_batches, batch[row_slice]])
            last_tile_start = run_starts(
                *(table[name].to_numpy() for name in TILE_KEYS)
            )[-1]
            if last_tile_start:
                yield table[:last_tile_start]
            pending_batches = table[last_tile_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
