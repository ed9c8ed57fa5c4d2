"""Count signature collisions within the cells of an inverted index.

A cell is a bounded-size partition of one posting list. Its entries are sorted into *runs* whose members do not need
to be compared with each other, such as the sets in one connected component. Each entry is compared only with entries
in earlier runs. Collisions in the long posting lists outside the prefix are found by probing the candidate's digest
instead of scanning those lists (the DivideSkip merge of Li, Lu and Lu, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.minhash import SimilarityConfig

_PAIRS_BETWEEN_TRIMS = 200_000


def find_top_candidates(postings_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find the candidate (``other``) with the most ``collisions`` for each posting.

    The input must have ``cell``, ``run``, ``node``, ``size`` and ``digest`` columns.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _CellBatch(batch["entries"], config)
            max_collisions, best_candidate = np.zeros(
                (2, len(cells.node)), dtype=np.int64
            )
            for a, b, collisions in cells.matches():
                is_better = collisions > max_collisions[a]
                max_collisions[a[is_better]], best_candidate[a[is_better]] = (
                    collisions[is_better],
                    b[is_better],
                )
            has_match = max_collisions > 0
            columns = [
                cells.node[has_match],
                cells.node[best_candidate[has_match]],
                max_collisions[has_match],
            ]
            yield pa.record_batch(columns, ["node", "other", "collisions"])

    return _group_postings_by_cell(postings_df).mapInArrow(
        process_partition, "node long, other long, collisions long"
    )


def find_cross_component_pairs(
    postings_df: DataFrame, config: SimilarityConfig, top_k: int
) -> DataFrame:
    """Find candidate pairs that may link two components. Postings must also have ``component`` and ``parity``.

    Returns:
        ``node``, ``other``, their ``components`` and an upper ``bound`` on their similarity. Each batch of cells emits
        up to ``top_k`` candidates per component pair, keeping those with the highest bounds.
    """

    def select_top_pairs(frames: list[pd.DataFrame]) -> pd.DataFrame:
        unique_pairs = (
            pd.concat(frames)
            .drop_duplicates(["node", "other"])
            .sort_values("bound", ascending=False)
        )
        return unique_pairs.groupby(["low", "high"]).head(top_k)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _CellBatch(batch["entries"], config)
            component = cells.entries.field("component").to_numpy()
            parities = _ParityBitmaps(cells.entries.field("parity"))
            pair_buffer: list[pd.DataFrame] = []
            pairs_since_trim = 0
            for a, b, _ in cells.matches():
                total_size = cells.size[a] + cells.size[b]
                max_overlap = (total_size - parities.least_difference(a, b)) // 2
                is_candidate = config.allows(
                    max_overlap, cells.size[a], cells.size[b]
                ) & (component[a] != component[b])
                if not is_candidate.any():
                    continue
                endpoints = np.stack([a[is_candidate], b[is_candidate]])
                (node, other), (low, high) = np.sort(
                    cells.node[endpoints], axis=0
                ), np.sort(component[endpoints], axis=0)
                upper_bound = (max_overlap / (total_size - max_overlap))[is_candidate]
                pair_buffer.append(
                    pd.DataFrame(
                        {
                            "node": node,
                            "other": other,
                            "low": low,
                            "high": high,
                            "bound": upper_bound,
                        }
                    )
                )
                pairs_since_trim += len(upper_bound)
                if pairs_since_trim > _PAIRS_BETWEEN_TRIMS:
                    pair_buffer = [select_top_pairs(pair_buffer)]
                    pairs_since_trim = 0
            if pair_buffer:
                yield pa.RecordBatch.from_pandas(
                    select_top_pairs(pair_buffer), preserve_index=False
                )

    pairs_df = _group_postings_by_cell(postings_df).mapInArrow(
        process_partition, "node long, other long, low long, high long, bound double"
    )
    return pairs_df.select(
        "node", "other", F.struct("low", "high").alias("components"), "bound"
    )


def _group_postings_by_cell(postings_df: DataFrame) -> DataFrame:
    entry = F.struct("run", "node", *postings_df.drop("cell", "run", "node").columns)
    return (
        postings_df.groupBy("cell")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select("entries")
    )


class _CellBatch:
    """A batch of cells with their entries flattened into columnar arrays."""

    def __init__(self, cells: pa.ListArray, config: SimilarityConfig) -> None:
        self.entries = cells.flatten()
        self._likeness = config
        self._min_collisions = config.min_collisions
        self.node, self.size, run = (
            self.entries.field(name).to_numpy() for name in ("node", "size", "run")
        )
        digests = b"".join(self.entries.field("digest").to_numpy(zero_copy_only=False))
        self._digest = np.frombuffer(digests, np.uint8).reshape(-1, config.coordinates)
        lengths = cells.value_lengths().to_numpy()
        entry_idx = np.arange(len(run))
        self._cell_start = np.repeat(np.cumsum(lengths) - lengths, lengths)
        is_run_start = (entry_idx == self._cell_start) | (run != np.roll(run, 1))
        self._run_start = np.maximum.accumulate(np.where(is_run_start, entry_idx, 0))

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield entry indices, candidate indices and collision counts for pairs that meet the match threshold.

        Entry indices are unique within each step.
        """
        active_idx = np.arange(len(self.node))
        for step in count():
            active_idx = active_idx[
                self._cell_start[active_idx] + step < self._run_start[active_idx]
            ]
            if not len(active_idx):
                return
            a = active_idx
            b = self._cell_start[active_idx] + step
            passes_size_filter = self._likeness.allows(
                np.minimum(self.size[a], self.size[b]), self.size[a], self.size[b]
            )
            a = a[passes_size_filter]
            b = b[passes_size_filter]
            collisions = (self._digest[a] == self._digest[b]).sum(
                axis=1, dtype=np.int16
            )
            meets_threshold = collisions >= self._min_collisions
            yield a[meets_threshold], b[meets_threshold], collisions[meets_threshold]


class _ParityBitmaps:
    """Variable-width parity bitmaps. Wider bitmaps are XOR-folded for comparison with narrower ones."""

    def __init__(self, bitmaps: pa.Array) -> None:
        word_arrays = [
            np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()
        ]
        self._width = np.array([len(words) for words in word_arrays])
        self._folded = {}
        for width in np.unique(self._width):
            folded = [
                np.bitwise_xor.reduce(words.reshape(-1, width))
                for words in word_arrays
                if len(words) >= width
            ]
            self._folded[width] = np.cumsum(self._width >= width) - 1, np.stack(folded)

    def least_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of the symmetric difference for each pair of shingle sets."""
        difference = np.zeros(len(a), dtype=np.int64)
        min_width = np.minimum(self._width[a], self._width[b])
        for width in np.unique(min_width):
            (row_idx, bitmaps), mask = self._folded[width], min_width == width
            difference[mask] = np.bitwise_count(
                bitmaps[row_idx[a[mask]]] ^ bitmaps[row_idx[b[mask]]]
            ).sum(axis=1)
        return difference
