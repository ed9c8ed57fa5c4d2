"""Vectorized byte-pair encoding (BPE): tokenize greedily, validate, and fall back to exact BPE for words that fail.

A token sequence is a word's BPE encoding if and only if every adjacent pair, encoded on its own, yields the same two
tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap speculative encoding can therefore
be validated pair by pair. Words are stored as two flat arrays: ``symbols``, and ``word_ids`` mapping each symbol to
its word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Greedy matching restarts after this many bytes, so one very long word does not stall trie traversal for the batch.
_SPECULATION_SPAN = 64


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` tokens, given as (left, right, merged) rows in rank order."""

    def __init__(self, merges: np.ndarray, size: int) -> None:
        self._size, self._never = size, len(merges)
        self._left, self._right, self._merged = merges.T.copy()
        self._pairs = pd.Index(self._left * size + self._right)
        ranks = np.arange(len(merges))
        self._made_by = np.full(size, -1)
        self._made_by[self._merged] = ranks
        parts_precede_merge = (
            np.maximum(self._made_by[self._left], self._made_by[self._right]) < ranks
        )
        if not (parts_precede_merge & (self._made_by[self._merged] == ranks)).all():
            raise ValueError(
                "Each token must come from one merge, which follows the merges of its parts"
            )
        self._build_trie(merges)

    def encode(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words and return the tokens in order, along with each token's word id."""
        tokens, token_word_ids = self.longest_matches(symbols, word_ids)
        pair_idx = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(word_ids.max(initial=0) + 1, dtype=bool)
        failed[
            token_word_ids[
                pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
            ]
        ] = True
        exact_tokens, exact_word_ids = self.merge_exactly(
            symbols[failed[word_ids]], word_ids[failed[word_ids]]
        )
        is_valid = ~failed[token_word_ids]
        return _concat_sorted_by_owner(
            [tokens[is_valid], exact_tokens], [token_word_ids[is_valid], exact_word_ids]
        )

    def longest_matches(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize left to right by greedy longest match, traversing the trie for all words at once."""
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        offset_in_word = np.arange(len(word_ids)) - np.repeat(
            starts, np.diff(starts, append=len(word_ids))
        )
        match_start = np.flatnonzero(offset_in_word % _SPECULATION_SPAN == 0)
        span_end = match_start + np.diff(match_start, append=len(word_ids))
        token_at = np.full(len(word_ids), -1)
        while len(match_start):
            token = symbols[match_start]
            match_end = match_start + 1
            active = np.flatnonzero(match_end < span_end)
            node, pos = token[active], match_end[active]
            while len(active):
                edge = self._edges.get_indexer(node * self._size + symbols[pos])
                active = active[edge >= 0]
                pos = pos[edge >= 0] + 1
                edge = edge[edge >= 0]
                is_token = self._token_at_edge[edge] >= 0
                token[active[is_token]], match_end[active[is_token]] = (
                    self._token_at_edge[edge[is_token]],
                    pos[is_token],
                )
                has_more = pos < span_end[active]
                active = active[has_more]
                pos = pos[has_more]
                node = edge[has_more] + self._size
            token_at[match_start] = token
            match_start = match_end[match_end < span_end]
            span_end = span_end[match_end < span_end]
        return token_at[token_at >= 0], word_ids[token_at >= 0]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of tokens can be adjacent in a valid BPE encoding.

        Merges along the boundary between the two tokens are undone in reverse rank order. A pair is incompatible if,
        at any step, a merge across the boundary would have been applied before the one just undone.
        """
        is_compatible = np.ones(len(left), dtype=bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_idx):
            merges_across = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[merges_across]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            has_more = ~merges_across & (np.maximum(left_rank, right_rank) >= 0)
            # Equal-rank merges apply left to right, so a cross-boundary merge takes precedence over one to its right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[has_more]
            left = np.where(undo_left, self._right[left_rank], left)[has_more]
            right = np.where(undo_left, right, self._left[right_rank])[has_more]
            pair_idx = pair_idx[has_more]
        return is_compatible

    def merge_exactly(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run standard BPE, applying each word's lowest-rank merge on every pass until no merges remain."""
        token_chunks = [symbols[:0]]
        word_id_chunks = [word_ids[:0]]
        symbols = symbols.copy()
        rank = self._rank_at(symbols, word_ids, np.arange(len(word_ids)))
        while len(word_ids):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_ids))
            )
            is_active = min_rank < self._never
            token_chunks.append(symbols[~is_active])
            word_id_chunks.append(word_ids[~is_active])
            positions = np.flatnonzero(is_active & (rank == min_rank))
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            symbols[positions] = self._merged[rank[positions]]
            is_active[positions + 1] = False
            rank[positions] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            rank = rank[is_active]
            merged_idx = np.flatnonzero(rank < 0)
            stale_idx = np.concatenate([merged_idx, np.maximum(merged_idx - 1, 0)])
            rank[stale_idx] = self._rank_at(symbols, word_ids, stale_idx)
        return _concat_sorted_by_owner(token_chunks, word_id_chunks)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _rank_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        next_pos = np.minimum(pos + 1, len(word_ids) - 1)
        return np.where(
            (next_pos > pos) & (word_ids[next_pos] == word_ids[pos]),
            self._rank(symbols[pos], symbols[next_pos]),
            self._never,
        )

    def _build_trie(self, merges: np.ndarray) -> None:
        """Build the token trie. A first symbol is its own node id, and edge ``n`` leads to node ``size + n``."""
        token_symbols: dict[int, tuple[int, ...]] = {}
        for left, right, merged in merges.tolist():
            token_symbols[merged] = token_symbols.get(
                left, (left,)
            ) + token_symbols.get(right, (right,))
        symbols = np.array(
            [symbol for sequence in token_symbols.values() for symbol in sequence],
            dtype=np.int64,
        )
        lengths = np.array(
            [len(sequence) for sequence in token_symbols.values()], dtype=np.int64
        )
        tokens, word_ids = self.merge_exactly(
            symbols, np.repeat(np.arange(len(token_symbols)), lengths)
        )
        edges: dict[int, int] = {}
        token_at_edge: dict[int, int] = {}
        # Skip unreachable tokens: if a token's own symbols do not encode to it, it is never a valid match.
        for token in tokens[tokens == self._merged[word_ids]].tolist():
            node, *rest = token_symbols[token]
            for symbol in rest:
                node = self._size + edges.setdefault(
                    node * self._size + symbol, len(edges)
                )
            token_at_edge[node - self._size] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at_edge = np.array(
            [token_at_edge.get(edge, -1) for edge in range(len(edges))], dtype=np.int64
        )


def _concat_sorted_by_owner(
    token_chunks: list[np.ndarray], word_id_chunks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = np.concatenate(word_id_chunks)
    order = np.argsort(word_ids, kind="stable")
    return np.concatenate(token_chunks)[order], word_ids[order]
