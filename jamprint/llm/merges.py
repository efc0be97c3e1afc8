"""Byte-pair encoding (BPE) of individual words using speculation and verification.

A token sequence is a word's correct encoding if and only if no merge would cross the boundary
between any two adjacent tokens. Greedy longest matching proposes a candidate encoding, all
boundaries are validated in one batch, and only words that fail are merged step by step.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from jamprint.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices

_NONE = -1
# Batched merging takes one iteration per merge, so longer words are merged individually.
_SHORT_WORD_LENGTH = 64


class MergeTable:
    """BPE merge rules for a vocabulary of ``size`` ids, as (left, right, merged) in rank order.

    Except in the output of :meth:`encode`, each token is stored at the position of its first
    symbol, with -1 at the positions of its remaining symbols.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size = size
        self._merges = {
            (a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)
        }
        ranked = sorted((*rule, *pair) for pair, rule in self._merges.items())
        ranks, merged, left, right = np.array(ranked, np.int64).reshape(-1, 4).T
        self._never = len(merges)
        self._pairs = pd.Index(left * size + right)
        self._pair_ranks = np.append(ranks, self._never)
        self._pair_tokens = merged

        # Rank and inputs of the first merge that produces each token. Base symbols have none.
        tokens, first_idx = np.unique(merged, return_index=True)
        self._rank, self._left, self._right = np.full((3, size), _NONE)
        self._rank[tokens] = ranks[first_idx]
        self._left[tokens], self._right[tokens] = left[first_idx], right[first_idx]
        self._build_trie(tokens[np.argsort(first_idx)])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as base symbol ids, returning the tokens and per-word offsets."""
        tokens = self.propose(symbols, offsets)
        lengths = np.diff(offsets)
        draft = tokens[tokens != _NONE]
        word_ids = offsets_to_row_indices(offsets)[tokens != _NONE]
        boundaries = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        rejected = np.unique(
            word_ids[
                boundaries[~self.compatible(draft[boundaries], draft[boundaries + 1])]
            ]
        )

        short_words = rejected[lengths[rejected] <= _SHORT_WORD_LENGTH]
        positions = ranges(offsets[short_words], lengths[short_words])
        tokens[positions] = self.merge_together(
            symbols[positions], lengths_to_offsets(lengths[short_words])
        )
        for word_id in rejected[lengths[rejected] > _SHORT_WORD_LENGTH]:
            span = slice(*offsets[word_id : word_id + 2])
            tokens[span] = self.merge(symbols[span].tolist())
        return tokens[tokens != _NONE], lengths_to_offsets(tokens != _NONE)[offsets]

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize all words by greedy longest match."""
        word_end = offsets[1:][offsets_to_row_indices(offsets)]
        positions = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = positions + 1
        nodes, depth = np.zeros_like(positions), 0
        while len(positions):
            nodes = (
                self._branches.get_indexer(
                    nodes * self._size + symbols[positions + depth]
                )
                + 1
            )
            depth += 1
            node_tokens = self._spelled[nodes]
            is_token = node_tokens != _NONE
            longest_match[positions[is_token]] = node_tokens[is_token]
            match_end[positions[is_token]] = positions[is_token] + depth
            is_active = (nodes > 0) & (positions + depth < word_end[positions])
            positions = positions[is_active]
            nodes = nodes[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1][np.diff(offsets) > 0]
        while len(positions):
            is_token_start[positions] = True
            positions = match_end[positions[match_end[positions] < word_end[positions]]]
        return np.where(is_token_start, longest_match, _NONE)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair's concatenated text encodes to that same pair."""
        return self._stay_apart(left, right, np.full(len(left), self._never))

    def merge(self, word: Sequence[int]) -> list[int]:
        """Encode one word exactly by repeatedly applying the lowest-rank merge, leftmost on ties."""
        tokens = [_NONE, *word, _NONE]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        rules = map(self._merges.get, zip(tokens, tokens[1:]))
        heap = sorted((rule, pos) for pos, rule in enumerate(rules) if rule)
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self._merges.get((tokens[pos], tokens[right_pos])) != rule:
                continue
            tokens[pos], tokens[right_pos] = rule[1], _NONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for start in (prev_pos[pos], pos):
                if rule := self._merges.get((tokens[start], tokens[next_pos[start]])):
                    heapq.heappush(heap, (rule, start))
        return tokens[1:-1]

    def merge_together(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`merge` for short words, applying one merge per word in each iteration."""
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        word_ids = offsets_to_row_indices(offsets)
        while len(positions):
            pairs = self._pairs.get_indexer(
                tokens[positions[:-1]] * self._size + tokens[positions[1:]]
            )
            mergeable = np.flatnonzero(
                (pairs != _NONE) & (word_ids[1:] == word_ids[:-1])
            )
            word_starts = np.flatnonzero(np.diff(word_ids[mergeable], prepend=-1))
            pair, idx = np.divmod(
                np.minimum.reduceat(pairs[mergeable] << 32 | mergeable, word_starts),
                2**32,
            )
            tokens[positions[idx]], tokens[positions[idx + 1]] = (
                self._pair_tokens[pair],
                _NONE,
            )
            is_active = np.isin(word_ids, word_ids[idx], kind="table") & (
                tokens[positions] != _NONE
            )
            positions = positions[is_active]
            word_ids = word_ids[is_active]
        return tokens

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary no merge below ``rank_limit`` crosses.

        The merges that produced the tokens are undone in reverse rank order. Each pair exposed at
        the boundary must not merge earlier than the merge that consumed one of its tokens.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses = (
                self._pair_ranks[self._pairs.get_indexer(left * self._size + right)]
                < rank_limit
            )
            is_valid[pairs[crosses]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Ties go to the leftmost merge, so the boundary wins a tie with the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            is_active = ~crosses & (right != _NONE)
            pairs, left, right, rank_limit = (
                array[is_active] for array in (pairs, left, right, rank_limit)
            )
        return is_valid

    def _build_trie(self, tokens: np.ndarray) -> None:
        """Build a trie of tokens that encode to themselves; no others occur in a valid encoding."""
        left = self._left[tokens]
        right = self._right[tokens]
        is_reachable = self._stay_apart(left, right, self._rank[tokens])
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank == _NONE).tolist()
        }
        for token, a, b in np.stack([tokens, left, right], axis=1)[
            is_reachable
        ].tolist():
            if a in token_symbols and b in token_symbols:
                token_symbols[token] = token_symbols[a] + token_symbols[b]

        branches, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = branches.setdefault(
                    node * self._size + symbol, len(branches) + 1
                )
            terminal_nodes.append(node)
        self._branches = pd.Index(list(branches), np.int64)
        self._spelled = np.full(len(branches) + 1, _NONE)
        self._spelled[terminal_nodes] = list(token_symbols)
