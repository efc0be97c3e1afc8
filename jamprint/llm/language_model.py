"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

Each observed history is a state, and each observed n-gram is an arc weighted by its smoothed
log-probability. A failure arc links each state to its shorter history and holds the backoff
weight. A text is scored in a single left-to-right pass.

The model contains every training n-gram, so it grows with the corpus and is never collected on one
node. Each block of texts receives the global counts of its own n-grams and builds only the part of
the automaton that its texts can reach.

Smoothing uses a Dirichlet prior (MacKay and Peto, 1995), which requires only counts:
``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``. The base case is the add-one
estimate ``P(w) = (c(w) + 1) / (N + V + 1)``, which reserves probability mass for unknown words.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from jamprint.llm.arrays import chain_hash, keep_leading_bits
from jamprint.llm.counting import Network
from jamprint.llm.word_blocks import (
    BLOCK_BYTES,
    Block,
    count_keys,
    map_with_totals,
    store_blocks,
)

ORDER = 3
PRIOR = 1000.0

# Hash of the end-of-text token, which is also the history of the next text's first word.
_END_HASH = np.uint64(0x5BD1E9955BD1E995)
# Higher-order n-gram fingerprints widen with the corpus, so at most one in 2**24 collides.
_SPARE_BITS = 24

_ROOT = 0
_TOKENS_PER_LANE = 128

_SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = ORDER,
    prior: float = PRIOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A text is tokenized into ASCII-lowercased words plus an end-of-text token. A null or empty text
    has only that token. Duplicate rows are each counted and scored. Without training data, all
    scores are 0. Words are identified by 63-bit hashes.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        held_out: True for rows to exclude from training; null is treated as true.
        order: Maximum n-gram length, at least 2.
        prior: The count at which a history has the same weight as its backoff history.
        block_bytes: Bytes of text that a task processes at once. Affects performance only.

    Returns:
        One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens``, and the text's log10 probability under the add-one unigram
        model (``base_score``) and the automaton (``score``).
    """
    if order < 2 or prior <= 0:
        raise ValueError(
            f"order must be at least 2 and prior above 0, got {order} and {prior}"
        )
    flagged_df = documents.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    blocks = store_blocks(flagged_df, block_bytes)
    num_tokens = blocks.words + blocks.documents
    bits = (order * num_tokens).bit_length() + _SPARE_BITS
    vocab_size, train_tokens = count_keys(
        blocks,
        lambda block: _list_ngrams(block, 1, bits).tally(),
        Network.for_keys(num_tokens),
    )
    return map_with_totals(
        blocks,
        lambda block: _list_ngrams(block, order, bits).tally(),
        partial(
            _score_block,
            order=order,
            bits=bits,
            prior=prior,
            trained=train_tokens,
            known=vocab_size,
        ),
        f"doc_id {dict(flagged_df.dtypes)['doc_id']}, held_out BOOLEAN, {_SCORE_SCHEMA}",
        Network.for_keys((order - 1) * num_tokens),
    )


class _NGrams(NamedTuple):
    """A block's ``tokens`` and distinct n-grams, indexed by length starting with the empty n-gram.

    A token id is the index of its unigram. N-gram ``i`` is ``history[i]`` followed by the token
    ``last[i]``; dropping its first token gives ``suffix[i]``. It occurs ``count[i]`` times in the
    block's training texts. N-grams of length ``n`` start at index ``levels[n]``.
    """

    tokens: np.ndarray
    levels: list[int]
    history: np.ndarray
    last: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    key: np.ndarray | None

    def by_key(self) -> np.ndarray:
        return 1 + np.argsort(self.key[1:])

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        sort_order = self.by_key()
        return self.key[sort_order], self.count[sort_order]

    def with_totals(self, totals: np.ndarray) -> "_NGrams":
        """Return a copy with the global ``totals`` (in key order) as counts and the keys dropped."""
        count = np.zeros(len(self.key), np.int64)
        count[self.by_key()] = totals
        return self._replace(count=count, key=None)


class _Automaton(NamedTuple):
    """A backoff automaton with arcs keyed by (state, token) and one failure arc per state."""

    arcs: pd.Index
    weight: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    failure_weight: np.ndarray
    memory: int

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token. The last token must be end-of-text.

        The stream is split into lanes that advance in lockstep. A state depends on at most
        ``memory`` tokens, so each lane starts from the root that many tokens early to reach the
        correct state by its first token.
        """
        padded = np.pad(
            tokens, (self.memory, _TOKENS_PER_LANE), constant_values=tokens[-1]
        )
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), _ROOT)
        log_probs = np.zeros((self.memory + _TOKENS_PER_LANE, len(starts)))
        for position, step_log_probs in enumerate(log_probs):
            lanes = np.arange(len(starts))
            while len(lanes):
                current_states = states[lanes]
                arc = self.arcs.get_indexer(
                    _arc_key(current_states, padded[starts[lanes] + position])
                )
                found = arc >= 0
                step_log_probs[lanes] += np.where(
                    found, self.weight[arc], self.failure_weight[current_states]
                )
                states[lanes] = np.where(
                    found, self.target[arc], self.failure[current_states]
                )
                # A failed lookup at the root consumes the token as an unknown word.
                lanes = lanes[~found & (current_states != _ROOT)]
        return log_probs[self.memory :].T.ravel()[: len(tokens)]


def _score_block(
    block: Block,
    totals: np.ndarray,
    order: int,
    bits: int,
    prior: float,
    trained: int,
    known: int,
) -> pa.Table:
    normalizer = trained + known + 1
    ngrams = _list_ngrams(block, order, bits).with_totals(totals)
    automaton = _build_automaton(ngrams, prior, normalizer)
    tokens = ngrams.tokens
    token_counts = ngrams.count[ngrams.tokens]
    # Free the n-grams to make room for the arc hash table that walk() builds.
    del ngrams
    starts = block.offsets[:-1] + np.arange(block.rows.num_rows)
    return pa.table(
        {
            **dict(zip(block.rows.column_names, block.rows.columns)),
            "n_tokens": np.diff(block.offsets) + 1,
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), trained),
            "base_score": np.add.reduceat(
                np.log10((token_counts + 1) / normalizer), starts
            ),
            "score": np.add.reduceat(automaton.walk(tokens), starts),
        }
    )


def _list_ngrams(block: Block, order: int, bits: int) -> _NGrams:
    hashes = np.concatenate([[np.uint64(0)], block.hashes, [_END_HASH]])
    end_token = len(hashes) - 1
    tokens = np.insert(block.ids + 1, block.offsets[1:], end_token)
    is_train = np.repeat(~block.rows["held_out"].to_numpy(), np.diff(block.offsets) + 1)
    is_text_start = np.roll(tokens, 1) == end_token

    roots = np.zeros(len(hashes), np.int32)
    unigrams = np.arange(len(hashes), dtype=np.int32)
    counts = np.bincount(tokens[is_train], minlength=len(hashes)).astype(np.int32)
    # Unigram keys are odd and higher-order keys are even, so the two never collide.
    columns = [(roots, unigrams, roots, counts, hashes | np.uint64(1))]
    levels = [_ROOT, 1, len(hashes)]
    ngram_ending_at = tokens
    for length in range(2, order + 1):
        prefixes = np.roll(ngram_ending_at, 1)
        is_valid = (prefixes != _ROOT) & ((length == 2) | ~is_text_start)
        codes = pd.factorize(_arc_key(prefixes[is_valid], tokens[is_valid]))[0].astype(
            np.int32
        )
        occurrence_idx = np.empty(codes.max(initial=-1) + 1, np.int32)
        occurrence_idx[codes] = np.flatnonzero(is_valid)
        history = prefixes[occurrence_idx]
        last = tokens[occurrence_idx]
        ngram_hashes = chain_hash(hashes[history], hashes[last])
        counts = np.bincount(
            codes[is_train[is_valid]], minlength=len(occurrence_idx)
        ).astype(np.int32)
        key = keep_leading_bits(ngram_hashes, min(bits, 63))
        columns.append((history, last, ngram_ending_at[occurrence_idx], counts, key))
        ngram_ending_at = np.zeros_like(tokens)
        ngram_ending_at[is_valid] = codes + len(hashes)
        levels.append(len(hashes) + len(ngram_hashes))
        hashes = np.concatenate([hashes, ngram_hashes]) if length < order else None
    return _NGrams(tokens, levels, *map(np.concatenate, zip(*columns)))


def _build_automaton(ngrams: _NGrams, prior: float, normalizer: int) -> _Automaton:
    """Build the backoff automaton. Each state's id is the index of its history n-gram."""
    levels = list(map(slice, ngrams.levels[2:-1], ngrams.levels[3:]))
    is_arc = ngrams.count > 0
    # The empty n-gram adds a sentinel arc that no token matches, so the arc table is never empty.
    is_arc[_ROOT] = True
    weight = np.log10(
        _smoothed_probabilities(ngrams, levels, prior, normalizer)[is_arc]
    )
    failure_weight = np.log10(prior / (ngrams.count + prior))
    failure_weight[_ROOT] = -np.log10(normalizer)

    target = np.arange(len(is_arc), dtype=np.int32)
    for level in levels:
        use_suffix_target = (level is levels[-1]) | (
            ngrams.last[level] == ngrams.tokens[-1]
        )
        target[level] = np.where(
            use_suffix_target, target[ngrams.suffix[level]], target[level]
        )
    arcs = pd.Index(_arc_key(ngrams.history[is_arc], ngrams.last[is_arc]), copy=False)
    return _Automaton(
        arcs, weight, target[is_arc], ngrams.suffix, failure_weight, len(levels)
    )


def _smoothed_probabilities(
    ngrams: _NGrams, levels: list[slice], prior: float, normalizer: int
) -> np.ndarray:
    """Return the smoothed probability of each n-gram's last token given its history."""
    counts = ngrams.count
    probability = (counts + 1) / normalizer
    for level in levels:
        probability[level] = counts[level] + prior * probability[ngrams.suffix[level]]
        probability[level] /= counts[ngrams.history[level]] + prior
    return probability


def _arc_key(history: np.ndarray, token: np.ndarray) -> np.ndarray:
    return history.astype(np.int64) * 0x9E3779B1 + token
