"""A single language model shard, stored as a reverse trie (predicted word first, then context).

Nodes in each level are sorted by parent and word. Each word id is offset by the last value before
its parent's range, so the level's words form one monotonic sequence, as do the pointers to those
ranges. See Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017).
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from garoa.llm.language_model.elias_fano import EliasFano
from garoa.llm.storage import memory_map, publishing

# Padding value for path positions past the end of a shorter n-gram.
NOT_FOUND = -1

# Log10 values are quantised to 16-bit multiples of this step. With 8 bits, rounding errors
# accumulate instead of cancelling for texts whose n-grams have equal counts.
QUANTISATION_STEP = 0.0005


def _quantise(factors: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log10(factors) / QUANTISATION_STEP)
        .clip(-(2**15), 2**15 - 1)
        .astype(np.int16)
    )


class Estimates(NamedTuple):
    """Per-n-gram estimates, where probability is ``direct + context_backoff * P(parent)``.

    ``own_backoff`` is the n-gram's backoff weight when used as a context. ``unigram`` is the
    probability of the predicted word and is only needed for bigrams.
    """

    direct: np.ndarray
    context_backoff: np.ndarray
    own_backoff: np.ndarray
    unigram: np.ndarray


class Level(NamedTuple):
    """The n-grams of one order, with their log probabilities (``chance``) and net log backoffs.

    The net log backoff is the n-gram's own minus that of its context. The total over a text equals
    the standard backoff score, but each token can be scored independently of its neighbours. See
    Heafield, Koehn and Lavie, "Language model rest costs and space-efficient storage" (2012).
    """

    pointers: EliasFano
    words: EliasFano
    chance: np.ndarray
    backoff: np.ndarray

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1. ``parents`` must be sorted."""
        unique_parents, counts = np.unique(parents, return_counts=True)
        begin = self.pointers.at(unique_parents)
        end = self.pointers.at(unique_parents + 1)
        index, is_match = self.words.successor(
            np.repeat(self.words.at(begin), counts) + words + 1
        )
        return np.where(is_match & (index <= np.repeat(end, counts)), index - 1, -1)


def _encode_level(
    parents: np.ndarray, words: np.ndarray, n_parents: int
) -> tuple[EliasFano, ...]:
    """Elias-Fano encode a level's pointers and word sequence. Nodes must be sorted."""
    pointers = np.searchsorted(parents, np.arange(n_parents + 1))
    is_first_child = np.diff(parents, prepend=-1) != 0
    deltas = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
    return EliasFano.of(pointers), EliasFano.of(np.pad(np.cumsum(deltas), (1, 0)))


class Trie(NamedTuple):
    """A shard's vocabulary (the top level), unigram log probabilities and higher-order levels."""

    alphabet: pd.Index
    chance: np.ndarray
    levels: Sequence[Level]

    @classmethod
    def of(cls, paths: np.ndarray, estimates: Estimates) -> Self:
        """Build a trie from ``paths``, one column per n-gram. All parents must be included."""
        vocab = pd.Index(np.sort(pd.unique(paths[paths != NOT_FOUND])))
        lengths = (paths != NOT_FOUND).sum(axis=0)
        rows = np.arange(len(lengths))
        node = vocab.get_indexer(paths[0])
        probs = np.ones(len(vocab))
        probs[node[lengths == 2]] = estimates.unigram[lengths == 2]
        unigram_log_probs, levels = _quantise(probs), []

        for depth in range(1, len(paths)):
            reaches_depth = lengths[rows] > depth
            rows = rows[reaches_depth]
            keys = node[reaches_depth] * len(vocab) + vocab.get_indexer(
                paths[depth][rows]
            )
            keys, node = np.unique(keys, return_inverse=True)
            parents, words = np.divmod(keys, len(vocab))
            ends_at_depth = lengths[rows] == depth + 1
            ngram_idx = np.zeros(len(keys), np.int64)
            ngram_idx[node[ends_at_depth]] = rows[ends_at_depth]

            encoded = _encode_level(parents, words, n_parents=len(probs))
            probs = (
                estimates.direct[ngram_idx]
                + estimates.context_backoff[ngram_idx] * probs[parents]
            )
            net_backoff = (
                estimates.own_backoff[ngram_idx] / estimates.context_backoff[ngram_idx]
            )
            levels.append(Level(*encoded, _quantise(probs), _quantise(net_backoff)))
        return cls(vocab, unigram_log_probs, levels)

    def gains(self, paths: np.ndarray) -> np.ndarray:
        """Return each token's longest-match gain over its unigram score, in quantisation steps."""
        gain = np.zeros(paths.shape[1], np.int64)
        node = self.alphabet.get_indexer(paths[0])
        rows = np.flatnonzero(node >= 0)
        node, parent_log_probs = node[rows], self.chance
        for level, context in zip(self.levels, paths[1:]):
            word = self.alphabet.get_indexer(context[rows])
            in_vocab = np.flatnonzero(word >= 0)
            rows, node = rows[in_vocab], node[in_vocab]
            keys, inverse = np.unique(
                node * len(self.alphabet) + word[in_vocab], return_inverse=True
            )
            child = level.find(*np.divmod(keys, len(self.alphabet)))[inverse]
            matched = np.flatnonzero(child >= 0)
            rows = rows[matched]
            parent = node[matched]
            node = child[matched]
            gain[rows] += (
                level.chance[node].astype(np.int64)
                - parent_log_probs[parent]
                + level.backoff[node]
            )
            parent_log_probs = level.chance
        return gain

    def write(self, uri: str) -> None:
        """Write the underlying arrays unchanged to a single-row Arrow IPC file."""
        arrays = [self.alphabet.to_numpy(), self.chance]
        for level in self.levels:
            arrays += [*level.pointers, *level.words, level.chance, level.backoff]
        batch = pa.record_batch(
            {
                str(i): pa.ListArray.from_arrays([0, len(arr)], arr)
                for i, arr in enumerate(arrays)
            }
        )
        with publishing(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a stored trie without copying or decoding. Lookups load pages on demand."""
        batch = pa.ipc.open_file(memory_map(uri)).get_batch(0)
        vocab, log_probs, *rest = (column.values.to_numpy() for column in batch.columns)
        n_fields, levels = len(EliasFano._fields), []
        while rest:
            pointers = EliasFano(*rest[:n_fields])
            words = EliasFano(*rest[n_fields : 2 * n_fields])
            level_log_probs, backoff, *rest = rest[2 * n_fields :]
            levels.append(Level(pointers, words, level_log_probs, backoff))
        return cls(pd.Index(vocab), log_probs, levels)
