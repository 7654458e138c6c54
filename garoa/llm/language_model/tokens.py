"""Tokenise texts and encode the tokens compactly for shuffling."""

import numpy as np
import pandas as pd
import pyarrow as pa

from garoa.llm.arrays import fingerprint, lengths_to_offsets
from garoa.llm.language_model.trie import NOT_FOUND
from garoa.llm.packets import assign_shards
from garoa.llm.texts import fingerprint_words

# End-of-text token. It also serves as the context of a text's first word.
END_TOKEN = 0

# Codes at or above this value are fingerprints of words outside the codebook.
FIRST_RARE_CODE = 1 << 62


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word fingerprints followed by ``END_TOKEN``, and its token count."""
    words, counts = fingerprint_words(texts)
    return np.insert(words, np.cumsum(counts), END_TOKEN), counts + 1


def build_rank_index(codebook: pa.Table) -> pd.Index:
    """Build a word-to-rank hash index. Each task builds its own so it is freed when the task ends."""
    return pd.Index(codebook["word"].to_numpy())


def encode_tokens(tokens: np.ndarray, rank_index: pd.Index) -> np.ndarray:
    """Encode frequent words by rank (one to three bytes when packed) and rare words by fingerprint."""
    codes = rank_index.get_indexer(tokens)
    rare_idx = np.flatnonzero(codes < 0)
    codes[rare_idx] = tokens[rare_idx] & FIRST_RARE_CODE - 1 | FIRST_RARE_CODE
    return codes


def build_ngram_paths(codes: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Build a matrix whose row ``k`` holds the codes lagged by ``k``, stopping at each text's start."""
    paths = np.empty((order, len(codes)), np.int64)
    paths[0] = codes
    for lag in range(1, order):
        paths[lag] = np.roll(paths[lag - 1], 1)
        if lag > 1:
            paths[lag, lengths_to_offsets(lengths)[:-1]] = NOT_FOUND
    return paths


def assign_tries(paths: np.ndarray, n_tries: int) -> np.ndarray:
    """Assign each path to a trie by its first two words, so all longer matches are co-located."""
    return assign_shards(fingerprint(paths[0], paths[1]), n_tries)
