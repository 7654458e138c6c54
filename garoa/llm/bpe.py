"""Byte-level BPE tokenizer backed by a SentencePiece model serialised directly from a rank file.

Each byte maps to one character, and each token becomes a piece whose score is its negated rank.
SentencePiece merges the highest-scoring adjacent pair, taking the leftmost on ties, so with
normalisation disabled it is exactly equivalent to merging by rank.
"""

import base64
import os
import struct
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from garoa.functions import ColumnOrName
from garoa.llm.arrays import slice_by_size, lengths_to_offsets, release_memory
from garoa.llm.texts import block_slices, to_utf8_bytes

# Pre-tokenization pattern for the published rank files. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100 through U+01FF, which have no special meaning in SentencePiece.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# Field numbers and enum values from the SentencePiece protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL_TYPE = 2
_UNKNOWN_PIECE_TYPE = 2

_TOKENS_PER_BATCH = 1 << 20


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([0x80 | low_bits]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: int | float | bytes
) -> bytes:
    """Encode ``fields`` in the protobuf wire format."""
    encoded = b""
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            encoded += _encode_varint(tag | 2) + _encode_varint(len(value)) + value
        elif isinstance(value, float):
            encoded += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(tag) + _encode_varint(value)
    return encoded


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece model whose piece ids are the zero-based ranks of ``tokens``."""
    if len({token for token in tokens if len(token) == 1}) != 256:
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        _encode_message(
            _PIECE_FIELDS, piece=_bytes_to_unicode(token).encode(), score=-float(rank)
        )
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. It is never emitted, since every byte has a token.
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE_TYPE)
    )
    trainer_spec = _encode_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL_TYPE,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer_spec = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    encoded_pieces = b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return encoded_pieces + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


class Tokenizer(NamedTuple):
    """A serialised model and its split pattern, shipped to executors in the task closure."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def load_tokenizer(
    name: str = "byte_bpe_50k.tiktoken",
    directory: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> Tokenizer:
    """Load a file of base64 tokens and ranks from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    fields = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
    tokens_by_rank = dict(
        zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]))
    )
    if sorted(tokens_by_rank) != list(range(len(fields) // 2)):
        raise ValueError(
            f"The ranks in {name} must count up from 0 without gaps or repeats"
        )
    return Tokenizer(
        serialise_model([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]),
        pattern,
    )


def _encode_block(
    texts: pa.Array, pattern: str, processor: SentencePieceProcessor
) -> pa.Array:
    """Encode a block of texts to token ids, encoding each distinct pre-token only once."""
    pre_tokenize = regex.compile(pattern).findall
    pre_token_to_index = defaultdict(count().__next__)
    pre_token_indices, text_offsets = array("i"), [0]
    for text in texts.to_pylist():
        pre_tokens = pre_tokenize(
            text.decode(errors="surrogateescape"), concurrent=False
        )
        pre_token_indices.extend(map(pre_token_to_index.__getitem__, pre_tokens))
        text_offsets.append(len(pre_token_indices))

    unicode_pre_tokens = [
        _bytes_to_unicode(pre_token.encode(errors="surrogateescape"))
        for pre_token in pre_token_to_index
    ]
    merged_ids = processor.encode(unicode_pre_tokens, num_threads=1)
    unk_id = processor.unk_id()
    # A pre-token in the vocabulary maps directly to its id, even if no merge sequence produces it.
    vocab_ids = processor.piece_to_id(unicode_pre_tokens)
    ids_per_pre_token = [
        ids if vocab_id == unk_id else [vocab_id]
        for ids, vocab_id in zip(merged_ids, vocab_ids)
    ]
    encoded = pa.array(ids_per_pre_token, pa.list_(pa.int32())).take(
        np.asarray(pre_token_indices)
    )
    return pa.ListArray.from_arrays(encoded.offsets.take(text_offsets), encoded.values)


def _encode_batches(
    batches: Iterator[pa.Array], tokenizer: Tokenizer
) -> Iterator[pa.Array]:
    processor = SentencePieceProcessor(model_proto=tokenizer.model)
    for texts in batches:
        for block_slice in block_slices(texts):
            yield _encode_block(texts[block_slice], tokenizer.pattern, processor)
    release_memory()


def _token_bytes(model: bytes) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array(
        [piece.translate(_UNICODE_TO_BYTE).encode("latin-1") for piece in pieces]
    )


def _decode_block(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0)).astype(np.int32)
    pieces = vocab.take(id_lists.flatten())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )


def encode(column: str, tokenizer: Tokenizer) -> Column:
    """Encode each text to token ids, without truncation or special tokens.

    Null and empty texts produce an empty array. Invalid UTF-8 bytes are encoded like punctuation,
    so every text round-trips losslessly.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, tokenizer)

    return bpe_encode(to_utf8_bytes(column))


def decode(ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode arrays of token ids to bytes, returning null if an array is null or contains a null.

    An out-of-vocabulary id raises an error, since it can only come from a different tokenizer.
    """
    vocab = _token_bytes(tokenizer.model)

    @arrow_udf("binary")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(np.diff(id_lists.offsets), _TOKENS_PER_BATCH)
        return pa.concat_arrays(
            [_decode_block(id_lists[block_slice], vocab) for block_slice in slices]
        )

    return bpe_decode(ids)


def round_trip(column: str, tokenizer: Tokenizer, packed: bool = False) -> Column:
    """Encode and decode each text in a single Python worker.

    Returns a struct of the token ``ids`` and their ``decoded`` bytes. If ``packed`` is true, the
    ids are packed as little-endian 32-bit integers, the format used by training shards.
    """
    vocab = _token_bytes(tokenizer.model)

    def pack_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
        )

    @arrow_udf(f"ids {'binary' if packed else 'array<int>'}, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(batches, tokenizer):
            field_arrays = [
                pack_ids(id_lists) if packed else id_lists,
                _decode_block(id_lists, vocab),
            ]
            yield pa.StructArray.from_arrays(field_arrays, ["ids", "decoded"])

    return bpe_round_trip(to_utf8_bytes(column))
