import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import lit

from garoa.llm import bpe
from garoa.llm.queries import bpe_round_trip
from tests.llm.support import make_documents_df
from tests.support import assert_rows_equal, collect_sorted_tuples


def load_reference_encoding(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, corpus_texts):
    encoding = load_reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = encoding.encode_ordinary(text or "")
        contents = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert_rows_equal(collect_sorted_tuples(bpe_round_trip(spark, corpus)), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_on_random_characters_and_long_runs(spark, name):
    rng = random.Random(5)
    alphabet = [*map(chr, range(0x500)), *"日本語😀 　﻿", *"  \n'sll" * 60]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(200)]
    texts += [
        unit * n for unit in ("a", " ", "ab", "=", "0", "\n") for n in (2, 3, 7, 5001)
    ]
    tokenizer = bpe.load_tokenizer(name)
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text", tokenizer)
    )
    assert collect_sorted_tuples(encoded_df) == list(
        enumerate(map(load_reference_encoding(name).encode_ordinary, texts))
    )


def test_invalid_utf8_round_trips_and_null_ids_decode_to_null(spark):
    tokenizer = bpe.load_tokenizer()
    # Deliberately corrupted text.
    invalid_df = spark.range(1).select(
        lit(b"caf\xe9 \xff\xfe").cast("string").alias("text")
    )
    decoded_df = invalid_df.select(
        bpe.decode(bpe.encode("text", tokenizer), tokenizer),
        bpe.decode(lit(None).cast("array<int>"), tokenizer),
    )
    assert collect_sorted_tuples(decoded_df) == [(b"caf\xe9 \xff\xfe", None)]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        bpe.serialise_model([b"a", b"b"])
