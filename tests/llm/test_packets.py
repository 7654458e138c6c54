import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.llm.packets import FAN_OUT, PACKETS, ShardRouter, pack_by_shard, unpack
from garoa.llm.texts import fingerprint_words

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)
MOSTLY_SMALL_INT_STRATEGY = st.sampled_from([*range(12), 2**24 - 2, 2**24 - 1, 2**62])
TEXT_STRATEGY = st.lists(
    st.sampled_from([b"a", b"A", b"abcdefg", b"\x00", b" ", b"\x0b", b"\x0e", b"\xc3"])
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), INT64_STRATEGY, MOSTLY_SMALL_INT_STRATEGY))
)
def test_packet_round_trip_groups_rows_by_shard_and_preserves_order(rows):
    shards, *columns = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked_rows = [
        (packet["shard"], *row)
        for packet in pack_by_shard(shards, *columns).to_pylist()
        for row in unpack([packet["packet"]]).T.tolist()
    ]
    assert unpacked_rows == sorted(rows, key=lambda row: row[0])


@pytest.mark.parametrize("shards", [1, FAN_OUT, FAN_OUT + 1, 10**7, 10**9])
def test_packets_per_batch_are_bounded_by_fan_out(shards):
    shard_ids = np.random.default_rng(0).integers(shards, size=50_000)
    packets = ShardRouter.to(shards).send(shard_ids, shard_ids)
    assert len(packets) <= FAN_OUT and sum(packets["rows"].to_pylist()) == len(
        shard_ids
    )


@pytest.mark.parametrize(
    ("fan_out", "hops"), [(50, 1), (8, 2), (4, 3)], indirect=["fan_out"]
)
def test_routes_each_row_to_its_shard_exactly_once(spark, fan_out, hops):
    router = ShardRouter.to(50)
    assert len(router.spans) == hops

    def pack_batches(batches):
        for batch in batches:
            yield router.send(batch["id"].to_numpy() % 50, batch["id"].to_numpy())

    def collect_shard_ids(shard, columns):
        (ids,) = columns
        return pa.record_batch({"shard": [shard], "ids": [np.sort(ids)]})

    packets_df = spark.range(1000, numPartitions=3).mapInArrow(pack_batches, PACKETS)
    shard_rows = router.gather(
        packets_df, collect_shard_ids, "shard long, ids array<long>"
    ).collect()
    assert sorted(map(tuple, shard_rows)) == [
        (n, list(range(n, 1000, 50))) for n in range(50)
    ]


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY.map(b"".join)))
def test_fingerprints_match_iff_lowercased_words_match(texts):
    fingerprints, counts = fingerprint_words(pa.array(texts, pa.binary()))
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(fingerprints)) == len(set(zip(words, fingerprints)))
    )
